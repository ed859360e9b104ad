"""Ride splitting against a direct line-by-line model of the rules, on many
random streams at once: batch (with tiny seq blocks, so rides cross block
boundaries) and the streaming state function fed in arbitrary chunks.

The streams are made up for the test.
"""

import datetime as dt
import random

import pandas as pd
import pytest

from velolog import schemas
from velolog.operators import rides as R

START = "--------- beginning of a new ride"
END = "--------- beginning of main"


def model(lines, base=0, source_id=0):
    """The rules, one line at a time: a start marker counts and is kept, an end
    marker writes what is held under the current count, lines before the first
    start are dropped, everything else is held."""
    count, held, out = 0, [], []
    for seq, log in lines:
        if "new ride" in log:
            count += 1
            held.append((seq, log))
        elif "beginning of main" in log:
            if count > 0:
                out += [(source_id * 2**32 + base + count, log_, source_id, s) for s, log_ in held]
                held = []
        elif count > 0:
            held.append((seq, log))
    return out, held


def random_streams(seed, sources=40):
    rng = random.Random(seed)
    streams = {}
    for source in range(1, sources + 1):
        seq = rng.randrange(0, 50)
        lines = []
        for _ in range(rng.randrange(0, 70)):
            seq += rng.choice([1, 1, 1, 2, 5])
            kind = rng.random()
            if kind < 0.12:
                log = START
            elif kind < 0.24:
                log = END
            elif kind < 0.27:
                log = "x beginning of main and a new ride"  # both markers: counts as a start
            else:
                log = f"2024-01-14 10:00:00.000000 bike: [INFO]: Telemetry - hrt = {rng.randrange(0, 200)}; rpm = 50"
            lines.append((seq, log))
        streams[source] = lines
    return streams


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_batch_splitting_matches_the_rules(spark, seed):
    streams = random_streams(seed)
    rows = [(s, q, log, dt.datetime(2024, 1, 14)) for s, lines in streams.items() for q, log in lines]
    # a few lines land twice and in reverse order
    rows += [r for r in rows[::7]]
    rows.reverse()
    df = spark.createDataFrame(rows, schemas.BIKE_LOGS)
    bases = {s: (s * 3) % 5 for s in streams}
    staged = spark.createDataFrame(
        [(s * 2**32 + b, "x", s, 0) for s, b in bases.items() if b], schemas.STAGED_LOGS
    )
    got = sorted(map(tuple, R.assign_rides(df, staged, block_bits=3).collect()))
    want = sorted(row for s, lines in streams.items() for row in model(lines, bases[s], s)[0])
    assert got == want


class FakeState:
    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value
