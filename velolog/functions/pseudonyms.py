"""Pseudonyms for account numbers that only the holder of a secret can trace back."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_BITS = 31
HALF = (1 << HALF_BITS) - 1
RANGE = 1 << (2 * HALF_BITS)
ROUNDS = 8


def _keyed(key: bytes, *parts: int) -> int:
    text = ":".join(map(str, parts)).encode()
    return int.from_bytes(hashlib.blake2b(text, digest_size=8, key=key).digest(), "big")


def pseudonym_of(number: int, key: bytes) -> int:
    """A positive long for ``number``, always the same for the same key.

    Numbers from 0 up to 2^62 are shuffled among themselves by a Feistel
    network, so no two share a pseudonym. Other longs, which no account has,
    get a keyed hash above that range.
    """
    if not 0 <= number < RANGE:
        return RANGE + 1 + _keyed(key, number) % (RANGE - 1)
    left, right = number >> HALF_BITS, number & HALF
    for turn in range(ROUNDS):
        left, right = right, left ^ (_keyed(key, turn, right) & HALF)
    return (left << HALF_BITS | right) + 1


def pseudonym(number: Column, secret: str) -> Column:
    """The pseudonym of a long column; NULL stays NULL.

    A Python function on purpose: a secret in a built-in expression would show
    in query plans and event logs.
    """
    key = hashlib.blake2b(secret.encode()).digest()

    @F.pandas_udf("string")
    def replace(numbers: pd.Series) -> pd.Series:
        known = {n: str(pseudonym_of(int(n), key)) for n in numbers.dropna().unique()}
        return numbers.map(known).astype(object).where(numbers.notna(), None)

    # As text, since pandas would turn longs beside NULLs into floats.
    return replace(number.cast("string")).cast("long")
