"""Quality rules for documents, tempered by how their host does as a whole.

Each document is measured against fixed rules. Failures are added up by host,
and each host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to the hosts themselves, so a host with three documents isn't
judged on three documents. Documents of a failing host must keep the soft
limits; elsewhere only documents far beyond them go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolog.llm.storage import stored

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
_MIX = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) | 1 for i in range(WINDOW)], dtype=np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside ``WINDOW``-word windows that occur at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = sum(ids[i : i + n] * _MIX[i] for i in range(WINDOW))
    ordered = np.sort(windows)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return 0
    at = np.minimum(np.searchsorted(again, windows), len(again) - 1)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(again[at] == windows)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change[:-1])))


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; a null text has no words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    spaceless = data.translate(None, SPACES)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(spaceless.decode("utf-8", "surrogatepass")),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def measured(docs: DataFrame, *, host: str) -> DataFrame:
    """``doc_id``, ``host`` and the measures of each document's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [measure(text.as_py()) for text in batch.column(2)]
            columns = [pa.array([v[i] for v in values], pa.int64()) for i in range(len(MEASURES))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "host", *MEASURES])

    kind = ", ".join(f"{m} long" for m in MEASURES)
    rows = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text")
    return rows.mapInArrow(run, f"doc_id long, host string, {kind}")


def severity():
    """How far a document is over the soft limits at worst; up to 1 it passes them all.

    Limits: 0.75 symbols a word, 30 % repeated lines, 15 characters a word.
    """
    words = F.greatest("n_words", F.lit(1))
    return F.greatest(
        F.col("n_symbols") / words / 0.75,
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) / 0.3,
        F.col("word_chars") / words / 15,
    )


def host_rates(rows: DataFrame) -> DataFrame:
    """``host`` and ``failure_rate``: the share of failing documents, shrunk by a beta prior.

    The prior's mean and strength come from the mean and variance of the hosts'
    own rates (method of moments), weighted by documents. Where hosts don't
    differ, the prior is strong and all get nearly the mean rate.
    """
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"),
        (F.sum(F.col("n") * rate * rate) / F.sum("n")).alias("square"),
    ).select(
        "mean",
        F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(1e-6)).alias("spread"),
    )
    strength = F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1, F.lit(1.0))
    return hosts.join(F.broadcast(prior)).select(
        "host", ((F.col("bad") + strength * F.col("mean")) / (F.col("n") + strength)).alias("failure_rate")
    )


def judge(docs: DataFrame, *, host: str = "source", worst_rate: float = 0.5) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: under 20 words, or more than 30 % of the words inside
    repeated windows. ``kept`` is false for those and for documents over the soft
    limits (see ``severity``), which are twice as wide on hosts whose failure
    rate is at most ``worst_rate``. Rows with a null host form one host; every row gets a
    verdict, repeated rows the same one.
    """
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = stored(
        measured(docs, host=host)
        .withColumn("base_failed", base)
        .withColumn("severity", severity())
        .withColumn("failed", F.col("base_failed") | (F.col("severity") > 1)),
        "quality",
    )
    rates = host_rates(rows).withColumnRenamed("host", "__host")
    allowed = F.when(F.col("failure_rate") > worst_rate, 1).otherwise(2)
    return rows.join(rates, F.col("host").eqNullSafe(F.col("__host")), "left").select(
        "doc_id",
        *MEASURES,
        "base_failed",
        (~F.col("base_failed") & (F.col("severity") <= allowed)).alias("kept"),
        "host",
        "failure_rate",
    )
