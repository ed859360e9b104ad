"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order. A text is
compared by the out-of-place distance: how far each of its own most frequent
n-grams stands from its place in the profile.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PROFILE_SIZE = 300
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space; made once in each process."""
    return np.fromiter((c if chr(c).isalpha() else _SPACE for c in range(sys.maxunicode + 1)), np.uint32, sys.maxunicode + 1)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-letter n-grams of the lower-cased text.

    Everything but letters parts words; an n-gram may begin or end with that
    parting, so word starts and ends count as n-grams too.
    """
    points = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    spaces = points == _SPACE
    points = points[~(spaces & np.roll(spaces, 1))].astype(np.int64)
    points = np.append(points, _SPACE) if len(points) and points[-1] != _SPACE else points
    one, two, three = points, points[:-1] << 21 | points[1:], points[:-2] << 42 | points[1:-1] << 21 | points[2:]
    middle = points[1:-1] != _SPACE
    return np.unique(np.concatenate([one[one != _SPACE], two, three[middle]]), return_counts=True)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes in order; ties go to the smaller code."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """Ranked n-grams of each language, as one table of ranks over all their n-grams."""

    def __init__(self, ranked: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.size, self.languages = size, sorted(ranked)
        self.codes = np.unique(np.array([c for codes in ranked.values() for c in codes], dtype=np.int64))
        self.ranks = np.full((len(self.languages), len(self.codes)), -1, dtype=np.int64)
        for row, language in enumerate(self.languages):
            own = np.array(ranked[language], dtype=np.int64)
            self.ranks[row, np.searchsorted(self.codes, own)] = np.arange(len(own))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its distance as a share of the largest possible.

        ``und`` and 0 for a text that is null or has no letter, or without profiles.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        own = most_frequent(*ngrams(text), self.size)
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        ranks = np.where(self.codes[at] == own, self.ranks[:, at], -1)
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (self.size * len(own))


def learn(labelled: DataFrame, *, documents: int = 1000, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from rows with ``doc_id``, ``text`` and ``lang``.

    Each language is learnt from at most ``documents`` documents, those whose
    hashed ids come first; more don't change the ranks of its frequent n-grams.
    Null texts and languages are passed over.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Of a frequent language only the ids with low hashes go on, about twice as many as are chosen.
    frequency = known.groupBy("lang").agg(F.count("*").alias("n"))  # one row for each language
    below = 2.0**64 * (2 * documents + 100) / F.col("n") - 2.0**63
    few = known.select("lang", "doc_id").join(F.broadcast(frequency), "lang").filter(F.xxhash64("doc_id").cast("double") <= below)
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        few.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= documents)
    ).select("lang", "doc_id")
    # At most ``documents`` ids for each language.
    sample = known.join(F.broadcast(chosen.distinct()), ["lang", "doc_id"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                codes, counts = ngrams(text)
                for code, n in zip(codes.tolist(), counts.tolist(), strict=True):
                    found[lang][code] += n
        for lang, grams in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(list(grams), pa.int64()), pa.array(list(grams.values()), pa.int64())],
                ["lang", "code", "n"],
            )

    grams = sample.select("lang", "text").mapInArrow(count, "lang string, code long, n long")
    totals = grams.groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    ranked = defaultdict(list)
    for row in sorted(totals.withColumn("place", place).filter(F.col("place") <= size).collect(), key=lambda r: r["place"]):
        ranked[row["lang"]].append(row["code"])
    return Profiles(ranked, size)


def identify(docs: DataFrame, profiles: Profiles, *, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with columns for its language and the score (0 to 1), from the whole text alone."""
    schema = docs.select("*", F.lit("").alias(language), F.lit(0.0).alias(score)).schema
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(text.as_py()) for text in batch.column(place)]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return docs.mapInArrow(run, schema)


def held_out():
    """Whether a document takes no part in learning: one in four, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learnt from the labels of those not held out."""
    rows = docs.select("doc_id", "text", "lang", held_out().alias("held_out"))
    profiles = learn(rows.filter(~F.col("held_out")))
    return identify(rows.select("doc_id", "held_out", "text"), profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
