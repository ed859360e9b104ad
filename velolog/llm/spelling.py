"""Group words with their misspellings.

Permuterm rotations: a word ends in a mark, and each of its rotations brings
another letter to the end. Words that differ in one letter have rotations that
agree up to there, and a word that lacks the letter has the rotation without it,
so words one edit apart meet under the rotation that skips the edited letter.
Distinct words under one such rotation differ in a single letter, so no group
holds more rows than there are letters, however common its words are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolog.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
END = "$"  # no letter
HELD_WORDS = 300_000  # distinct words that a task counts before it hands them on


def count_words(least_letters: int):
    """Partial counts of the long words of rows of ``text``."""
    word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                if text.is_valid:
                    # The lower case of bytes changes A-Z alone.
                    plain = text.as_py().lower().decode("utf-8", "replace")
                    counts.update(map(re.Match.group, word.finditer(plain)))
                    if len(counts) > HELD_WORDS:
                        yield batch_of(counts)
                        counts = Counter()
        yield batch_of(counts)

    return run


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``lesser``: minus its count, ``form``) of each word with another one edit away.

    ``words`` has distinct ``word``s with their count ``n``.
    """
    size = F.char_length("word")
    letter = lambda i: F.substring("word", i, F.lit(1))  # from 1
    rotated = lambda start, stop: F.concat(F.substring("word", start, size), F.lit(END), F.substring("word", F.lit(1), stop))
    # Leaving out any letter of a run of equal ones gives the same word: only the first counts there (2), as against
    # the others (1). The whole word (0) meets those that have one letter more.
    skipped = F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.struct(rotated(i + 1, i - 1).alias("key"), letter(i).alias("letter"), F.when((i > 1) & (letter(i) == letter(i - 1)), 1).otherwise(2).alias("kind")),
    )
    whole = F.transform(
        F.sequence(F.lit(0), size), lambda i: F.struct(rotated(i + 1, i).alias("key"), F.lit("").alias("letter"), F.lit(0).alias("kind"))
    )
    rotations = words.select("n", F.explode(F.concat(skipped, whole)).alias("r")).select("r.key", "r.letter", "r.kind", "n")
    groups = rotations.groupBy("key").agg(F.collect_list(F.struct("letter", "kind", "n")).alias("group")).filter(F.size("group") > 1)

    spelt = lambda x: F.concat(F.substring_index("key", END, -1), x["letter"], F.substring_index("key", END, 1))
    near = F.filter("group", lambda x: (x["letter"] != F.col("own.letter")) & (x["kind"] + F.col("own.kind") >= 2))
    best = F.array_min(F.transform("near", lambda x: F.struct((-x["n"]).alias("lesser"), spelt(x).alias("form"))))
    met = groups.select("key", "group", F.explode("group").alias("own")).select("key", "own", near.alias("near")).filter(F.size("near") > 0)
    return (
        met.select(spelt(F.col("own")).alias("word"), F.size("near").alias("near"), best.alias("best"))
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word on the way from form to form, for each word that has a ``form``."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        moved = stored(roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, *, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The words of ``text`` with the more frequent words that they may be misspellings of.

    Words are runs of Latin letters up to U+00FF, with A-Z in lower case, of
    ``least_letters`` or more that occur ``least_count`` times or more. Words are
    near if one inserted, deleted or replaced letter turns one into the other.
    Returns ``word``; ``form``, its most frequent near word (of equals the first in
    code-point order) if that is at least ``ratio`` times as frequent, else null;
    ``root``, where the way from form to form ends; ``n``, its count; ``n_near``, its
    near words; ``form_n``, the form's count. Null and empty texts have no words;
    repeated rows count each time.
    """
    counted = docs.select("text").mapInArrow(count_words(least_letters), "word string, n long")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count), "words")
    form_n = -F.col("best.lesser")
    taken = form_n >= ratio * F.col("n")
    known = stored(
        words.join(neighbours(words), "word", "left").select(
            *["word", "n"],
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(taken, F.col("best.form")).alias("form"),
            F.when(taken, form_n).alias("form_n"),
        ),
        "forms",
    )
    roots = follow(known.filter("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
