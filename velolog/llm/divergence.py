"""How the vocabulary of each source of a language differs from the others'.

Term counts are made column-wise: each task lower-cases, splits, encodes and
groups whole Arrow columns and hands on partial counts. The merged counts of a
language are cut into shards of terms, and each shard compares all its sources
as one matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolog.llm.storage import stored

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000
SLICE_BYTES = 8 << 20  # of texts counted at once
HELD_ROWS = 500_000  # partial counts that a task merges before it hands them on
CELLS = 1 << 16  # of a shard's matrix
_KEYS = ["lang", "source", "term"]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with about ``SLICE_BYTES`` of text; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def term_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences of each term in each source of each language, and the documents that hold it."""
    lists = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), BETWEEN_TERMS)
    terms = pc.list_flatten(lists).dictionary_encode()
    size = max(1, len(terms.dictionary))
    places = pc.add(pc.multiply(pc.list_parent_indices(lists).cast(pa.int64()), size), terms.indices.cast(pa.int64()))
    in_text = pa.table({"place": places}).group_by("place").aggregate([([], "count_all")])
    row, code = np.divmod(in_text["place"].to_numpy(), size)
    counted = pa.table(
        {
            "lang": batch["lang"].take(pa.array(row)),
            "source": batch["source"].take(pa.array(row)),
            "term": terms.dictionary.take(pa.array(code)),
            "n": in_text["count_all"],
            "docs": np.ones(len(row), np.int64),
        }
    )
    return merged([counted.filter(pc.not_equal(counted["term"], ""))])


def merged(parts: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(parts).group_by(_KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return total.select([*_KEYS, "n_sum", "docs_sum"]).rename_columns([*_KEYS, "n", "docs"])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of rows of ``lang, source, text``."""
    parts = []
    for batch in batches:
        for part in slices(batch):
            parts.append(term_counts(part))
            if sum(p.num_rows for p in parts) > HELD_ROWS:
                parts = [merged(parts)]
                if parts[0].num_rows > HELD_ROWS / 2:
                    yield from parts.pop().to_batches()
    if parts:
        yield from merged(parts).to_batches()


def share(count: Column, total: Column, prior: int) -> Column:
    """``count`` of ``total`` in billionths, rounded down, plus one; ``total`` includes ``prior`` for each term."""
    above = F.lit(SCALE).cast("decimal(11,0)") * (count + prior).cast("decimal(20,0)")
    return F.call_function("div", above, F.nullif(total, F.lit(0).cast("long")).cast("decimal(20,0)")) + 1


def compare_sources(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed distance of each two sources over the terms of a shard."""
    names, absent = sources["source"].combine_chunks(), sources["absent"].to_numpy()
    codes = terms["term"].combine_chunks().dictionary_encode()
    matrix = np.repeat(absent[:, None], len(codes.dictionary), axis=1)
    matrix[pc.index_in(terms["source"], names).to_numpy(), codes.indices.to_numpy()] = terms["p"].to_numpy()
    a, b = np.triu_indices(len(names), 1)
    apart = [np.abs(matrix[i + 1 :] - matrix[i]).sum(axis=1) for i in range(len(names))]
    lang = pa.repeat(key[0], len(a))
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(np.concatenate(apart))], ["lang", "a", "b", "apart"])


def divergences(docs: DataFrame, *, least_docs: int = 30, prior: int = 5, top: int = 50) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as ''. Terms are
    runs of letters and characters beyond ASCII, A-Z in lower case; a language
    keeps those that ``least_docs`` of its documents hold. A term's share is
    its count plus ``prior`` of the sum of these, in billionths.

    Returns ``lang, source, part, item, value, rank``: for part ``pair`` each
    other source of the language with the summed distance of all shares, for
    part ``term`` up to ``top`` terms whose share exceeds that in the whole
    language by most. Ranks go by falling value, ties by item. A language
    without kept terms has distances of 0. Repeated rows count each time. There
    is one row for each two sources of a language, so sources are to be
    counted in thousands at most.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = filled.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    of_term = Window.partitionBy("lang", "term")
    # One shuffle by term serves the merging, the language's counts and the choice of terms.
    counts = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = stored(
        counts.select(
            *["lang", "source", "term", "n"],
            F.sum("docs").over(of_term).alias("docs"),
            F.sum("n").over(of_term).alias("everywhere"),
            (F.col("source") == F.min("source").over(of_term)).alias("once"),
        ).filter(F.col("docs") >= least_docs),
        "terms",
    )

    # One row for each source of each language, also those without terms.
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if("once").alias("terms"))
    in_lang = Window.partitionBy("lang")
    groups = filled.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0)
    terms = F.sum("terms").over(in_lang)
    total, of_lang = F.col("n") + prior * terms, F.sum("n").over(in_lang) + prior * terms
    groups = stored(
        groups.select(
            *["lang", "source"],
            total.alias("total"),
            of_lang.alias("lang_total"),
            F.greatest(F.ceil(terms * F.count("*").over(in_lang) / CELLS), F.lit(1)).cast("int").alias("shards"),
        ),
        "sources",
    )

    shares = kept.join(groups, ["lang", "source"]).select(
        *["lang", "source", "term", "shards"],
        share(F.col("n"), F.col("total"), prior).alias("p"),
        share(F.col("everywhere"), F.col("lang_total"), prior).alias("q"),
    )
    shard = F.pmod(F.xxhash64("term"), F.col("shards")).cast("int")
    absent = F.coalesce(share(F.lit(0).cast("long"), F.col("total"), prior), F.lit(0).cast("long"))
    sides = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "source", absent.alias("absent"))
    apart = (
        shares.select("lang", shard.alias("shard"), "source", "term", "p")
        .groupBy("lang", "shard")
        .cogroup(sides.groupBy("lang", "shard"))
        .applyInArrow(compare_sources, "lang string, a string, b string, apart long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("apart").alias("value"))
    )
    both = F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")])
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    marks = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return ranked(apart.select("lang", F.explode(both).alias("end"), "value").select("lang", "end.*", "value"), "pair").union(
        ranked(marks, "term").filter(F.col("rank") <= top)
    )
