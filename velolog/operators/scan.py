"""Ordered scans along each bike's line stream that scale past one task per bike.

A bike's lines are ordered by ``seq``. Running values such as "the last
profile seen so far" or "the number of start markers so far" would normally be
window functions partitioned by ``source_id`` alone, which puts every line of a
bike into one task; one showroom bike can hold a large share of all lines.

Here each stream is cut into seq blocks (``seq >> block_bits``). The window runs
inside ``(source_id, seq_block)``, so no window partition holds more than one
block of 2^block_bits positions and a busy bike's blocks spread over many
tasks. A per-block summary, one row per block, carries values from earlier
blocks: its own window runs per bike over block rows only (a bike's line
count / 65,536 rows). The join of the summary back to the lines is left to
adaptive execution, which broadcasts it only when its measured size is below
the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^16 consecutive seq positions per block by default.
DEFAULT_BLOCK_BITS = 16

KEY = "source_id"
ORDER = "seq"
BLOCK = "seq_block"


def with_block(df: DataFrame, block_bits: int) -> DataFrame:
    return df.withColumn(BLOCK, F.shiftright(F.col(ORDER), int(block_bits)))


def block_list(df: DataFrame, block_bits: int) -> DataFrame:
    """The distinct (source_id, seq_block) pairs of ``df``.

    Reads only the two key columns and combines map-side, so it costs a
    small fraction of a scan of the lines themselves.
    """
    return df.select(KEY, F.shiftright(F.col(ORDER), int(block_bits)).alias(BLOCK)).distinct()


def _with_all_blocks(blocks: DataFrame, summary: DataFrame) -> DataFrame:
    """``summary`` plus a row of NULL values for each block of ``blocks`` it lacks.

    ``blocks`` has every block of ``summary``.
    """
    return blocks.select(KEY, BLOCK).distinct().join(summary, [KEY, BLOCK], "left")


def running_last(
    lines: DataFrame,
    values: dict[str, Column],
    sparse: DataFrame | None = None,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Add, per name, the last non-NULL value of its expression at or before each line.

    ``lines`` carries ``source_id``, ``seq`` and ``seq_block``; ``seq`` is unique
    within a source. The expressions are NULL on lines that carry no value.

    ``sparse``, when given, holds just the lines that can carry a value (for
    example profile lines), with the same columns the expressions read. The
    block summary is then built from it, so the full line set is shuffled
    once, for the in-block scan only. ``blocks`` (see ``block_list``) must
    then list every block of ``lines``, so that blocks without a value line
    still receive the values of earlier blocks.
    """
    names = list(values)
    staged = lines.select("*", *[values[n].alias(f"_v_{n}") for n in names])
    source = staged if sparse is None else sparse.select("*", *[values[n].alias(f"_v_{n}") for n in names])

    in_block = Window.partitionBy(KEY, BLOCK).orderBy(ORDER).rowsBetween(Window.unboundedPreceding, 0)
    scanned = staged.select(
        *lines.columns,
        *[F.last(f"_v_{n}", ignorenulls=True).over(in_block).alias(f"_l_{n}") for n in names],
    )

    # Last value of each block, then carried forward across earlier blocks.
    # Every block of ``lines`` gets a summary row, also one without any value.
    summary = source.groupBy(KEY, BLOCK).agg(
        *[
            F.max(F.when(F.col(f"_v_{n}").isNotNull(), F.struct(F.col(ORDER).alias("o"), F.col(f"_v_{n}").alias("v")))).alias(f"_b_{n}")
            for n in names
        ]
    )
    if sparse is not None:
        summary = _with_all_blocks(blocks if blocks is not None else lines, summary)
    earlier = Window.partitionBy(KEY).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        KEY,
        BLOCK,
        *[F.last(F.col(f"_b_{n}").getField("v"), ignorenulls=True).over(earlier).alias(f"_c_{n}") for n in names],
    )

    joined = scanned.join(carried, [KEY, BLOCK], "left")
    return joined.select(
        *lines.columns,
        *[F.coalesce(F.col(f"_l_{n}"), F.col(f"_c_{n}")).alias(n) for n in names],
    )


def assign_ride_numbers(
    lines: DataFrame,
    is_start: Column,
    is_end: Column,
    bases: DataFrame | None = None,
    markers: DataFrame | None = None,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Add ``starts``, ``ride_no`` and ``base`` to every line of every stream.

    ``starts`` counts start markers up to and including the line. ``ride_no``
    is ``starts`` at the first end marker at or after the line (NULL when no
    end marker follows). Also adds the boolean ``is_end``.

    Inside a block both are window scans (forward for ``starts``, backward for
    the next end marker). Across blocks, a per-block summary gives the number
    of starts before the block and the ride number of the first end marker in
    any later block.

    ``bases`` (``source_id, base``, one row per source) gives the number the
    source's ride numbering resumes from; it is joined to the small block
    summary rather than to the lines, and is 0 for sources it lacks. An
    optional ``starts_before`` column counts start markers that precede
    ``lines`` (when ``lines`` is the tail of a stream cut after an end marker).

    ``markers``, when given, holds just the distinct marker lines (with the
    columns ``is_start`` and ``is_end`` read); the block summary is built from
    them, so the full line set is shuffled once. ``blocks`` then lists every
    block of ``lines`` (see ``block_list``).
    """
    staged = lines.select("*", is_start.cast("long").alias("_start"), is_end.alias("is_end"))

    forward = Window.partitionBy(KEY, BLOCK).orderBy(ORDER).rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy(KEY, BLOCK).orderBy(F.desc(ORDER)).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumn("_ls", F.sum("_start").over(forward))
    # Starts are non-decreasing along seq, so the smallest value over later end
    # markers is the value at the first of them.
    local = local.withColumn("_ln", F.min(F.when(F.col("is_end"), F.col("_ls"))).over(backward))

    if markers is None:
        marked = local
    else:
        marked = markers.select(
            KEY, BLOCK, ORDER, is_start.cast("long").alias("_start"), is_end.alias("is_end")
        ).withColumn("_ls", F.sum("_start").over(forward))
    all_blocks = blocks
    blocks = marked.groupBy(KEY, BLOCK).agg(
        F.sum("_start").alias("_n"),
        F.min(F.when(F.col("is_end"), F.col("_ls"))).alias("_fe"),
    )
    if markers is not None:
        blocks = _with_all_blocks(all_blocks if all_blocks is not None else lines, blocks)
    if bases is not None:
        prior = F.col("starts_before") if "starts_before" in bases.columns else F.lit(0).cast("long")
        blocks = blocks.join(
            bases.select(KEY, F.col("base").alias("_base"), prior.alias("_prior")), KEY, "left"
        )
    else:
        blocks = blocks.withColumn("_base", F.lit(None).cast("long")).withColumn("_prior", F.lit(0).cast("long"))
    before = Window.partitionBy(KEY).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(KEY).orderBy(F.desc(BLOCK)).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "_off", F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.coalesce(F.col("_prior"), F.lit(0))
    )
    blocks = blocks.withColumn("_next", F.min(F.col("_off") + F.col("_fe")).over(after))

    joined = local.join(blocks.select(KEY, BLOCK, "_off", "_next", "_base"), [KEY, BLOCK], "inner")
    return joined.select(
        *lines.columns,
        "is_end",
        (F.col("_off") + F.col("_ls")).alias("starts"),
        F.coalesce(F.col("_off") + F.col("_ln"), F.col("_next")).alias("ride_no"),
        F.coalesce(F.col("_base"), F.lit(0)).cast("long").alias("base"),
    )


def number_runs(runs: DataFrame, key: str) -> DataFrame:
    """Number runs of equal values along a whole key from the runs of its blocks.

    ``runs`` has one row per ``(key, block, run)`` with the run's ``values``, the
    runs of a block counted from 1. In the result ``run`` counts along the key,
    and the parts of a run that goes on over several blocks share one number.
    Only one row per block meets in a task.
    """
    blocks = runs.groupBy(key, "block").agg(
        F.count(F.lit(1)).alias("runs"), F.min_by("values", "run").alias("first"), F.max_by("values", "run").alias("last")
    )
    by_block = Window.partitionBy(key).orderBy("block")
    goes_on = F.coalesce(F.lag("last").over(by_block).eqNullSafe(F.col("first")) & (F.row_number().over(by_block) > 1), F.lit(False))
    blocks = blocks.withColumn("joined", goes_on.cast("long"))
    # The number that a block's run 0 would have.
    blocks = blocks.select(key, "block", (F.sum(F.col("runs") - F.col("joined")).over(by_block) - F.col("runs")).alias("before"))
    return runs.join(blocks, [key, "block"]).withColumn("run", F.col("before") + F.col("run")).drop("before")
