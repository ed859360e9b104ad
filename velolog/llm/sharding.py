"""Spread rows over shards of equal size while groups stay together.

Longest-processing-time scheduling: groups sorted by size, largest first, each
go to the least loaded shard, which a heap yields. The heap runs on the driver,
so it must see a bounded number of groups however large the table is: groups
above ``total size / units`` (at most ``units`` of them) are scheduled one by
one, all smaller ones are first bundled by hash into ``units`` bundles. A
bundle is far smaller than a shard, so the shards stay near equal.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolog.llm.storage import stored

PLAN = T.StructType([T.StructField("unit", T.StringType()), T.StructField("shard", T.IntegerType())])


def longest_first(sizes: list[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """``(unit, shard)`` for each ``(unit, size)``; ties go to the smaller name and shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for unit, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((unit, shard))
    return placed


def assign_shards(rows: DataFrame, shards: int, *, group: str, size: str, units: int = 20_000) -> DataFrame:
    """``rows`` with a column ``shard`` (0 to ``shards`` - 1).

    ``group``: text column; rows with equal values share a shard (nulls are one
    group). ``size``: whole number, null counts as 0. ``rows`` is read several
    times, so pass stored rows. An empty table gives an empty result. A group
    larger than a shard's fair share fills a shard of its own.
    """
    spark = rows.sparkSession
    name = F.coalesce(F.col(group), F.lit(""))
    groups = rows.groupBy(name.alias("unit")).agg(F.sum(F.coalesce(F.col(size), F.lit(0))).alias("size"))
    total = rows.agg(F.sum(size)).first()[0] or 0
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("unit"), F.lit(units)))
    large = F.col("size") > total / units
    sizes = groups.groupBy(F.when(large, F.concat(F.lit("group "), "unit")).otherwise(bundle).alias("unit")).agg(
        F.sum("size").alias("size")
    )
    placed = longest_first([(r["unit"], r["size"]) for r in sizes.collect()], shards)
    # At most 2 * units rows, so both tables can be sent to every executor.
    plan = F.broadcast(spark.createDataFrame(placed, PLAN))
    own = plan.select(F.col("unit").alias("__own"), F.col("shard").alias("__own_shard"))
    shared = plan.select(F.col("unit").alias("__bundle"), F.col("shard").alias("__bundle_shard"))
    return (
        rows.withColumn("unit", name)
        .join(own, F.concat(F.lit("group "), "unit") == F.col("__own"), "left")
        .join(shared, bundle == F.col("__bundle"), "left")
        .withColumn("shard", F.coalesce("__own_shard", "__bundle_shard"))
        .drop("unit", "__own", "__own_shard", "__bundle", "__bundle_shard")
    )


def number_slots(rows: DataFrame, *, by: str, key: list[str], blocks: int = 1024) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2, ... without gaps inside each value of ``by``.

    Rows are numbered inside ``blocks`` hash blocks of ``key`` and shifted by the
    rows of earlier blocks, so no task has to sort a whole shard.
    """
    cut = rows.withColumn("__block", F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy(by).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(by, "__block")
        .agg(F.count("*").alias("__rows"))
        .select(by, "__block", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"))
    )
    inside = Window.partitionBy(by, "__block").orderBy(*key)
    return (
        cut.withColumn("__place", F.row_number().over(inside))
        .join(starts, [by, "__block"])
        .withColumn("slot", F.col("__start") + F.col("__place") - 1)
        .drop("__block", "__place", "__start")
    )


def shard_documents(docs: DataFrame, shards: int = 40, *, overhead: int = 16) -> DataFrame:
    """Shard and slot of every document; documents with equal texts share a shard.

    A document's size is its text in UTF-8 bytes plus ``overhead``. A null text
    counts as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("digest"),
        ),
        "shards",
    )
    placed = assign_shards(rows, shards, group="digest", size="size")
    numbered = number_slots(placed, by="shard", key=["doc_id", "digest"])
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
