"""Mix overlapping sources to target word counts.

Documents are grouped by the set of sources they belong to. A minimum-cost flow
routes the words of these groups to the sources' targets: a first use of a word
is free, each repetition costs more than the one before. What a group gives
becomes whole documents in a seeded order, so a rerun takes the same ones.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolog.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def fair_targets(sizes: dict, share: float, weights: tuple[float, ...], most: float) -> dict:
    """Words wanted of each source: ``share`` times all words, split by weight.

    Sources in code-point order (None last) take ``weights`` in turn. No target
    exceeds ``most`` times its source; the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and unit * weight[s] > most * sizes[s]]
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else unit * weight[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= set(full)
    return targets


def route(groups: list[tuple[tuple, int]], targets: dict, repeats: int) -> list[int]:
    """Words to take from each ``(sources, words)`` group, repetitions counted.

    Successive cheapest paths: only the first edge of a path, a use of a group's
    words, has a cost, and it grows with each use. So uses are opened in turn,
    and each is pushed as far as the targets allow, moving words that earlier
    paths gave to one source over to another where that helps.
    """
    room = {s: round(t) for s, t in targets.items()}
    given: dict[tuple[int, object], int] = {}
    takers: dict[object, set[int]] = {s: set() for s in room}
    total = [0] * len(groups)

    def path(start: int) -> list | None:
        came, queue = {("group", start): None}, deque([("group", start)])
        while queue:
            node = queue.popleft()
            if node[0] == "source" and room[node[1]] > 0:
                steps = [node]
                while came[steps[-1]]:
                    steps.append(came[steps[-1]])
                return [name for _, name in reversed(steps)]
            nearby = (
                [("source", s) for s in groups[node[1]][0] if s in room]
                if node[0] == "group"
                else [("group", g) for g in sorted(takers[node[1]])]
            )
            for other in nearby:
                if other not in came:
                    came[other] = node
                    queue.append(other)
        return None

    for _ in range(repeats):
        for g, (_, words) in enumerate(groups):
            left = words
            while left > 0 and (steps := path(g)):
                back = [(steps[i + 1], steps[i]) for i in range(1, len(steps) - 1, 2)]
                moved = min([left, room[steps[-1]], *(given[b] for b in back)])
                for i in range(0, len(steps), 2):
                    given[steps[i], steps[i + 1]] = given.get((steps[i], steps[i + 1]), 0) + moved
                    takers[steps[i + 1]].add(steps[i])
                for b in back:
                    given[b] -= moved
                    if not given[b]:
                        takers[b[1]].discard(b[0])
                room[steps[-1]] -= moved
                left -= moved
                total[g] += moved
    return total


def seeded_order(seed: int):
    """A number from 0 to 2 ** 63 - 1 for each document, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def plan_mixture(rows: DataFrame, targets: dict, *, repeats: int = 2, seed: int = 0) -> DataFrame:
    """For each distinct ``sources``: how often its documents are used, and which ones once more.

    ``rows`` has ``doc_id``, ``size`` (words, not null) and ``sources``, the
    sorted array of sources a row belongs to; it is read several times, so pass
    stored rows. ``targets`` gives the words wanted of each source; sources
    without a target take nothing. All documents are used ``whole`` times, and
    those with a seeded order below ``cut`` once more. The driver sees one row
    for each distinct set of sources, whose words land within half a document of
    what the flow asks for.
    """
    spark = rows.sparkSession
    totals = rows.groupBy("sources").agg(F.sum("size").alias("words")).collect()
    groups = sorted(((tuple(r["sources"]), r["words"]) for r in totals), key=lambda g: [(s is None, s or "") for s in g[0]])
    taken = route(groups, targets, repeats)
    uses = [(list(s), t // w if w else 0, t % w if w else 0) for (s, w), t in zip(groups, taken, strict=True)]
    kind = [T.StructField("whole", T.LongType()), T.StructField("rest", T.LongType())]
    plan = F.broadcast(spark.createDataFrame(uses, T.StructType([rows.schema["sources"], *kind])))

    # The order is cut into 1024 ranges. Their totals show in which range the rest runs out, and only that one is sorted.
    placed = rows.withColumn("order", seeded_order(seed)).withColumn("range", F.shiftright("order", 53))
    earlier = Window.partitionBy("sources").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        placed.groupBy("sources", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(plan, "sources")
        .filter((F.col("start") < F.col("rest")) & (F.col("rest") <= F.col("start") + F.col("words")))
        .select("sources", "range", "start", "rest")
    )
    before = Window.partitionBy("sources").orderBy("order").rangeBetween(Window.unboundedPreceding, -1)
    cuts = (
        placed.join(F.broadcast(last), ["sources", "range"])
        .withColumn("reached", F.col("start") + F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2)
        .filter(F.col("reached") < F.col("rest"))
        .groupBy("sources")
        .agg((F.max("order") + 1).alias("inside"))
    )
    start = last.select("sources", F.shiftleft("range", 53).alias("below"))
    return (
        plan.join(start, "sources", "left")
        .join(cuts, "sources", "left")
        .select("sources", "whole", F.coalesce("inside", "below", F.lit(0)).alias("cut"))
    )


def with_copies(rows: DataFrame, plan: DataFrame, *, seed: int = 0) -> DataFrame:
    """``rows`` with ``copies``: how often the mixture uses each row."""
    extra = (seeded_order(seed) < F.col("cut")).cast("long")
    return rows.join(F.broadcast(plan), "sources").withColumn("copies", F.col("whole") + extra).drop("whole", "cut")


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, their words (null text: 0), and ``sources``; a null source is one of its own."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumn("size", words).withColumn("sources", F.array("source"))


def wanted(rows: DataFrame, share: float, weights: tuple[float, ...], repeats: int) -> tuple[dict, dict]:
    """Words and targets of each source."""
    sizes = {r[0]: r[1] for r in rows.groupBy(F.col("sources")[0]).agg(F.sum("size")).collect()}
    return sizes, fair_targets(sizes, share, weights, repeats)


def mixture_report(
    docs: DataFrame, *, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 2, seed: int = 0
) -> DataFrame:
    """How many words a mixture takes from each document, beside its source's size and target.

    Targets follow ``fair_targets``. Repeated rows are used equally often; an
    empty table gives an empty result.
    """
    rows = stored(sized(docs).select("doc_id", "sources", "size"), "mixture")
    sizes, targets = wanted(rows, share, weights, repeats)
    known = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double"
    )
    mixed = with_copies(rows, plan_mixture(rows, targets, repeats=repeats, seed=seed), seed=seed)
    return mixed.join(F.broadcast(known), F.col("sources")[0].eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def mix_documents(
    docs: DataFrame, *, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 2, seed: int = 0
) -> DataFrame:
    """The mixture itself: each document as often as ``mixture_report`` says, with its columns as they were."""
    rows = stored(sized(docs.select("doc_id", "source", "text")).select("doc_id", "sources", "size"), "mixture")
    _, targets = wanted(rows, share, weights, repeats)
    plan = plan_mixture(rows, targets, repeats=repeats, seed=seed)
    own = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.array("source").alias("sources"))
    times = F.explode(F.array_repeat("row", F.col("copies").cast("int")))
    return with_copies(own, plan, seed=seed).select(times.alias("row")).select("row.*")
