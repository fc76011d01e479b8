"""Mixing of overlapping sources to target weights by a minimum-cost flow.

Documents are first summed by membership pattern, the set of sources they belong to, which leaves a
small network: every source asks for its target number of words, every pattern offers its words once,
and once more for each allowed repetition at a rising cost. The cheapest flow meets the targets with as
few repetitions as possible. Documents are then drawn in an order given by a seed until each pattern's
flow is met.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.batches import materialise

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BUCKETS = 65_536


def word_count(text: Column | str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share out ``share`` of all words by weight. Sources take the weights in turn, in code point order
    with null last; none gets more than ``repeats`` times its size, and the excess goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, total = {}, list(order), share * sum(sizes.values())
    while left:
        unit = total / sum(weight[s] for s in left)
        full = [s for s in left if unit * weight[s] > repeats * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in left}
        for s in full:
            targets[s] = float(repeats * sizes[s])
            total -= targets[s]
        left = [s for s in left if s not in full]
    return targets


def cheapest_flow(supply: dict[frozenset, int], targets: dict, repeats: int = MAX_REPEATS) -> dict[frozenset, int]:
    """Words to take from each membership pattern so that the sources' targets are met, as far as the
    patterns reach, at the least cost; the k-th repetition of a word costs k. Augments along cheapest
    paths of the small network of sources and patterns."""
    patterns = sorted(supply, key=lambda p: sorted((s is None, s or "") for s in p))
    taken, flow = dict.fromkeys(patterns, 0), {}
    need = {s: round(t) for s, t in targets.items()}
    while True:
        cost = {("s", s): 0 for s, n in need.items() if n > 0}
        came: dict = {}
        changed = True
        while changed:
            changed = False
            for p in patterns:
                for s in p:
                    for a, b, open_arc in ((("s", s), ("p", p), True), (("p", p), ("s", s), flow.get((s, p), 0) > 0)):
                        if open_arc and a in cost and cost[a] < cost.get(b, float("inf")):
                            cost[b], came[b], changed = cost[a], a, True
        ends = [(cost["p", p] + taken[p] // supply[p], i, p) for i, p in enumerate(patterns)
                if ("p", p) in cost and supply[p] and taken[p] < repeats * supply[p]]
        if not ends:
            return taken
        _, _, last = min(ends, key=lambda e: e[:2])
        path = [("p", last)]
        while path[-1] in came:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min([need[path[-1][1]], supply[last] - taken[last] % supply[last]]
                     + [flow[b[1], a[1]] for a, b in steps if a[0] == "p"])
        for a, b in steps:
            key = (a[1], b[1]) if a[0] == "s" else (b[1], a[1])
            flow[key] = flow.get(key, 0) + (amount if a[0] == "s" else -amount)
        need[path[-1][1]] -= amount
        taken[last] += amount


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                repeats: int = MAX_REPEATS, seed: int = 17, members: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document is used so that the sources' words come near their targets.

    Reads ``doc_id`` (unique), ``text`` and ``source``, or instead of the last ``members``, an array of all
    sources that hold the document; other columns are ignored. A null source is a source of its own. Documents
    without words are used once and add nothing. The same rows and seed give the same mix, however the
    rows are distributed. Only sums by membership pattern reach the driver.

    Returns one row per document (``doc_id``, ``size`` in words, ``sources``, ``copies`` it is used and
    the words ``taken`` by them) and one row per source (``source``, ``source_size``, ``target``).
    """
    members = F.array("source") if members is None else F.array_sort(members)
    sized = materialise(documents.select("doc_id", word_count("text").alias("size"), members.alias("sources")).select(
        "*", F.to_json("sources").alias("pattern"), F.xxhash64(F.lit(seed), "doc_id").alias("draw")).withColumn(
        "bucket", F.pmod("draw", F.lit(BUCKETS))))
    held = sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")).collect()
    supply = {frozenset(r.sources): r.words for r in held}
    sizes = {s: sum(w for p, w in supply.items() if s in p) for p in supply for s in p}
    targets = source_targets(sizes, weights, share, repeats)
    taken = cheapest_flow(supply, targets, repeats)
    spark = sized.sparkSession
    plan = spark.createDataFrame(
        [(r.pattern, *divmod(taken[frozenset(r.sources)], r.words or 1)) for r in held], "pattern string, passes long, rest long")
    report = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes], "source string, source_size long, target double")
    return _drawn(sized, plan), report


def _drawn(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Use each pattern's documents ``passes`` times, and some once more to fill up ``rest`` words.

    Documents are taken in drawn order until one doesn't fit. Then those that fit what is still open have
    their turn, and so on until none fits, so a pattern ends short by less than its shortest document left.
    """
    open_ = plan.select("pattern", "passes", F.col("rest").alias("open"))
    left, parts = sized, []
    while True:
        placed = left.join(F.broadcast(open_), "pattern")
        fits = (F.col("size") > 0) & (F.col("size") <= F.col("open"))
        parts.append(placed.where(~fits).withColumn("more", F.lit(0)))
        turn = materialise(_in_order(placed.where(fits)))
        parts.append(turn.where("more = 1"))
        spent = turn.where("more = 1").groupBy("pattern").agg(F.sum("size").alias("spent")).collect()
        if not spent:
            break
        now = open_.sparkSession.createDataFrame([(r.pattern, r.spent) for r in spent], "pattern string, spent long")
        open_ = materialise(open_.join(F.broadcast(now), "pattern", "left").select(
            "pattern", "passes", (F.col("open") - F.coalesce("spent", F.lit(0))).alias("open")))
        left = turn.where("more = 0").select(*sized.columns)
    columns = ["doc_id", "size", "sources", "passes", "more"]
    used = reduce(DataFrame.unionByName, [part.select(*columns) for part in parts])
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("passes") + F.col("more"))
    return used.select("doc_id", "size", "sources", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def _in_order(fitting: DataFrame) -> DataFrame:
    """Mark with ``more`` the documents that come, in drawn order, before their pattern's ``open`` words are used up.

    The order is cut by bucket sums first, so only one small bucket of each pattern is ever sorted.
    """
    by_bucket = Window.partitionBy("pattern").orderBy("bucket")
    sums = fitting.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"), F.first("open").alias("open"))
    cut = sums.withColumn("upto", F.sum("words").over(by_bucket)).where("upto > open").groupBy("pattern").agg(
        F.min(F.struct("bucket", (F.col("open") - F.col("upto") + F.col("words")).alias("room"))).alias("cut"))
    placed = fitting.join(F.broadcast(materialise(cut)), "pattern", "left")
    at_cut = F.coalesce(F.col("bucket") == F.col("cut.bucket"), F.lit(False))
    in_order = Window.partitionBy("pattern").orderBy("draw", "doc_id")
    last = placed.where(at_cut).withColumn("more", (F.sum("size").over(in_order) <= F.col("cut.room")).cast("int"))
    before = F.coalesce(F.col("bucket") < F.col("cut.bucket"), F.lit(True))
    return last.unionByName(placed.where(~at_cut).withColumn("more", before.cast("int"))).drop("cut")
