"""Mix sources to target weights by exact word budgets.

Each source gets a share of the whole budget by its weight, but never more
than a number of repeats of itself. Whole repeats of a source cover most of
its target. What remains is a subset-sum problem over its documents, solved on
the count of documents per exact length: a proportional part of every length,
then a bounded knapsack for the last words. Which documents of a length are
taken is decided by a seeded draw.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch

WORD = r"[^\x20\x09-\x0D]+"
_RANKED = 20_000  # documents of one source and length that one task orders
_KNAPSACK = 1 << 15  # words that the knapsack composes at least, if the budget has them
_RESERVES = (0, _KNAPSACK, 8 * _KNAPSACK)  # words kept back from the proportional part, more if fewer leave a gap


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``.

    The sum never exceeds the budget. Up to the largest reserve it is the best
    that any choice gives; above that, the knapsack composes the last words
    from what the proportional part leaves of each length.
    """
    best = np.zeros(len(lengths), np.int64)
    total = int(lengths @ counts)
    if budget <= 0 or total == 0:
        return best
    if budget >= total:
        return counts.astype(np.int64)
    for reserve in _RESERVES:
        chosen = _filled(lengths, counts, budget, reserve)
        best = max(best, chosen, key=lambda c: int(lengths @ c))
        if int(lengths @ best) == budget or reserve >= budget:
            break
    return best


def _filled(lengths: np.ndarray, counts: np.ndarray, budget: int, reserve: int) -> np.ndarray:
    """An equal part of the documents of every length, and the best knapsack for what that leaves of the budget."""
    share = counts * (max(0, budget - reserve) / int(lengths @ counts))
    chosen = np.minimum(np.floor(share).astype(np.int64), counts)
    left = budget - int(lengths @ chosen)
    for i in np.argsort(chosen - share, kind="stable"):  # one more where rounding took most
        if 0 < lengths[i] <= left - max(reserve, _KNAPSACK) and chosen[i] < counts[i]:
            chosen[i] += 1
            left -= int(lengths[i])
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    last = np.full(left + 1, -1)
    items = []  # (index, how many documents): each length's spare documents in powers of two
    for i in np.flatnonzero((lengths > 0) & (lengths <= left) & (chosen < counts)):
        spare, part = min(int(counts[i] - chosen[i]), left // int(lengths[i])), 1
        while spare > 0 and not reached[left]:
            part = min(part, spare)
            step = part * int(lengths[i])
            new = np.flatnonzero(reached[:left + 1 - step] & ~reached[step:]) + step
            last[new], reached[new] = len(items), True
            items.append((i, part))
            spare, part = spare - part, part * 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, part = items[last[at]]
        chosen[i] += part
        at -= part * int(lengths[i])
    return chosen


def source_targets(totals: DataFrame, most: float, share: float) -> DataFrame:
    """Add ``target``: ``share`` of all words dealt by ``weight``, none above ``most`` times ``source_size``.

    What a capped source can't use goes to the others by weight. Sources are
    taken in the order in which they would reach their cap; the level at the
    first that doesn't is the one all uncapped sources get.
    """
    cap = F.col("source_size") * float(most)
    turn = Window.orderBy(cap / F.col("weight"), "rank")
    after = turn.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(1))
    before = F.coalesce(F.sum(cap).over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    levels = totals.withColumn("budget", F.sum("source_size").over(every) * float(share)).withColumn(
        "level", (F.col("budget") - before) / F.sum("weight").over(after))
    level = F.max(F.when(cap > F.col("level") * F.col("weight"), F.col("level"))).over(every)
    return levels.withColumn("target", F.coalesce(F.least(cap, level * F.col("weight")), cap)).drop("budget", "level")


def mix_sources(docs: DataFrame, scratch: Scratch, *, weights: DataFrame | None = None, most: int = 3,
                share: float = 1.0, seed: int = 42, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``(doc_id, size, source_size, target, times, taken)`` for every row.

    ``times`` says how often the mix uses the document and ``taken`` how many
    words that gives. ``weights(source, weight)`` names the sources' weights;
    without it they weigh 1, 2, 3, 1, ... in order of their names, a null
    source last. A null or empty text has size 0 and is used as often as its
    source is repeated whole. Rows that repeat an id are drawn one by one. An
    empty input gives an empty result.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = scratch.keep(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"),
                                     F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw")), "sized")
    lengths = scratch.keep(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "lengths")
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    if weights is None:
        totals = totals.withColumn("weight", (F.col("rank") - 1) % 3 + 1)
    else:
        named = weights.select(F.col("source").alias("named"), "weight")
        totals = totals.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    targets = scratch.keep(source_targets(totals, most, share), "targets")

    def planned(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        whole, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        repeats = min(int(target // whole), most) if whole else 0
        rest = round(target - repeats * whole) if repeats < most else 0
        rows["repeats"] = repeats
        rows["chosen"] = fill_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), rest)
        return rows[["rank", "size", "n", "source_size", "target", "repeats", "chosen"]]

    known = F.col("source").eqNullSafe(F.col("of"))
    ranks = targets.withColumnRenamed("source", "of")
    plan = lengths.join(ranks, known).groupBy("rank").applyInPandas(
        planned, "rank int, size long, n long, source_size long, target double, repeats int, chosen long")
    plan = scratch.keep(plan, "plan")
    # A length that very many documents share is drawn in parts of bounded size.
    part = F.pmod(F.col("draw"), F.ceil(F.col("n") / _RANKED)).alias("part")
    planned_docs = (sized.join(ranks.select("of", "rank"), known).join(plan, ["rank", "size"])
                    .select("doc_id", "draw", "rank", "size", "source_size", "target", "repeats", "chosen", part))
    parts = planned_docs.groupBy("rank", "size", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("rank", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    turn = F.row_number().over(Window.partitionBy("rank", "size", "part").orderBy("draw", "doc_id"))
    times = F.col("repeats") + (F.col("earlier") + F.col("turn") <= F.col("chosen")).cast("int")
    return (planned_docs.withColumn("turn", turn).join(parts, ["rank", "size", "part"])
            .select("doc_id", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes of each, sources weighing 1, 2, 3 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, Scratch(spark, "mix"))


def mixed(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents as often as the mix uses them; all columns stay. Rows that share an id, or have none, are used alike."""
    times = mix_sources(docs, scratch).groupBy("doc_id").agg(F.max("times").alias("times")).where("times > 0")
    # The ids grow with the corpus, so they are never broadcast.
    times = scratch.keep(times.withColumnRenamed("doc_id", "used"), "times").hint("merge")
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    used = rows.join(times, F.col("doc_id").eqNullSafe(F.col("used")))
    return used.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
