"""Mixing sources to target weights by apportionment of equal blocks of words.

A source's target is its share of the mixture by weight, up to a limit of repeats. The mixture is
counted in blocks of equal size, which go to the sources by highest quotients (Sainte-Laguë), and
within a source to its shards in the same way. A shard lines up its documents in a seeded order
and gives its quota of blocks from the start of that line, going round again for repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpanel.llm import tables

BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000
SHARD_ROWS = 2_000


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats by the highest quotients votes / (2 * seats so far + 1), no one above ``most``.

    The divisor at which the rounded shares add up is found by bisection, which gives the seats
    that handing them out one at a time would give; ties at the last seats go to the first ones.
    """
    votes, most = np.asarray(votes, float), np.asarray(most, np.int64)
    seats = int(min(seats, most[votes > 0].sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    given = lambda divisor: np.minimum(most, np.floor(votes / divisor + 0.5).astype(np.int64))
    low, high = votes[votes > 0].min() / (2.0 * most.max() + 2), votes.max() * 2 + 1
    for _ in range(200):
        middle = (low * high) ** 0.5
        if not low < middle < high:
            break
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    got = given(high)
    while (left := seats - int(got.sum())) > 0:
        quotient = np.where((got < most) & (votes > 0), votes / (2 * got + 1), -1.0)
        best = np.argsort(-quotient, kind="stable")[:left]
        got[best[quotient[best] > 0]] += 1
    return got


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, repeats: float) -> np.ndarray:
    """Shares of ``total`` by weight; what exceeds ``repeats`` times a size is shared out again."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    full, out = np.zeros(len(sizes), bool), np.zeros(len(sizes))
    while True:
        left, free = total - (repeats * sizes[full]).sum(), weights[~full].sum()
        out = np.where(full, repeats * sizes, weights * (left / free if free else 0.0))
        above = ~full & (out > repeats * sizes)
        if not above.any():
            return out
        full |= above


def _sources(sized: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Per source its size, target and quota of blocks. This plans one row per source, not documents."""
    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place", kind="stable").reset_index(drop=True)
        weight = np.resize(np.array(weights, float), len(pdf))
        goal = targets(pdf["source_size"], weight, share * pdf["source_size"].sum(), repeats)
        most = np.ceil(repeats * pdf["source_size"] / BLOCK_WORDS)
        quota = apportion(goal, round(goal.sum() / BLOCK_WORDS), most)
        return pdf.assign(target=goal, quota=quota)[["source", "source_size", "shards", "target", "quota"]]

    each = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    each = each.select("source", "source_size", F.greatest(
        F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS), F.ceil(F.col("n") / SHARD_ROWS)).alias("shards"),
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("place"),
        F.lit(0).alias("all"))
    return each.groupBy("all").applyInPandas(
        plan, "source string, source_size long, shards long, target double, quota long")


def _shards(cells: DataFrame, repeats: int) -> DataFrame:
    """The blocks of each shard: the source's quota apportioned by the shards' sizes."""
    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("shard").reset_index(drop=True)
        most = np.ceil(repeats * pdf["shard_size"] / BLOCK_WORDS)
        return pdf.assign(blocks=apportion(pdf["shard_size"], int(pdf["quota"].iloc[0]), most))

    return cells.groupBy("source").applyInPandas(
        plan, "source string, shard long, source_size long, target double, quota long, shard_size long, blocks long")


def mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
            seed: int = 11, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, size, source_size, target, taken (words, repeats counted).

    Sources in order of code points, null last, carry ``weights`` in turn and share ``share`` times
    all words; none is repeated more than ``repeats`` times. A null text has no words and is never
    taken. Equal seeds give equal results. Rows with equal ids are separate documents.
    """
    sized = tables.stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(tables.WORD)), F.lit(0)).cast("long").alias("size")))
    sources = tables.stored(_sources(sized, weights, share, repeats))
    plan = sources.withColumnRenamed("source", "of")
    dealt = sized.join(plan, sized["source"].eqNullSafe(plan["of"])).withColumn(
        "shard", F.pmod(F.xxhash64("id", F.lit(seed)), "shards"))
    cells = _shards(dealt.groupBy("source", "shard", "source_size", "target", "quota")
                    .agg(F.sum("size").alias("shard_size")), repeats)
    cells = cells.select(F.col("source").alias("of"), F.col("shard").alias("in_shard"), "shard_size",
                         F.least(F.col("blocks") * BLOCK_WORDS, F.lit(repeats) * F.col("shard_size")).alias("words"))
    line = (Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "row")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = dealt.withColumn("start", F.sum("size").over(line) - F.col("size"))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - rounds * F.col("shard_size") - F.col("start")
    return (placed.join(cells, placed["source"].eqNullSafe(cells["of"]) & (placed["shard"] == cells["in_shard"]))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).cast("long")
                    .alias("taken")))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mixture itself, with the columns of ``docs``: each row as often as the mixture takes it, always whole.

    Where a shard's last block ends inside a document, that one is taken once more if at least half
    of its words are due, so a shard misses its words by half a document at most. Documents without
    words are left out; rows with one id are taken alike.
    """
    taken = (mixture(docs, id_col=id_col, text_col=text_col, **options).where("taken > 0")
             .groupBy(F.col(id_col).alias("mixed_id")).agg(F.max(F.struct("taken", "size")).alias("mix")))
    # Whole rows go along as one column, so that no name in ``docs`` can clash.
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("doc"))
    times = F.round(F.col("mix.taken") / F.col("mix.size")).cast("int")
    return (rows.join(taken, rows["id"].eqNullSafe(taken["mixed_id"])).where(times > 0)
            .select("doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture of all sources takes."""
    return mixture(tables.read(spark, data_dir, "documents"))
