"""Exact grouped quantiles that survive a hot group.

Spark's ``percentile`` keeps one value->count map per group in a single task, and a plain window
over a group's values sorts the whole group in one task. A county can hold a tenth of all readings,
so here a group is spread over as many tasks as its values need, in the same way at every size:

1. ``groupBy(keys, value).count()``: repeated values collapse before the shuffle.
2. The counted values are partitioned by ranges of (keys, value) and stored with the number of
   their partition. A slice, one group's share of a partition, is never larger than a partition.
3. The counts of the slices, added up in order, tell which slices hold the wanted ranks. Only those
   are sorted, each on its own.

The result interpolates linearly at position ``p*(n-1)`` of the sorted values, the same rule
as numpy's default, Spark's ``percentile`` and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpanel.sources.sinks import staged


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` treating null keys as equal (groupBy keeps a null-key group)."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    return left.join(renamed, cond).drop(*[f"_rk_{k}" for k in keys])


def _ranks(probs: Sequence[float]) -> list[Column]:
    """The two zero-based ranks that each quantile lies between, for a group of ``_n`` values."""
    out = []
    for p in probs:
        low = F.floor(F.lit(float(p)) * (F.col("_n") - 1))
        out += [low, F.least(low + 1, F.col("_n") - 1)]
    return out


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    prefix: str = "percentile_", moments: bool = False) -> DataFrame:
    """One row per group of ``keys`` with a column ``{prefix}{100p}`` for each p in ``probs``.

    With ``moments`` the row also carries avg_val, variance (sample, two-pass: squared
    deviations from the group mean), min_val and max_val, computed from the same counted values.

    Nulls are ignored; a group without values has no row (join it left to keep it).
    """
    keys = list(keys)
    if not keys:
        whole_table = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs, prefix, moments)
        return whole_table.drop("_all")
    x = F.col(value)
    counts = staged(df.where(x.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
                      .repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()))
    slices = counts.groupBy(*keys, "_part").agg(F.sum("_c").alias("_in"), F.sum(F.col("_c") * x).alias("_sum"),
                                                F.min(x).alias("_low"), F.max(x).alias("_high"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    slices = staged(slices.withColumn("_base", F.sum("_in").over(upto) - F.col("_in"))
                          .withColumn("_n", F.sum("_in").over(group)))

    ranks = _ranks(probs)
    wanted = F.exists(F.array(*ranks), lambda r: (r >= F.col("_base")) & (r < F.col("_base") + F.col("_in")))
    holding = slices.where(wanted).select(*keys, "_part", "_base", "_n")
    within = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (_join_on_keys(counts, holding, [*keys, "_part"])
              .withColumn("_end", F.col("_base") + F.sum("_c").over(within)))
    picked = ranked.groupBy(*keys).agg(
        F.max("_n").alias("_n"),
        *[F.max(F.when((F.col("_end") - F.col("_c") <= r) & (r < F.col("_end")), x)).alias(f"_v{j}")
          for j, r in enumerate(ranks)])

    columns = []
    for i, p in enumerate(probs):
        low, high = F.col(f"_v{2 * i}"), F.col(f"_v{2 * i + 1}")
        place = F.lit(float(p)) * (F.col("_n") - 1)
        part = place - F.floor(place)
        columns.append(F.when(part == 0, low).otherwise(low + (high - low) * part).alias(f"{prefix}{round(p * 100)}"))
    if not moments:
        return picked.select(*keys, *columns)
    stats = slices.groupBy(*keys).agg((F.sum("_sum") / F.sum("_in")).alias("avg_val"),
                                      F.min("_low").alias("min_val"), F.max("_high").alias("max_val"))
    spread = (_join_on_keys(counts, stats, keys).groupBy(*keys)
              .agg(F.sum(F.col("_c") * (x - F.col("avg_val")) ** 2).alias("_ss")))
    whole = _join_on_keys(_join_on_keys(picked, stats, keys), spread, keys)
    variance = F.when(F.col("_n") > 1, F.col("_ss") / (F.col("_n") - 1)).alias("variance")
    return whole.select(*keys, "avg_val", variance, "min_val", "max_val", *columns)
