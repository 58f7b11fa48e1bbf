"""Exact order statistics and kernel densities built from value counts.

Exact quantiles never hold a group's values in one task's memory: values are first
reduced to (group, value, count) with map-side combining, running counts come from
:func:`running_position`, and each requested rank is picked by a conditional aggregate.
Kernel densities are sums over distinct values, so repeated values cost nothing extra.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from .ordering import running_position

SQRT_2PI = math.sqrt(2.0 * math.pi)


def value_counts(df: DataFrame, groups: list[str], value: str | Column, name: str = "value") -> DataFrame:
    """(groups..., value, cnt) over non-null values."""
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(*groups, v.alias(name)).where(F.col(name).isNotNull())
            .groupBy(*groups, name).agg(F.count(F.lit(1)).alias("cnt")))


def exact_quantiles(vc: DataFrame, groups: list[str], quantiles: dict[str, float],
                    value: str = "value") -> DataFrame:
    """Per group: ``n`` and each quantile, linear between closest ranks (rank q*(n-1) from 0)."""
    groups = list(groups) or []
    if not groups:
        vc = vc.withColumn("_g", F.lit(0))
        gcols = ["_g"]
    else:
        gcols = groups
    ranked = running_position(vc, order=[F.col(value), F.col("cnt")], groups=gcols, out="_end", weight="cnt")
    totals = vc.groupBy(*gcols).agg(F.sum("cnt").alias("n"))
    r = ranked.join(totals, gcols).withColumn("_start", F.col("_end") - F.col("cnt"))
    aggs = [F.first("n").alias("n")]
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when((F.col("_start") <= lo) & (lo < F.col("_end")), F.col(value))).alias(f"_{name}_lo"),
            F.max(F.when((F.col("_start") <= hi) & (hi < F.col("_end")), F.col(value))).alias(f"_{name}_hi"),
            F.first(pos - lo).alias(f"_{name}_frac"),
        ]
    out = r.groupBy(*gcols).agg(*aggs)
    for name in quantiles:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out = out.withColumn(name, lo_v + (hi_v - lo_v) * frac)
    out = out.drop(*[c for c in out.columns if c.startswith("_") and c != "_g"])
    return out.drop("_g") if not groups else out


def kernel_density(vc: DataFrame, stats: DataFrame, groups: list[str], points: int,
                   pad_bandwidths: float, value: str = "value") -> DataFrame:
    """Gaussian kernel density on an even grid per group.

    ``stats`` holds per group ``n``, ``h`` (bandwidth), ``lo`` and ``hi``; the grid runs from
    ``lo - pad*h`` to ``hi + pad*h`` inclusive in ``points`` steps.  Each distinct value adds
    ``cnt * phi((x - v) / h)`` at every grid point; partial sums combine map-side.
    """
    start = F.col("lo") - F.lit(pad_bandwidths) * F.col("h")
    step = (F.col("hi") - F.col("lo") + F.lit(2 * pad_bandwidths) * F.col("h")) / F.lit(points - 1)
    grid = (vc.join(stats, groups)
            .select(*groups, "cnt", value, "n", "h", start.alias("_x0"), step.alias("_dx"),
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")))
    u = (F.col("_x0") + F.col("grid_index") * F.col("_dx") - F.col(value)) / F.col("h")
    contrib = F.col("cnt") * F.exp(F.lit(-0.5) * u * u)
    summed = grid.groupBy(*groups, "grid_index").agg(
        F.sum(contrib).alias("_k"), F.first("_x0").alias("_x0"), F.first("_dx").alias("_dx"),
        F.first("n").alias("n"), F.first("h").alias("h"))
    return summed.select(
        *groups, F.col("grid_index").cast("int").alias("grid_index"),
        (F.col("_x0") + F.col("grid_index") * F.col("_dx")).alias("x"),
        (F.col("_k") / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))).alias("density"))
