"""Data-quality profiles and distribution summaries of the daily measures.

Whole-table statistics that feed a second pass (means and deviations for z-scores, ranges
for histogram edges, bandwidths for densities) are computed as one aggregate row and read
back as literals, so the second pass is a plain filter or aggregate that pushes into the
scan.  Exact quantiles come from value counts (:mod:`fairday.operators.stats`); the
approximate variants use ``percentile_approx`` in one bounded-memory pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from ..functions.values import null_if_nan, require_measure
from ..schemas import MEASURES
from .base import scoring_base
from .stats import exact_quantiles, kernel_density, value_counts

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _long_measures(df: DataFrame, columns, keep=()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), null_if_nan(c).alias("value")) for c in columns])
    return df.select(*keep, F.inline(pairs))


def _one_row(df: DataFrame) -> dict:
    """Collect a single aggregate row (a bounded result, never data) as a dict."""
    return df.first().asDict()


def describe_columns(daily: DataFrame, columns=MEASURES) -> DataFrame:
    spark = daily.sparkSession
    long = _long_measures(daily, columns)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(value_counts(long, ["column_name"], "value"), ["column_name"], QUARTILES)
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(basic, "column_name", "left").join(q.drop("n"), "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", "stddev", "min", "p25", "p50", "p75", "max")


def all_null_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Null count (NaN included) and all-null flag for every column of ``df``."""
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"n_{f.name}"))
    row = _one_row(df.agg(*aggs))
    data = [(table_name, f.name, int(row[f"n_{f.name}"]), int(row[f"n_{f.name}"]) == int(row["_rows"]))
            for f in df.schema.fields]
    return spark.createDataFrame(data, "table_name string, column_name string, null_count bigint, all_null boolean")


def zscore_outliers(daily: DataFrame, column: str = "temp_C", threshold: float = 4.0) -> DataFrame:
    """Rows whose value lies more than ``threshold`` population deviations above the mean."""
    require_measure(column)
    v = null_if_nan(column)
    st = _one_row(daily.agg(F.avg(v).alias("mean"), F.stddev_pop(v).alias("sd")))
    schema = "city string, timestamp timestamp_ntz, extracted_at timestamp_ntz, value double, z double"
    if st["sd"] is None or st["sd"] == 0:
        return daily.sparkSession.createDataFrame([], schema)
    mean, sd = float(st["mean"]), float(st["sd"])
    z = (v - F.lit(mean)) / F.lit(sd)
    # The bound on the raw value is pushed into the scan; z is then checked exactly.
    rows = daily.where(F.col(column) > F.lit(mean + threshold * sd * (1 - 1e-12) - 1e-12))
    return rows.select("city", "timestamp", "extracted_at", v.alias("value"), z.alias("z")).where(
        F.col("z") > F.lit(float(threshold)))


def histogram(daily: DataFrame, column: str = "temp_C", bins: int = 50, city: str | None = None) -> DataFrame:
    require_measure(column)
    spark = daily.sparkSession
    rows = daily if city is None else daily.where(F.col("city") == F.lit(city))
    vals = rows.select(null_if_nan(column).alias("x")).where(F.col("x").isNotNull())
    st = _one_row(vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n")))
    schema = "bin int, lower double, upper double, count bigint"
    if not st["n"]:
        return spark.createDataFrame([], schema)
    lo, hi = float(st["lo"]), float(st["hi"])
    if lo == hi:
        return spark.createDataFrame([(1, lo, hi, int(st["n"]))], schema)
    w = (hi - lo) / bins
    raw = F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int") + 1
    # Correct the float division against the bin edges, then put the maximum in the last bin.
    fixed = (F.when(F.col("x") < F.lit(lo) + (raw - 1) * F.lit(w), raw - 1)
             .when(F.col("x") >= F.lit(lo) + raw * F.lit(w), raw + 1).otherwise(raw))
    counted = (vals.select(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counted, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def histogram_by_city(daily: DataFrame, column: str = "temp_C", bins: int = 30) -> DataFrame:
    """Per-city counts on bin edges shared by all cities (edges from the whole column)."""
    require_measure(column)
    vals = daily.select("city", null_if_nan(column).alias("x")).where(F.col("x").isNotNull())
    st = _one_row(vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")))
    if st["lo"] is None:
        return daily.sparkSession.createDataFrame([], "city string, bin int, lower double, upper double, count bigint")
    lo, hi = float(st["lo"]), float(st["hi"])
    w = (hi - lo) / bins if hi > lo else 0.0
    b = (F.lit(1) if w == 0 else
         F.least(F.greatest(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins)))
    counted = vals.groupBy("city", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return counted.select("city", "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
                          (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"), "count")


def density_curve(daily: DataFrame, column: str = "temp_C", points: int = 200, pad: float = 3.0) -> DataFrame:
    """Gaussian kernel density on a grid; bandwidth s * n^(-1/5) with the sample deviation."""
    require_measure(column)
    spark = daily.sparkSession
    vals = daily.select(null_if_nan(column).alias("value")).where(F.col("value").isNotNull())
    st = _one_row(vals.agg(F.count("value").alias("n"), F.stddev_samp("value").alias("s"),
                           F.min("value").alias("lo"), F.max("value").alias("hi")))
    if st["n"] < 2 or not st["s"]:
        return spark.createDataFrame([], "grid_index int, x double, density double")
    n, s = int(st["n"]), float(st["s"])
    h = s * math.pow(n, -0.2)
    stats = spark.createDataFrame([(0, n, h, float(st["lo"]), float(st["hi"]))],
                                  "_g int, n bigint, h double, lo double, hi double")
    vc = value_counts(vals.withColumn("_g", F.lit(0)), ["_g"], "value")
    return kernel_density(vc, stats, ["_g"], points, pad).drop("_g")


#: A value on a fence is inside, also where the fence is off by rounding.
FENCE_ROUNDING = 1e-9


def box_statistics(daily: DataFrame, metrics=("rain_1d", "comfort_score")) -> DataFrame:
    """Per city and metric: quartiles, whiskers within 1.5 IQR and outlier counts."""
    base = scoring_base(daily)
    long = base.select("city", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))
    vc = value_counts(long, ["city", "metric"], "value")
    q = exact_quantiles(vc, ["city", "metric"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "_lo": F.col("q1") - 1.5 * F.col("iqr") - FENCE_ROUNDING,
        "_hi": F.col("q3") + 1.5 * F.col("iqr") + FENCE_ROUNDING})
    j = vc.join(q.select("city", "metric", "_lo", "_hi"), ["city", "metric"])
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    w = j.groupBy("city", "metric").agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(0)).alias("outliers"))
    return q.join(w, ["city", "metric"]).select(
        "city", "metric", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("long"))


def wind_distribution(daily: DataFrame, points: int = 100, pad: float = 2.0) -> DataFrame:
    """Per-city wind-speed density on a grid with quartiles, as drawn by a violin chart."""
    rows = daily.dropDuplicates().select("city", null_if_nan("wind_speed").alias("value")).where(
        F.col("value").isNotNull())
    vc = value_counts(rows, ["city"], "value")
    moments = rows.groupBy("city").agg(F.count("value").alias("n"), F.stddev_samp("value").alias("s"),
                                       F.min("value").alias("lo"), F.max("value").alias("hi"))
    moments = moments.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    dens = kernel_density(vc, moments.select("city", "n", "h", "lo", "hi"), ["city"], points, pad)
    q = exact_quantiles(vc, ["city"], {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return dens.join(q, "city").select("city", "grid_index", "x", "density", "q1", "median", "q3")


def data_quality_profile(daily: DataFrame, columns=MEASURES, z: float = 4.0) -> DataFrame:
    spark = daily.sparkSession
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        v = null_if_nan(c)
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__sd"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"), F.count_if(v < 0).alias(f"{c}__neg")]
    st = _one_row(daily.agg(*aggs))
    outl = []
    for c in columns:
        sd, mean = st[f"{c}__sd"], st[f"{c}__mean"]
        if sd is None or sd == 0:
            outl.append(F.lit(0).cast("long").alias(f"{c}__out"))
        else:
            outl.append(F.count_if((null_if_nan(c) - F.lit(mean)) / F.lit(sd) > F.lit(z)).alias(f"{c}__out"))
    out = _one_row(daily.agg(*outl))
    rows = st["_rows"]
    data = [(c, rows, rows - st[f"{c}__n"], st[f"{c}__neg"], out[f"{c}__out"], st[f"{c}__min"], st[f"{c}__max"],
             st[f"{c}__n"] == 0) for c in columns]
    return spark.createDataFrame(data, "column_name string, rows bigint, null_count bigint, negative_count bigint, "
                                       "outlier_count bigint, min double, max double, all_null boolean")


def approx_column_quartiles(daily: DataFrame, columns=MEASURES, accuracy: int = 10000) -> DataFrame:
    """Quartiles within 1/accuracy of rank in one pass with bounded memory per column."""
    long = _long_measures(daily, columns)
    return long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q")).select(
        "column_name", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_city_medians(daily: DataFrame, columns=("pressure", "humidity", "cloudiness", "precipitation_prob"),
                        accuracy: int = 10000) -> DataFrame:
    long = _long_measures(daily.dropDuplicates(), columns, keep=["city"])
    return (long.where(F.col("value").isNotNull()).groupBy("city", "column_name")
            .agg(F.count("value").alias("n"), F.percentile_approx("value", 0.5, accuracy).alias("median")))
