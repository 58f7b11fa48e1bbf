"""Whether archive and live data agree on the days that both cover.

Every archive row of a city and day counts against every live row of it.  The pairs are never
formed: their number and the sum of their differences follow from each side's own count and sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.scoring import tenths_from_score
from ..functions.values import null_if_nan
from ..schemas import MEASURES

GAPS = {"temp_gap": "temp_C", "rain_gap": "rain_1d", "wind_gap": "wind_speed", "score_gap": "_tenths"}


def _day_sums(scored: DataFrame, side: str) -> DataFrame:
    rows = scored.withColumns({c: null_if_nan(c) for c in MEASURES}).dropDuplicates()
    rows = rows.withColumn("_tenths", tenths_from_score("comfort_score"))
    sums = [f(c).alias(f"{side}_{kind}_{gap}") for gap, c in GAPS.items() for kind, f in (("n", F.count), ("sum", F.sum))]
    return rows.groupBy("city", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias(f"{side}_rows"), F.count_if("is_ideal_day").alias(f"{side}_ideal"), *sums)


def archive_live_agreement(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Mean differences, live minus archive, and shared ideal-day verdicts per city and month.

    Both sides are scored rows.  Repeated rows count once, and NaN counts as null.
    """
    days = _day_sums(archive.where(F.col("city").isNotNull()), "a").join(_day_sums(live, "l"), ["city", "day"])
    same = (F.col("a_ideal") * F.col("l_ideal")
            + (F.col("a_rows") - F.col("a_ideal")) * (F.col("l_rows") - F.col("l_ideal")))
    aggregates = [F.sum(F.col("a_rows") * F.col("l_rows")).alias("pairs"), F.sum(same).alias("_same")]
    for gap in GAPS:
        a_n, a_sum, l_n, l_sum = (F.col(f"{side}_{kind}_{gap}") for side in "al" for kind in ("n", "sum"))
        aggregates += [F.sum(a_n * l_n).alias(f"_n_{gap}"),
                       F.sum(F.coalesce(a_n * l_sum - l_n * a_sum, F.lit(0))).alias(f"_sum_{gap}")]
    months = days.groupBy("city", F.date_format("day", "MMMM").alias("month")).agg(*aggregates)
    # Scores are summed in tenths.
    gaps = [F.try_divide(F.col(f"_sum_{gap}").cast("double"), F.col(f"_n_{gap}") * F.lit(10 if gap == "score_gap" else 1)).alias(gap)
            for gap in GAPS]
    return months.select("city", "month", "pairs", *gaps, (F.col("_same") / F.col("pairs")).alias("ideal_agreement"))
