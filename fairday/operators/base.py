"""The scoring base that every comfort analysis starts from.

Base rows are the distinct raw daily rows that carry all four scoring inputs (NaN counts as
missing), scored with the live profile.  Scores are kept as integer tenths (``tenths``)
so that means are exact ratios of integers, independent of partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ..functions.scoring import LIVE, ScoreProfile, comfort_flags, comfort_tenths, ideal_day
from ..schemas import SCORING_INPUTS


def has_scoring_inputs(columns=SCORING_INPUTS):
    cond = None
    for c in columns:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return cond


def in_year(rows: DataFrame, year: int | None) -> DataFrame:
    """Rows of one year (all if None), by a range of timestamps so that the bound reaches the scan."""
    if year is None:
        return rows
    start, end = (F.lit(dt.datetime(int(y), 1, 1)).cast("timestamp_ntz") for y in (year, int(year) + 1))
    return rows.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))


def scoring_base(daily: DataFrame, profile: ScoreProfile = LIVE) -> DataFrame:
    """Distinct complete rows plus flags, ``tenths``, ``comfort_score``, ``is_ideal_day``,
    ``month_no`` and ``year``."""
    rows = daily.where(has_scoring_inputs()).dropDuplicates()
    rows = rows.withColumns(comfort_flags(profile=profile))
    return rows.withColumns({
        "tenths": comfort_tenths(profile),
        "comfort_score": comfort_tenths(profile) / F.lit(10.0),
        "is_ideal_day": ideal_day(profile),
        "month_no": F.month("timestamp").cast("int"),
        "year": F.year("timestamp").cast("int"),
    })


def mean_score(tenths_sum, rows):
    """Mean score from a sum of tenths and a row count, one exact division."""
    return F.try_divide(F.col(tenths_sum).cast("double"), F.col(rows) * F.lit(10.0))


def ratio(num, den):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
