"""Forecasts of the coming days, scored for comfort and compared with what was recorded later.

The slots of a forecast are grouped by date inside the fetch's own row, so only a few sums per
day are ever shuffled, never payload text.  Measures are summed as whole millionths: sums are
exact, each mean is one division, and a mean of exactly 22 °C counts as 22.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.scoring import comfort_flags, comfort_tenths, ideal_day
from ..schemas import SCORING_INPUTS
from .base import has_scoring_inputs
from .forecast import classify_fetches

MILLION = 1_000_000
# Scoring input and its place in a forecast slot.
SLOT_PATHS = {"temp_C": "$.main.temp", "rain_1d": '$.rain["3h"]', "wind_speed": "$.wind.speed", "humidity": "$.main.humidity"}


def _slots() -> str:
    """Date and measures, in millionths, of each slot.  Absent rain is none; a null one is unknown."""
    fields = ["'day', try_cast(left(try_variant_get(s, '$.dt_txt', 'string'), 10) AS date)"]
    for name, path in SLOT_PATHS.items():
        value = f"try_variant_get(s, '{path}', 'decimal(24,6)')"
        if name == "rain_1d":
            rain_null = "coalesce(is_variant_null(try_variant_get(s, '$.rain', 'variant')), false)"
            value = f"if(try_variant_get(s, '{path}', 'variant') IS NULL AND NOT {rain_null}, 0, {value})"
        fields.append(f"'{name}', CAST({value} * {MILLION} AS bigint)")
    return f"transform(_list, s -> named_struct({', '.join(fields)}))"


def _total(slots: Column, name: str) -> Column:
    """Sum and number of the values that are there."""
    values = F.filter(F.transform(slots, lambda s: s[name]), lambda x: x.isNotNull())
    return F.struct(F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x).alias("sum"), F.size(values).alias("n"))


def forecast_days(payloads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``fetch_id, city, run_ts, days`` of fetches whose payload is valid JSON with a non-empty list.

    ``carry`` names further columns to keep.
    ``days`` holds for each date its ``day``, its number of ``slots`` and the sum and number of each
    scoring input.  Records that landed twice come twice.
    """
    kept = ["fetch_id", "city", "run_ts", *carry]
    lists = payloads.select(*kept, F.try_variant_get(
        F.try_parse_json("payload"), "$.list", "array<variant>").alias("_list")).where(F.size("_list") > 0)
    slots = lists.select(*kept, F.expr(_slots()).alias("_slots"))
    dates = F.filter(F.array_distinct(F.transform("_slots", lambda s: s["day"])), lambda d: d.isNotNull())

    def one_day(day: Column) -> Column:
        own = F.filter("_slots", lambda s: s["day"] == day)
        return F.struct(day.alias("day"), F.size(own).cast("long").alias("slots"),
                        *[_total(own, c).alias(c) for c in SCORING_INPUTS])

    return slots.select(*kept, F.transform(dates, one_day).alias("days"))


def _scored(days: DataFrame) -> DataFrame:
    """Turns sums into means and scores them; days that lack a measure are left out."""
    complete = days.where(F.least(*[F.col(f"{c}.n") for c in SCORING_INPUTS]) > 0)
    means = complete.withColumns({c: F.col(f"{c}.sum") / (F.col(f"{c}.n") * F.lit(MILLION)) for c in SCORING_INPUTS})
    return means.withColumns(comfort_flags()).withColumns(
        {"comfort_score": comfort_tenths() / F.lit(10.0), "is_ideal_day": ideal_day()})


def _unpacked(fetches: DataFrame) -> DataFrame:
    """One row for each date, or one without a date, which scoring leaves out.

    Before a plain ``inline`` Spark filters on the size of ``days``, and works payloads out anew for that.
    """
    days = fetches.select(*[c for c in fetches.columns if c != "days"], F.inline_outer("days"))
    return days.withColumn("lead_days", F.date_diff("day", F.to_date("run_ts")))


def scored_forecast_days(payloads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per fetch and date that it forecasts, scored; works on streams too."""
    return _scored(_unpacked(forecast_days(payloads, carry)))


def forecast_outlook(payloads: DataFrame) -> DataFrame:
    """Every day of each city's latest usable forecast, scored for comfort."""
    latest = forecast_days(payloads).groupBy("city").agg(
        F.max_by(F.struct("fetch_id", "run_ts", "days"), F.struct("run_ts", "fetch_id")).alias("f"))
    return _scored(_unpacked(latest.select("city", "f.*"))).select(
        "city", F.col("day").alias("forecast_date"), "fetch_id", "lead_days", "slots", *SCORING_INPUTS,
        "comfort_score", "is_ideal_day")


def fill_missing_days(payloads: DataFrame) -> DataFrame:
    """Each city's days from its first to its last stored one, gaps filled from earlier forecasts.

    A fetch that gives a daily row stores its run date; its other days are forecasts.  ``source``
    tells a ``stored`` day from one taken from a ``forecast`` and one that is ``missing``.  Later
    runs go before earlier ones, but no forecast before a stored day.
    """
    fetches = classify_fetches(forecast_days(payloads, ("payload", "error")), carry=("days",))
    days = _scored(_unpacked(fetches.select("fetch_id", "city", "run_ts", "reject_reason", "days"))).where("lead_days >= 0")
    stored = (F.col("lead_days") == 0) & F.col("reject_reason").isNull()
    values = ["fetch_id", "lead_days", *SCORING_INPUTS, "comfort_score", "is_ideal_day"]
    best = days.withColumn("stored", stored).groupBy("city", F.col("day").alias("date")).agg(
        F.max_by(F.struct("stored", *values), F.struct("stored", "run_ts", "fetch_id")).alias("d"))
    spans = best.where("d.stored").groupBy("city").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = spans.select("city", F.explode(F.sequence("first", "last")).alias("date"))
    source = F.when(F.col("d.stored"), "stored").when(F.col("d").isNotNull(), "forecast").otherwise("missing")
    return calendar.join(best, ["city", "date"], "left").select(
        "city", "date", source.alias("source"), *[F.col(f"d.{c}").alias(c) for c in values])


def recorded_days(daily: DataFrame) -> DataFrame:
    """Means of the scoring inputs per city and date of distinct complete readings, scored."""
    rows = daily.where(has_scoring_inputs()).dropDuplicates()
    whole = lambda c: F.round(F.col(c) * MILLION).cast("long")
    sums = rows.groupBy("city", F.to_date("timestamp").alias("day")).agg(
        *[F.struct(F.sum(whole(c)).alias("sum"), F.count(c).alias("n")).alias(c) for c in SCORING_INPUTS])
    return _scored(sums)


def forecast_accuracy(payloads: DataFrame, daily: DataFrame) -> DataFrame:
    """Per city and lead time, how far forecasts lie from the readings of the day they were made for."""
    fetches = forecast_days(payloads).dropDuplicates(["fetch_id"])
    ahead = _scored(_unpacked(fetches)).select("city", "day", "lead_days", "temp_C", "is_ideal_day")
    actual = recorded_days(daily).select("city", "day", F.col("temp_C").alias("actual_C"), F.col("is_ideal_day").alias("was_ideal"))
    error = F.col("temp_C") - F.col("actual_C")
    return ahead.join(actual, ["city", "day"]).groupBy("city", "lead_days").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg((F.col("is_ideal_day") == F.col("was_ideal")).cast("int")).alias("ideal_agreement"))
