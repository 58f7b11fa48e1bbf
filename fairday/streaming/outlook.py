"""Changes of the outlook for coming days, as newer forecasts stream in.

For every city and date the state holds the known outlook: the run and fetch it came from and its
score.  A forecast of a later run takes its place, and where the score differs, that is a change.
An older forecast that lands late and a repeated delivery are not later, so they change nothing.

Batches must follow the order of ``landed_at``; within a batch rows may come in any order.  One
group is the forecasts that a batch brings for one city and the dates of one year.  A group for
each date would hold only a few rows, and handing over a group costs far more than its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.scoring import comfort_tenths
from ..operators.outlook import scored_forecast_days
from .common import epoch_folder, read_epochs, run_available

CHANGE_SCHEMA = ("city string, forecast_date date, fetch_id bigint, landed_at timestamp_ntz, old_score double, "
                 "new_score double, is_ideal_day boolean")
#: The known outlooks of a city's dates in one year, as lists side by side.  Run times are kept as
#: text, which sorts like the time and needs no time zone.
STATE_SCHEMA = "days array<date>, runs array<string>, fetch_ids array<bigint>, tenths array<int>"


def _changes(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(parts).sort_values(["landed_at", "fetch_id"])
    known = {day: outlook for day, *outlook in zip(*state.get)} if state.exists else {}
    found = []
    for r in rows.itertuples(index=False):
        old = known.get(r.day)
        if old and (r.run, r.fetch_id) <= tuple(old[:2]):
            continue
        if old and old[2] != r.tenths:
            found.append((key[0], r.day, r.fetch_id, r.landed_at, old[2] / 10, r.tenths / 10, r.is_ideal_day))
        known[r.day] = [r.run, r.fetch_id, r.tenths]
    state.update((list(known), *map(list, zip(*known.values()))))
    if found:
        yield pd.DataFrame(found, columns=["city", "forecast_date", "fetch_id", "landed_at", "old_score", "new_score",
                                           "is_ideal_day"])


def outlook_changes(payloads: DataFrame) -> DataFrame:
    """A stream of changes from a stream of landed forecast payloads."""
    days = scored_forecast_days(payloads, carry=("landed_at",)).where(F.col("day") >= F.to_date("landed_at"))
    return days.select(
        "city", F.year("day").alias("year"), "day", "fetch_id", "landed_at",
        F.date_format("run_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("run"),
        comfort_tenths().alias("tenths"), "is_ideal_day").groupBy("city", "year").applyInPandasWithState(
        _changes, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run_changes(stream: DataFrame, out: str, checkpoint: str) -> None:
    def write(rows: DataFrame, epoch_id: int) -> None:
        rows.write.mode("overwrite").parquet(epoch_folder(out, epoch_id))

    run_available(outlook_changes(stream), write, checkpoint)


def changes(spark: SparkSession, out: str) -> DataFrame:
    """Every change found so far."""
    rows = read_epochs(spark, out)
    return spark.createDataFrame([], CHANGE_SCHEMA) if rows is None else rows.drop("epoch")
