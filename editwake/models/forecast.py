"""Forecast hourly change volume for ingestion capacity planning."""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lag,
    lit,
    percentile_approx,
    pmod,
    sqrt,
    when,
    zeroifnull,
)

from editwake.functions.times import HOUR, SECOND, from_micros, floor_divide
from editwake.operators.calendar import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    fill_missing_hours,
    hourly_counts,
)
from editwake.sources.tables import read_table
from editwake.workspace import save

log = logging.getLogger(__name__)

# Half-life of an observation's exponentially decaying weight in the day-of-week factor.
_HALF_LIFE_WEEKS = 2
# Pseudocount, in changes, that smooths each day-of-week factor towards 1.
_PRIOR_CHANGES = 20


class ForecastErrors(NamedTuple):
    """Mean absolute errors of the forecast and of two naive baselines."""

    model: float
    training_mean: float
    week_before: float


class Forecast(NamedTuple):
    hours: DataFrame
    errors: ForecastErrors


def forecast_week(stored_changes: DataFrame, start: datetime) -> Forecast:
    """Forecast the week beginning at the UTC hour `start` from earlier data, and evaluate it.

    The forecast is the baseline count for the hour of day multiplied by a day-of-week factor.
    Both exclude outliers such as outages and traffic spikes.
    """
    start_hour = (
        int(start.replace(tzinfo=start.tzinfo or UTC).timestamp()) * SECOND // HOUR
    )
    horizon = range(start_hour, start_hour + HOURS_PER_WEEK)
    hour_number = col("hour_number")
    changes = col("changes")
    counts = save(
        hourly_counts(stored_changes).filter(hour_number < horizon.stop),
        "hourly_counts",
    ).rows
    hourly_df = save(
        _with_forecasts(fill_missing_hours(counts, covering=horizon), start_hour),
        "forecast",
    ).rows

    test_df = hourly_df.filter(hour_number >= start_hour)
    (training_mean,) = (
        hourly_df.filter(hour_number < start_hour).agg(zeroifnull(avg(changes))).first()
    )
    predictions = (col("forecast"), lit(training_mean), col("week_before"))
    errors = ForecastErrors(
        *test_df.agg(*(avg(F.abs(pred - changes)) for pred in predictions)).first()
    )
    log.info("forecast from %s: %s", start, errors)
    hour = from_micros(hour_number * HOUR).alias("hour")
    return Forecast(test_df.select(hour, changes.alias("actual"), "forecast"), errors)


def _with_forecasts(hourly_df: DataFrame, start_hour: int) -> DataFrame:
    hour_number = col("hour_number")
    baseline = col("usual")
    observed = when(hour_number < start_hour, col("changes"))
    hour_window = Window.partitionBy(pmod(hour_number, lit(HOURS_PER_DAY)))
    lag_window = hour_window.orderBy(hour_number)
    weekday = pmod(floor_divide(hour_number, HOURS_PER_DAY), lit(DAYS_PER_WEEK))

    trim_bounds = percentile_approx(observed, [0.15, 0.85]).over(hour_window)
    trimmed = when(observed.between(col("middle")[0], col("middle")[1]), observed)
    is_inlier = F.abs(observed - baseline) <= baseline / 2 + 4 * sqrt(baseline + 1)
    weight = F.pow(
        2.0, (hour_number - start_hour) / (_HALF_LIFE_WEEKS * HOURS_PER_WEEK)
    )

    def sum_by_weekday(value: Column) -> Column:
        total = F.sum(when(is_inlier, value * weight)).over(Window.partitionBy(weekday))
        return zeroifnull(total) + _PRIOR_CHANGES

    return (
        hourly_df.withColumn("middle", trim_bounds)
        .withColumn("usual", zeroifnull(avg(trimmed).over(hour_window)))
        .withColumn("week_before", lag("changes", DAYS_PER_WEEK, 0).over(lag_window))
        .withColumn(
            "forecast", baseline * sum_by_weekday(observed) / sum_by_weekday(baseline)
        )
        .drop("middle", "usual")
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2024, 9, 23)
) -> DataFrame:
    """Forecast one week of `stored_changes` volume from earlier weeks, alongside the actuals."""
    return forecast_week(read_table(spark, data_dir, "stored_changes"), start).hours
