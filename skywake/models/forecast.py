"""Forecast hourly active aircraft counts per region from calendar features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.functions.regions import region_of
from skywake.functions.time import HOUR_MS, period_index, utc_date
from skywake.models.registry import ModelRegistry, create_scratch_registry
from skywake.plans.transform import read_observations
from skywake.sources.scratch import materialize

TEST_DAYS = 2

# Smoothing kernel for the hour-of-day profile: hour offset -> weight.
SMOOTHING_WEIGHTS = {-2: 1, -1: 2, 0: 3, 1: 2, 2: 1}


def compute_hourly_activity(observations: DataFrame) -> DataFrame:
    """Count distinct `aircraft` per `region` and epoch `hour`, zero-filled to cover whole days.

    `hours_left` is the number of hours until the end of the range. With one row per region and
    hour, the output grows only with the date range.
    """
    counts = materialize(
        observations.groupBy(
            *alias_columns(
                region=region_of(), hour=period_index("observed_at", HOUR_MS)
            )
        ).agg(F.count_distinct("acft_id").alias("aircraft"))
    )
    day = F.floor(F.col("hour") / 24)
    all_hours = counts.agg(F.sequence(F.max(day) * 24 + 23, F.min(day) * 24)).scalar()
    return (
        counts.select("region")
        .distinct()
        .select("region", F.posexplode(all_hours).alias("hours_left", "hour"))
        .join(counts, ["region", "hour"], "left")
        .fillna({"aircraft": 0})
    )


def with_forecast(target_hours: DataFrame, history: DataFrame) -> DataFrame:
    """Add a `forecast` for each `region` and `hour`, based on the hourly activity in `history`.

    The forecast is the region's smoothed hour-of-day profile times a weekday/weekend factor, or 0
    without history. The factor is pooled across regions because a short history has few weekends.
    """
    hour_of_day = F.pmod("hour", 24).alias("hour_of_day")
    is_weekend = (F.weekday(utc_date(_hour_start())) >= 5).alias("weekend")
    history = history.select("region", "aircraft", "hour", is_weekend)

    overall_mean = history.agg(F.avg("aircraft")).scalar()
    factors = history.groupBy("weekend").agg(F.avg("aircraft").alias("mean"))
    factors = factors.select(
        "weekend", F.try_divide("mean", overall_mean).alias("factor")
    )

    kernel = F.map_from_arrays(
        F.lit(list(SMOOTHING_WEIGHTS)), F.lit(list(SMOOTHING_WEIGHTS.values()))
    )
    weight = F.col("weight")
    baseline = F.try_divide(
        F.sum(weight * F.col("aircraft")), F.sum(weight * F.col("factor"))
    )
    hourly_profile = (
        history.join(factors, "weekend")
        .select("*", F.explode(kernel).alias("shift", "weight"))
        .withColumn("hour", F.col("hour") + F.col("shift"))
        .groupBy("region", hour_of_day)
        .agg(baseline.alias("usual"))
    )
    forecast = F.zeroifnull("usual") * F.coalesce("factor", F.lit(1.0))
    return (
        target_hours.select("*", hour_of_day, is_weekend)
        .join(hourly_profile, ["region", "hour_of_day"], "left")
        .join(factors, "weekend", "left")
        .select(*target_hours.columns, forecast.alias("forecast"))
    )


def backtest(
    observations: DataFrame, registry: ModelRegistry, test_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast the last `test_days` from earlier data; log MAE for it and for a mean baseline."""
    activity = materialize(compute_hourly_activity(observations))
    history = activity.filter(F.col("hours_left") >= 24 * test_days)
    region_means = history.groupBy("region").agg(F.avg("aircraft").alias("plain_mean"))
    forecasts = with_forecast(
        activity.filter(F.col("hours_left") < 24 * test_days), history
    )
    results = materialize(forecasts.join(region_means, "region", "left"))

    mae_aggs = {
        f"{name}_error": F.avg(F.abs(F.zeroifnull(name) - F.col("aircraft")))
        for name in ("forecast", "plain_mean")
    }
    metrics = results.agg(*alias_columns(**mae_aggs)).first().asDict()
    registry.add(
        None, {"test_days": test_days, "smoothing": SMOOTHING_WEIGHTS}, metrics
    )
    return results.select(
        "region", _hour_start().alias("hour_start"), "aircraft", "forecast"
    )


def _hour_start() -> Column:
    return F.timestamp_millis(F.col("hour") * HOUR_MS)


def forecast_region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly aircraft counts by region for the last two days of data."""
    return backtest(read_observations(spark, data_dir), create_scratch_registry(spark))
