"""Daily demand forecasts per category, for inventory planning.

Most categories sell too little to estimate their own weekly seasonality, so all use the shop-wide pattern. A
category's forecast is the shop's baseline units for the weekday, times the category's recent ratio to that baseline.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    exp,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
    weekday,
)

from tillscope.functions.columns import (
    null_to_false,
    null_to_zero,
    all_not_null,
    sum_or_zero,
)
from tillscope.functions.times import to_day, parse_timestamp
from tillscope.operators.sales import order_lines
from tillscope.sources.scratch import materialize_with_metrics

# A day whose shop-wide units exceed comparable days by this factor is treated as a promotion and excluded.
_PROMOTION_FACTOR = 1.75

# Exponential decay time constant: a day loses about two thirds of its weight in this many days.
_DECAY_DAYS = 28


def daily_category_units(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the ``units`` sold per category and day, counting only order lines with a positive quantity."""
    total_units = F.sum("units").alias("units")
    return (
        order_lines(orders, to_day(parse_timestamp("timestamp")).alias("day"))
        .withColumnRenamed("quantity", "units")
        .filter(col("units") > 0)
        .groupBy("product_id", "day")
        .agg(total_units)
        .join(products, "product_id")
        .groupBy("category_id", "day")
        .agg(total_units)
        .filter(all_not_null("category_id", "day"))
    )


def _explode_date_range(start_date: Column, end_date: date) -> Column:
    return explode(sequence(start_date, lit(end_date))).alias("day")


def _get_non_promotion_days(history: DataFrame, start: date) -> DataFrame:
    """Return non-promotion days before ``start``, with their decay ``weight`` and their weekday's ``typical`` units.

    A promotion is a spike relative to the same weekday in both adjacent weeks, so a sustained increase is kept.
    """
    calendar = history.agg(F.min("day").alias("first")).select(
        _explode_date_range(col("first"), start - timedelta(1))
    )
    weekday_window = Window.partitionBy("weekday")
    adjacent_max = greatest(
        *(
            shift("shop_units").over(weekday_window.orderBy("day"))
            for shift in (lag, lead)
        )
    )
    weighted_units = F.sum(col("weight") * col("shop_units"))
    return (
        calendar.join(history, "day", "left")
        .groupBy("day", weekday("day").alias("weekday"))
        .agg(sum_or_zero("units").alias("shop_units"))
        .withColumn(
            "promotion",
            null_to_false(
                (adjacent_max > 0)
                & (col("shop_units") > _PROMOTION_FACTOR * adjacent_max)
            ),
        )
        .filter(~col("promotion"))
        .withColumn("weight", exp(datediff("day", lit(start)) / _DECAY_DAYS))
        .withColumn(
            "typical",
            weighted_units.over(weekday_window) / F.sum("weight").over(weekday_window),
        )
    )


def forecast(daily_units: DataFrame, start: date, horizon_days: int = 14) -> DataFrame:
    """Return ``forecast_units`` for ``horizon_days`` days from ``start``, for each category with earlier sales.

    The forecast uses the full history, with weights that decay exponentially with age.
    """
    history = daily_units.filter(col("day") < start)
    non_promotion_days, shop_metrics = materialize_with_metrics(
        _get_non_promotion_days(history, start),
        "calendar",
        weighted_typical=F.sum(col("weight") * col("typical")),
        any_weekday=avg("typical"),
    )
    ratio = try_divide(
        F.sum(col("weight") * col("units")), lit(shop_metrics["weighted_typical"])
    )
    baseline_units = coalesce("typical", lit(shop_metrics["any_weekday"]))
    return (
        history.join(non_promotion_days, "day", "left")
        .groupBy("category_id")
        .agg(ratio.alias("ratio"))
        .select(
            "*", _explode_date_range(lit(start), start + timedelta(horizon_days - 1))
        )
        .withColumn("weekday", weekday("day"))
        .join(
            non_promotion_days.select("weekday", "typical").distinct(),
            "weekday",
            "left",
        )
        .select(
            "category_id",
            "day",
            null_to_zero(baseline_units * col("ratio")).alias("forecast_units"),
        )
    )
