"""Cleaning raw orders and sessions.

No other operator cleans its input. Callers choose whether to run a report on raw or cleaned data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillscope.functions.columns import (
    count_elements,
    null_to_false,
    null_to_zero,
    all_not_null,
)
from tillscope.functions.times import parse_timestamp
from tillscope.plans.combine import union_by_name
from tillscope.schemas import ENTITY_TIMES


def is_well_formed_order() -> Column:
    """Check that an order has a non-negative total and at least one line."""
    return (col("total") >= 0) & (count_elements("items") > 0)


def is_well_formed_session() -> Column:
    """Check that a session has a positive duration."""
    return col("duration_seconds") > 0


def standardize_orders(orders: DataFrame) -> DataFrame:
    """Add the parsed timestamp ``event_ts`` and fill null discounts and statuses with defaults."""
    return orders.withColumns(
        {
            "event_ts": parse_timestamp("timestamp"),
            "discount": null_to_zero("discount"),
            "status": coalesce("status", lit("unknown")),
        }
    )


def clean_transactions(orders: DataFrame) -> DataFrame:
    """Drop malformed orders and standardize the rest. Orders with unparseable timestamps get a null ``event_ts``."""
    return standardize_orders(orders.filter(is_well_formed_order()))


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Drop malformed sessions, add parsed ``start_ts`` and ``end_ts``, and fill null conversion statuses."""
    return sessions.filter(is_well_formed_session()).withColumns(
        {
            "start_ts": parse_timestamp("start_time"),
            "end_ts": parse_timestamp("end_time"),
            "conversion_status": coalesce("conversion_status", lit("browsed")),
        }
    )


def cleaning_counts(entity: str) -> list[Column]:
    """Build aggregate expressions that measure the effect of cleaning on raw 'transactions' or 'sessions'."""
    is_valid, fillable_cols = {
        "transactions": (is_well_formed_order(), ["discount", "status"]),
        "sessions": (is_well_formed_session(), ["conversion_status"]),
    }[entity]
    return [
        count("*").alias("raw_rows"),
        count_if(is_valid).alias("clean_rows"),
        count_if(~null_to_false(is_valid)).alias("dropped_rows"),
        count_if(is_valid & parse_timestamp(ENTITY_TIMES[entity]).isNull()).alias(
            "untimed_rows"
        ),
        count_if(is_valid & ~all_not_null(*fillable_cols)).alias("defaulted_rows"),
    ]


def cleaning_report(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count the rows per entity that cleaning would keep, drop, leave with a null timestamp, or fill with defaults."""
    return union_by_name(
        df.agg(lit(entity).alias("entity"), *cleaning_counts(entity))
        for entity, df in {"transactions": orders, "sessions": sessions}.items()
    )
