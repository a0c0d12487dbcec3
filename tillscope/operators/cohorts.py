"""Cohort analysis: user activity over time, grouped by registration month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from tillscope.functions.columns import all_not_null
from tillscope.functions.money import rounded_ratio
from tillscope.functions.times import to_year_month, parse_timestamp, to_week_start
from tillscope.plans.combine import union_by_name


def _assign_cohorts(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        to_year_month(parse_timestamp("registration_date")).alias("reg_month"),
    )


def cohort_analysis(cleaned_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute buyers, revenue and average order value, grouped and sorted by registration month and order month.

    Orders from unknown users are excluded. Unparseable dates are grouped under a null month.
    """
    monthly_user_totals = cleaned_orders.groupBy(
        "user_id", to_year_month("event_ts").alias("txn_month")
    ).agg(F.sum("total").alias("spent"), count("total").alias("orders"))
    return (
        monthly_user_totals.join(_assign_cohorts(users), "user_id")
        .groupBy("reg_month", "txn_month")
        .agg(
            count("*").alias("active_users"),
            F.sum("spent").alias("cohort_revenue"),
            rounded_ratio(F.sum("spent"), F.sum("orders")).alias("avg_order_value"),
        )
        .orderBy("reg_month", "txn_month")
    )


def cohort_retention(
    users: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute weekly retention per cohort, counting users who visited, purchased, or did either."""
    cohorts = _assign_cohorts(users).filter(all_not_null("reg_month"))

    def flag_active_weeks(df: DataFrame, time_col: str, flag_col: str) -> DataFrame:
        return df.select(
            "user_id",
            to_week_start(parse_timestamp(time_col)).alias("week_start"),
            lit(True).alias(flag_col),
        )

    user_weeks = (
        union_by_name(
            [
                flag_active_weeks(sessions, "start_time", "visited"),
                flag_active_weeks(orders, "timestamp", "bought"),
            ]
        )
        .groupBy("user_id", "week_start")
        .agg(bool_or("visited").alias("visited"), bool_or("bought").alias("bought"))
        .filter(all_not_null("week_start"))
    )
    return (
        user_weeks.join(cohorts, "user_id")
        .groupBy("reg_month", "week_start")
        .agg(
            count_if("visited").alias("visitors"),
            count_if("bought").alias("buyers"),
            count("*").alias("active_users"),
        )
        .join(
            cohorts.groupBy("reg_month").agg(count("*").alias("cohort_size")),
            "reg_month",
        )
        .select(
            "reg_month",
            "week_start",
            "cohort_size",
            "visitors",
            "buyers",
            "active_users",
        )
        .withColumn("retention_rate", col("active_users") / col("cohort_size"))
    )
