"""Anomaly scoring for orders, relative to the whole shop and to each buyer's history.

Each order gets an integer level on several signals, where a higher level is more anomalous. The model is the
empirical tail probability of each level of each signal, so rarer levels have higher surprisal (Li et al.,
"ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions", 2022). The method
needs no labels and shows which signal drives a score. The score is the L2 norm of the surprisals, so one
extreme signal outweighs several mild ones.
"""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    avg,
    col,
    count,
    desc,
    floor,
    greatest,
    lag,
    lit,
    log1p,
    log2,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillscope.functions.columns import (
    count_elements,
    null_to_zero,
    sum_elements,
    sum_or_zero,
)
from tillscope.functions.money import MONEY_SUM_TYPE
from tillscope.functions.times import (
    HOUR,
    parse_timestamp,
    time_bucket,
    whole_seconds_between,
)
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.sources.scratch import materialize, materialize_with_metrics

_TAIL_FRACTION = 0.01

# Number of other orders at which a buyer's own history carries the same weight as the shop-wide mean.
_MIN_HISTORY_ORDERS = 3

SIGNALS = (
    "large_total",
    "total_unlike_buyer",
    "many_lines",
    "large_quantity",
    "large_discount",
    "amounts_disagree",
    "payment_unlike_buyer",
    "burst_of_orders",
    "new_account",
    "away_from_home",
)


def _extract_order_features(orders: DataFrame) -> DataFrame:
    total = col("total")
    expected_total = sum_elements("items.subtotal", MONEY_SUM_TYPE) - null_to_zero(
        "discount"
    )
    return orders.withColumn("order_ts", parse_timestamp("timestamp")).select(
        "transaction_id",
        "user_id",
        "session_id",
        "order_ts",
        "total",
        "payment_method",
        time_bucket("order_ts", HOUR).alias("hour"),
        log1p(F.abs(total)).alias("log_total"),
        count_elements("items").alias("lines"),
        array_max("items.quantity").alias("top_quantity"),
        try_divide("discount", "subtotal").cast("double").alias("discount_share"),
        (F.abs(null_to_zero(total) - expected_total) + greatest(-total, lit(0))).alias(
            "unexplained"
        ),
    )


def order_signals(
    orders: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute each order's level for every signal in `SIGNALS`. Orders and sessions must each be unique by id.

    Buyer baselines are leave-one-out, so an order cannot mask its own anomaly. A signal that cannot be
    computed defaults to 0.
    """
    features, shop_metrics = materialize_with_metrics(
        _extract_order_features(orders),
        "orders",
        log_total=null_to_zero(avg("log_total")),
        hours=greatest(approx_count_distinct("hour"), lit(1)),
    )
    buyer_stats = features.groupBy("user_id").agg(
        count("*").alias("orders"),
        count("log_total").alias("totals"),
        F.sum("log_total").alias("log_sum"),
    )
    profiles = users.select(
        "user_id",
        "geo_data.country",
        parse_timestamp("registration_date").alias("registered"),
    )
    dimensions = [
        (["user_id"], buyer_stats.join(profiles, "user_id", "left")),
        (
            ["user_id", "hour"],
            features.groupBy("user_id", "hour").agg(count("*").alias("in_hour")),
        ),
        (
            ["user_id", "payment_method"],
            features.groupBy("user_id", "payment_method").agg(
                count("*").alias("paid_so")
            ),
        ),
        (
            ["session_id"],
            sessions.select(
                "session_id", col("geo_data.country").alias("visited_from")
            ),
        ),
    ]
    for join_keys, dimension in dimensions:
        features = join_dimension(features, dimension, join_keys, "left")

    log_total = col("log_total")
    baseline_log_total = (
        col("log_sum") - log_total + _MIN_HISTORY_ORDERS * shop_metrics["log_total"]
    ) / (col("totals") - 1 + _MIN_HISTORY_ORDERS)
    avg_orders_per_hour = col("orders") / shop_metrics["hours"]
    account_age_hours = whole_seconds_between("registered", "order_ts") / HOUR
    raw_signals = {
        "large_total": 4 * log_total,
        "total_unlike_buyer": 4 * F.abs(log_total - baseline_log_total),
        "many_lines": 4 * log2("lines"),
        "large_quantity": 4 * log2("top_quantity"),
        "large_discount": F.round(20 * F.abs("discount_share")),
        "amounts_disagree": 2 * log1p("unexplained"),
        "payment_unlike_buyer": 2 * log2(col("orders") / col("paid_so")),
        "burst_of_orders": F.round(
            (col("in_hour") - 1 - avg_orders_per_hour) / (avg_orders_per_hour + 1)
        ),
        "new_account": when(account_age_hours < 0, 9).otherwise(
            8 - log2(1 + account_age_hours)
        ),
        "away_from_home": (col("visited_from") != col("country")).cast("int"),
    }
    levels = [_discretise(raw_signals[signal]).alias(signal) for signal in SIGNALS]
    return features.select("transaction_id", "user_id", "order_ts", "total", *levels)


def _discretise(raw_signal: Column) -> Column:
    return greatest(floor(raw_signal), lit(0)).cast("bigint")


def fit(signals: DataFrame) -> DataFrame:
    """Fit the model by counting the ``orders`` at each observed ``level`` of each ``signal``."""
    levels = signals.unpivot([], list(SIGNALS), "signal", "level")
    return levels.groupBy("signal", "level").agg(count("*").alias("orders"))


def _compute_surprisal(model: DataFrame, signals: DataFrame) -> DataFrame:
    """Compute the negative log tail probability of each level in ``model`` or ``signals``.

    Tail probability alone cannot distinguish a mild outlier from an extreme one, so within the tail it is halved
    for every level up to this one that has no orders in the model. The windows run over per-level counts.
    """
    levels = union_by_name([model, fit(signals).drop("orders")]).groupBy(
        "signal", "level"
    )
    signal_window = Window.partitionBy("signal")
    asc_window = signal_window.orderBy("level")
    desc_window = signal_window.orderBy(desc("level"))
    empty_levels = (
        col("level")
        - lag("level", 1, -1).over(asc_window)
        - (col("orders") > 0).cast("int")
    )
    surprisal = F.sum("gaps").over(asc_window) * log(2) - F.log("share")
    return (
        levels.agg(sum_or_zero("orders").alias("orders"))
        .withColumn(
            "share",
            (F.sum("orders").over(desc_window) + 1)
            / (F.sum("orders").over(signal_window) + 1),
        )
        .withColumn(
            "gaps", when(col("share") <= _TAIL_FRACTION, empty_levels).otherwise(0)
        )
        .select("signal", "level", surprisal.alias("surprise"))
    )


def score(
    model: DataFrame, signals: DataFrame, flagged_fraction: float = 0.01
) -> DataFrame:
    """Add ``anomaly_score`` and ``main_reason`` to orders, marking about ``flagged_fraction`` as ``flagged``."""
    surprisal_table = materialize(_compute_surprisal(model, signals), "surprises")
    surprisals = {}
    for signal in SIGNALS:
        lookup = (
            surprisal_table.filter(col("signal") == signal)
            .drop("signal")
            .toDF(signal, f"{signal}_surprise")
        )
        signals, surprisals[signal] = join_dimension(signals, lookup, signal), col(
            f"{signal}_surprise"
        )
    strongest = greatest(
        *(
            struct(surprisals[signal].alias("surprise"), lit(signal).alias("signal"))
            for signal in SIGNALS
        )
    )
    scored = signals.withColumns(
        {
            "anomaly_score": sqrt(
                sum(surprisal**2 for surprisal in surprisals.values())
            ),
            "main_reason": when(strongest["surprise"] > 0, strongest["signal"]),
        }
    ).drop(*SIGNALS, *surprisals.values())
    threshold = scored.agg(
        percentile_approx("anomaly_score", 1 - flagged_fraction)
    ).scalar()
    return scored.withColumn("flagged", col("anomaly_score") > threshold)
