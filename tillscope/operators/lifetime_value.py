"""Customer lifetime value (CLV): projected annual spend, weighted by engagement."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    desc,
    get,
    least,
    lit,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

from tillscope.functions.columns import null_to_zero, all_not_null
from tillscope.functions.money import decimal_lit, rounded_ratio
from tillscope.operators.customers import user_activity, user_purchase_stats
from tillscope.plans.ordered import exact_quantiles
from tillscope.plans.ranking import top_n
from tillscope.sources.scratch import materialize

_DAYS_PER_YEAR = 365
_QUARTILES = {
    "p25_clv": Fraction(1, 4),
    "p50_clv": Fraction(1, 2),
    "p75_clv": Fraction(3, 4),
}


@dataclass(frozen=True)
class ClvFormula:
    """Formula for estimating annual CLV from ``avg_order_value``, ``order_count`` and ``session_count``.

    Orders are assumed to span ``window_days``; no date filter is applied. Each session adds
    ``1 / session_scale`` to the engagement factor, with the total increase capped at ``max_boost``.
    """

    window_days: int = 90
    session_scale: int = 20
    max_boost: float = 0.5

    def columns(self) -> dict[str, Column]:
        """Return expressions for ``annualized_orders``, ``engagement_factor`` and ``estimated_annual_clv``."""
        scaled_order_count = col("order_count") * _DAYS_PER_YEAR
        weight = self.session_scale + least(
            "session_count", decimal_lit(self.max_boost) * self.session_scale
        )
        # Apply both divisions last to avoid intermediate rounding errors.
        numerator = col("avg_order_value") * scaled_order_count * weight
        return {
            "annualized_orders": scaled_order_count / self.window_days,
            "engagement_factor": weight.cast("double") / self.session_scale,
            "estimated_annual_clv": rounded_ratio(
                numerator, lit(self.window_days * self.session_scale)
            ),
        }


DEFAULT_CLV_FORMULA = ClvFormula()


def customer_lifetime_value(
    users: DataFrame,
    orders: DataFrame,
    sessions: DataFrame,
    formula: ClvFormula = DEFAULT_CLV_FORMULA,
) -> DataFrame:
    """Return every user's profile, purchase and engagement metrics, and estimated annual CLV."""
    profiles = users.select("user_id", "registration_date", "geo_data")
    return user_activity(profiles, orders, sessions).withColumns(formula.columns())


def flatten_clv(clv_df: DataFrame) -> DataFrame:
    """Flatten the output of `customer_lifetime_value`, replacing the ``geo_data`` struct with its country."""
    return clv_df.select(
        *("geo_data.country" if name == "geo_data" else name for name in clv_df.columns)
    )


def top_clv(clv_df: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` users by CLV from the output of `customer_lifetime_value`."""
    user_metrics = clv_df.select(
        "user_id",
        "order_count",
        "total_spent",
        "avg_order_value",
        "session_count",
        "avg_session_duration_sec",
        "estimated_annual_clv",
    )
    return top_n(user_metrics, k, desc("estimated_annual_clv"), "user_id")


def clv_summary(clv_df: DataFrame, exact_quartiles: bool = False) -> DataFrame:
    """Summarize `customer_lifetime_value` in one row with the count, min, quartiles, max and mean.

    Quartiles are not interpolated. By default they are approximate, with a relative rank error of at most
    1/10,000; ``exact_quartiles`` requires a sort.
    """
    clv_col = "estimated_annual_clv"
    if exact_quartiles:
        quartiles = (
            exact_quantiles(clv_df, [], clv_col, list(_QUARTILES.values()))
            .select("lower")
            .scalar()
        )
    else:
        quartiles = percentile_approx(
            clv_col, [float(probability) for probability in _QUARTILES.values()], 10_000
        )
    return clv_df.agg(
        count("*").alias("user_count"),
        F.min(clv_col).alias("min_clv"),
        *(
            get(quartiles, position).alias(name)
            for position, name in enumerate(_QUARTILES)
        ),
        F.max(clv_col).alias("max_clv"),
        try_divide(F.sum(clv_col).cast("double"), count("*")).alias("mean_clv"),
    )


def value_by_engagement(
    users: DataFrame, orders: DataFrame, sessions: DataFrame, max_level: int = 10
) -> DataFrame:
    """Summarize user spend by session count, including its correlation with average session duration.

    Users with ``max_level`` or more sessions are grouped into one level. The median is exact.
    """
    session_stats = sessions.groupBy("user_id").agg(
        count("*").alias("session_count"), avg("duration_seconds").alias("duration")
    )
    user_metrics = materialize(
        users.join(user_purchase_stats(orders), "user_id", "left")
        .join(session_stats, "user_id", "left")
        .select(
            least(null_to_zero("session_count"), lit(max_level))
            .cast("int")
            .alias("engagement_level"),
            null_to_zero("total_spent").alias("spend"),
            "order_count",
            "duration",
        ),
        "engagement",
    )
    paired_spend = when(all_not_null("duration"), col("spend").cast("double"))
    both_have_variance = (F.min("duration") < F.max("duration")) & (
        F.min(paired_spend) < F.max(paired_spend)
    )
    correlation = try_divide(
        covar_pop(paired_spend, "duration"),
        stddev_pop(paired_spend) * stddev_pop("duration"),
    )
    level_stats = user_metrics.groupBy("engagement_level").agg(
        count("*").alias("user_count"),
        count("order_count").alias("buyers"),
        (F.sum("spend").cast("double") / count("*")).alias("mean_spend"),
        when(both_have_variance, correlation).alias("duration_correlation"),
    )
    median_bounds = exact_quantiles(
        user_metrics, ["engagement_level"], "spend", [Fraction(1, 2)]
    )
    return level_stats.join(median_bounds, "engagement_level").select(
        "engagement_level",
        "user_count",
        "buyers",
        "mean_spend",
        ((col("lower")[0] + col("upper")[0]) / 2).alias("median_spend"),
        "duration_correlation",
    )
