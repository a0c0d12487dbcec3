"""Business definitions shared by reports, streaming jobs and models."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    date_format,
    format_string,
    lit,
    map_filter,
    map_values,
    transform,
    when,
)

from tillscope.functions.columns import null_to_false, all_not_null, sum_elements
from tillscope.functions.money import MONEY_SUM_TYPE
from tillscope.functions.times import epoch_millis

PRODUCT_PAGE = "product_detail"
CONFIRMATION_PAGE = "confirmation"
CHECKOUT_PAGES = ("checkout", CONFIRMATION_PAGE)

# The largest 13-digit number. Session row keys subtract the start time from it so that the newest session sorts first.
_MAX_EPOCH_MILLIS = 9_999_999_999_999


def device_type() -> Column:
    """Return the device type of a session or page event."""
    return col("device_profile.type").alias("device_type")


def is_converted() -> Column:
    """Return whether a session ended in a purchase."""
    return null_to_false(col("conversion_status") == "converted")


def is_cart_add() -> Column:
    """Return whether a page event is an add-to-cart event, regardless of quantity."""
    return all_not_null("product_id", "cart_quantity")


def visit_funnel_flags() -> list[Column]:
    """Return the ``has_cart``, ``reached_checkout`` and ``paid`` aggregates over a visit's page events."""
    return [
        bool_or(is_cart_add()).alias("has_cart"),
        bool_or(null_to_false(col("page_type").isin(*CHECKOUT_PAGES))).alias(
            "reached_checkout"
        ),
        bool_or(null_to_false("paid")).alias("paid"),
    ]


def visit_outcome() -> Column:
    """Classify a visit as converted, abandoned or browsed using the `visit_funnel_flags` columns."""
    return (
        when(~col("has_cart"), "browsed")
        .when(col("reached_checkout") & col("paid"), "converted")
        .otherwise("abandoned")
    )


def non_empty_cart_entries() -> Column:
    """Return a session's cart entries that have a positive quantity."""
    return map_filter("cart_contents", lambda _, entry: entry["quantity"] > 0)


def cart_units() -> Column:
    """Return the total quantity in a session's cart."""
    return sum_elements(map_values("cart_contents")["quantity"])


def cart_value() -> Column:
    """Sum quantity times cart price over a session's `non_empty_cart_entries`, ignoring entries without a price."""
    amounts = transform(
        map_values(non_empty_cart_entries()),
        lambda entry: entry["quantity"] * entry["price"],
    )
    return sum_elements(amounts, MONEY_SUM_TYPE).alias("cart_value")


def session_row_key(user_id: Column | str, start_time: Column | str) -> Column:
    """Build a session's serving row key from its user ID and reverse start timestamp; null if either is null."""
    reverse_timestamp = format_string(
        "%013d", _MAX_EPOCH_MILLIS - epoch_millis(start_time)
    )
    return when(all_not_null(start_time), concat(user_id, lit("_"), reverse_timestamp))


def metric_row_key(product_id: Column | str, day: Column | str) -> Column:
    """Build the serving row key for a product's daily metrics."""
    return concat(product_id, lit("_"), date_format(day, "yyyyMMdd"))
