"""Data quality checks: row counts, uniqueness, order validation, referential integrity and reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    explode_outer,
    lit,
    map_keys,
    posexplode_outer,
    when,
)

from tillscope.functions.columns import (
    count_elements,
    null_to_zero,
    all_not_null,
    sum_elements,
    sum_or_zero,
)
from tillscope.functions.money import MONEY_SUM_TYPE
from tillscope.functions.shop import is_converted
from tillscope.functions.times import parse_timestamp
from tillscope.plans.combine import create_label_rows, union_by_name
from tillscope.sources.tables import Shop


def table_counts(
    tables: Mapping[str, DataFrame], known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``. Tables in ``known_counts`` are not scanned."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        label = lit(name).alias("table_name")
        if known_counts and name in known_counts:
            one_row = df.sparkSession.range(1, numPartitions=1)
            return one_row.select(
                label, lit(known_counts[name]).cast("bigint").alias("row_count")
            )
        return df.agg(label, count("*").alias("row_count"))

    return union_by_name(count_rows(name, df) for name, df in tables.items())


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row, with their ``row_count``.

    ``delivery_count`` is the number of distinct deliveries containing the key, or null without a ``chunk_no`` column.
    """
    delivery_count = (
        count_distinct("chunk_no")
        if "chunk_no" in df.columns
        else lit(None).cast("bigint")
    )
    key_counts = df.groupBy(*keys).agg(
        count("*").alias("row_count"), delivery_count.alias("delivery_count")
    )
    return key_counts.filter(col("row_count") > 1)


def _order_rules() -> dict[str, Column]:
    """Map each validation rule's name to the condition under which an order violates it."""

    def is_invalid_line(line: Column) -> Column:
        is_complete = all_not_null(
            line["product_id"], line["quantity"], line["unit_price"], line["subtotal"]
        )
        return ~is_complete | (line["quantity"] < 1)

    subtotal = col("subtotal")
    total = col("total")
    return {
        "no_items": count_elements("items") == 0,
        "bad_total": total.isNull() | (total < 0),
        "bad_time": parse_timestamp("timestamp").isNull(),
        "bad_line": exists("items", is_invalid_line),
        "line_amount": exists(
            "items",
            lambda line: line["subtotal"] != line["quantity"] * line["unit_price"],
        ),
        "order_subtotal": ~subtotal.eqNullSafe(
            sum_elements("items.subtotal", MONEY_SUM_TYPE)
        ),
        "order_total": total != subtotal - null_to_zero("discount"),
    }


def validate_orders(orders: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the completeness and arithmetic rules each order violates, checked to the cent."""
    violations = array(
        *(when(condition, rule) for rule, condition in _order_rules().items())
    )
    return orders.withColumn("broken_rules", array_compact(violations))


def orphan_references(shop: Shop) -> DataFrame:
    """Count null and orphaned foreign keys for each relation between entities.

    Inner joins silently drop such rows from reports. Keys are aggregated before the join, so each is
    looked up once regardless of how often it occurs.
    """
    primary_keys = {
        "user": shop.users.select("user_id"),
        "session": shop.sessions.select("session_id"),
        "product": shop.products.select("product_id"),
        "category": shop.categories.select("category_id"),
    }
    relations = {
        "order_user": ("user", shop.orders.select("user_id")),
        "session_user": ("user", shop.sessions.select("user_id")),
        "order_session": ("session", shop.orders.select("session_id")),
        "line_product": ("product", shop.orders.select(explode("items.product_id"))),
        "viewed_product": ("product", shop.sessions.select(explode("viewed_products"))),
        "cart_product": (
            "product",
            shop.sessions.select(explode(map_keys("cart_contents"))),
        ),
        "product_category": ("category", shop.products.select("category_id")),
    }
    known_ids = union_by_name(
        ids.toDF("id").withColumns({"target": lit(target), "known": lit(True)})
        for target, ids in primary_keys.items()
    ).distinct()
    foreign_keys = union_by_name(
        ids.toDF("id").withColumns({"target": lit(target), "relation": lit(relation)})
        for relation, (target, ids) in relations.items()
    )
    joined = (
        foreign_keys.groupBy("relation", "target", "id")
        .count()
        .join(known_ids, ["target", "id"], "left")
    )
    is_orphan = all_not_null("id") & col("known").isNull()
    return (
        union_by_name(
            [joined, create_label_rows(joined.sparkSession, "relation", relations)]
        )
        .groupBy("relation")
        .agg(
            sum_or_zero("count").alias("reference_count"),
            sum_or_zero(when(col("id").isNull(), col("count"))).alias("null_count"),
            sum_or_zero(when(is_orphan, col("count"))).alias("orphan_count"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def reconcile_sessions_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile sessions with orders, for each session that converted or is referenced by an order.

    ``finding`` is the first that applies of no_session, no_order, not_converted, cart_differs and matched.
    The inputs are unioned and aggregated rather than joined, to avoid skew when many orders share a session id.
    """
    carts = sessions.select(
        "session_id",
        is_converted().alias("converted"),
        explode_outer("cart_contents").alias("product_id", "entry"),
    ).select(
        "session_id",
        "product_id",
        "converted",
        col("entry.quantity").alias("cart_units"),
    )
    lines = (
        orders.filter(all_not_null("session_id"))
        .select("session_id", posexplode_outer("items").alias("position", "line"))
        .select(
            "session_id",
            "line.product_id",
            (null_to_zero("position") == 0).cast("int").alias("order_count"),
            col("line.quantity").alias("order_units"),
        )
    )
    sums = [
        sum_or_zero(name).alias(name)
        for name in ("order_count", "cart_units", "order_units")
    ]
    converted = bool_or("converted").alias("converted")
    compared = (
        union_by_name([carts, lines])
        .groupBy("session_id", "product_id")
        .agg(*sums, converted)
        .groupBy("session_id")
        .agg(
            *sums,
            converted,
            bool_or(col("cart_units") != col("order_units")).alias("differs")
        )
    )
    finding = (
        when(col("converted").isNull(), "no_session")
        .when(col("order_count") == 0, "no_order")
        .when(~col("converted"), "not_converted")
        .when(col("differs"), "cart_differs")
        .otherwise("matched")
    )
    purchase_sessions = compared.filter(col("converted") | (col("order_count") > 0))
    return purchase_sessions.withColumn("finding", finding).drop("converted", "differs")
