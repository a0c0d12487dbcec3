"""Build visits, carts and orders from raw page events.

A visit's events are ordered by timestamp and then by event id. Results do not depend on arrival order, and
duplicate events are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    create_map,
    flatten,
    get,
    greatest,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from tillscope.functions.columns import (
    first_non_null,
    null_to_zero,
    all_not_null,
    sum_elements,
)
from tillscope.functions.money import decimal_lit
from tillscope.functions.shop import (
    PRODUCT_PAGE,
    non_empty_cart_entries,
    is_cart_add,
    is_converted,
    visit_funnel_flags,
    visit_outcome,
)
from tillscope.functions.times import time_text, whole_seconds_between
from tillscope.operators.deliveries import deduplicate_events
from tillscope.plans.combine import join_dimension
from tillscope.plans.ordered import scan_by_range
from tillscope.schemas import CART, MONEY

VISIT_ORDER = ("ts", "event_id")
_PAGE_DETAIL_COLUMNS = ("page_type", "product_id", "category_id")


def visit_events(page_events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate events that have a session id and timestamp, selecting those, the event id and ``columns``."""
    return deduplicate_events(
        page_events.filter(all_not_null("session_id", "ts")),
        "session_id",
        "ts",
        *columns,
    )


def page_dwell(page_events: DataFrame, end_col: str | None = None) -> DataFrame:
    """Return each event's position in its visit and its dwell time, in whole seconds until the next event.

    The last page's dwell time runs until the timestamp in ``end_col``, or is 0 if there is none.
    """
    end_cols = [end_col] if end_col else []
    pages = scan_by_range(
        visit_events(page_events, "page_type", *end_cols),
        ["session_id"],
        VISIT_ORDER,
        running={"page_no": lit(1)},
        following={"next_ts": col("ts")},
    )
    duration = whole_seconds_between("ts", coalesce("next_ts", *end_cols))
    return pages.select(
        "event_id",
        "session_id",
        "ts",
        "page_type",
        "page_no",
        greatest(duration, lit(0)).alias("view_duration"),
    )


def _aggregate_visit_products(page_events: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per visit and product, with a ``viewed`` flag and a nullable cart ``entry``."""
    on_product_page = col("page_type") == PRODUCT_PAGE
    product_events = page_events.filter(
        all_not_null("session_id", "product_id") & (on_product_page | is_cart_add())
    )
    # Only cart adds keep their event id, so partial aggregation reduces a product's views to one row before the shuffle.
    visit_products = (
        product_events.groupBy(
            "session_id",
            "product_id",
            when(is_cart_add(), col("event_id")),
            "cart_quantity",
        )
        .agg(bool_or(on_product_page).alias("viewed"))
        .groupBy("session_id", "product_id")
        .agg(
            F.sum("cart_quantity").alias("quantity"), bool_or("viewed").alias("viewed")
        )
    )
    catalogue = products.select(
        "product_id", col("base_price").alias("price"), lit(True).alias("listed")
    )
    entry = when(
        col("listed") & (col("quantity") > 0), struct("quantity", "price")
    ).alias("entry")
    return join_dimension(visit_products, catalogue, "product_id", "left").select(
        "session_id", "product_id", "viewed", entry
    )


def _cart_contents() -> Column:
    entries = collect_list(when(all_not_null("entry"), struct("product_id", "entry")))
    return map_from_entries(sort_array(entries)).alias("cart_contents")


def _get_cart_entries(page_events: DataFrame, products: DataFrame) -> DataFrame:
    return _aggregate_visit_products(
        page_events.filter(is_cart_add()), products
    ).filter(all_not_null("entry"))


def build_carts(page_events: DataFrame, products: DataFrame) -> DataFrame:
    """Build ``cart_contents`` for each visit with a cart: a map from product to total quantity and catalogue price.

    Unknown products and products without a positive total quantity are excluded.
    """
    return (
        _get_cart_entries(page_events, products)
        .groupBy("session_id")
        .agg(_cart_contents())
    )


def cart_lines(page_events: DataFrame, products: DataFrame) -> DataFrame:
    """Like `build_carts`, but return one row per product with ``cart_item_count``, without collecting any cart."""
    lines = _get_cart_entries(page_events, products).select(
        "session_id", "product_id", "entry.*"
    )
    item_counts = lines.groupBy("session_id").agg(
        count("*").cast("int").alias("cart_item_count")
    )
    return join_dimension(lines, item_counts, "session_id")


def classify_conversion(page_events: DataFrame) -> DataFrame:
    """Classify each visit: converted if it has a cart, a checkout and a payment; abandoned if it has only some."""
    return (
        page_events.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(*visit_funnel_flags())
        .withColumn("conversion_status", visit_outcome())
    )


def split_oversized_visits(
    page_events: DataFrame, max_events: int = 1_000_000
) -> DataFrame:
    """Split visits with more than ``max_events`` events into one session per minute, with id ``<id>#<minute>``.

    An assembled session is a single row, which can grow too large for a stuck or default session id. Run this
    before `assemble_sessions` on feeds that contain such ids. No events are dropped.
    """
    oversized = (
        page_events.groupBy("session_id").count().filter(col("count") > max_events)
    )
    minute = when(
        all_not_null("count"), substring(time_text("ts"), 1, len("yyyy-MM-ddTHH:mm"))
    )
    new_id = coalesce(concat("session_id", lit("#"), minute), "session_id")
    return (
        join_dimension(page_events, oversized, "session_id", "left")
        .withColumn("session_id", new_id)
        .drop("count")
    )


def _summarize_visit_chunks(page_events: DataFrame) -> DataFrame:
    """Sort and aggregate events in evenly sized range partitions, so that a large visit is spread across tasks.

    Duplicates of an event land in the same partition, where ``collect_set`` removes them.
    """

    def collect_in_visit_order(*detail_cols: str) -> Column:
        return sort_array(collect_set(struct(*VISIT_ORDER, *detail_cols)))

    page_types = array_compact(collect_in_visit_order("page_type")["page_type"])
    chunks = page_events.repartitionByRange("session_id", *VISIT_ORDER).withColumn(
        "stretch", spark_partition_id()
    )
    return chunks.groupBy("session_id", "stretch").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        first_non_null("user_id", *VISIT_ORDER).alias("user_id"),
        first_non_null(
            struct("device_profile", "referrer", "ip_address"), *VISIT_ORDER
        ).alias("origin"),
        collect_in_visit_order(*_PAGE_DETAIL_COLUMNS).alias("pages"),
        when(size(page_types) > 0, array_join(page_types, ">")).alias("path"),
        *visit_funnel_flags(),
    )


def _collect_in_chunk_order(col_name: str) -> Column:
    return sort_array(collect_list(struct("stretch", col_name)))[col_name]


def _build_page_view(page: Column, position: Column) -> Column:
    next_page = get("pages", position + 1)
    return struct(
        time_text(page["ts"]).alias("timestamp"),
        *(page[name].alias(name) for name in _PAGE_DETAIL_COLUMNS),
        null_to_zero(whole_seconds_between(page["ts"], next_page["ts"])).alias(
            "view_duration"
        ),
    )


def assemble_sessions(
    page_events: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one nested session record per visit, plus ``page_path``, ``viewed_count`` and ``cart_item_count``.

    The device, referrer and IP address come from the first event, the user is the first to sign in, and the
    location comes from that user's profile. ``page_path`` is the page types joined by '>'. The path and the arrays
    grow with the visit, and each is collected only if the caller selects it. The two counts do not need the arrays.
    """
    page_events = page_events.filter(all_not_null("session_id", "ts"))
    product_activity = (
        _aggregate_visit_products(page_events, products)
        .groupBy("session_id")
        .agg(
            sort_array(collect_list(when(col("viewed"), col("product_id")))).alias(
                "viewed_products"
            ),
            _cart_contents(),
            count_if("viewed").alias("viewed_count"),
            count("entry").alias("cart_item_count"),
        )
    )
    visits = (
        _summarize_visit_chunks(page_events)
        .groupBy("session_id")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *(
                first_non_null(name, "stretch").alias(name)
                for name in ("user_id", "origin")
            ),
            *(
                bool_or(name).alias(name)
                for name in ("has_cart", "reached_checkout", "paid")
            ),
            flatten(_collect_in_chunk_order("pages")).alias("pages"),
            array_join(_collect_in_chunk_order("path"), ">").alias("page_path"),
        )
        .join(product_activity, "session_id", "left")
    )
    return join_dimension(
        visits, users.select("user_id", "geo_data.*"), "user_id", "left"
    ).select(
        "session_id",
        "user_id",
        time_text("start_ts").alias("start_time"),
        time_text("end_ts").alias("end_time"),
        whole_seconds_between("start_ts", "end_ts").alias("duration_seconds"),
        struct("city", "state", "country", "origin.ip_address").alias("geo_data"),
        "origin.device_profile",
        coalesce("viewed_products", array()).alias("viewed_products"),
        transform("pages", _build_page_view).alias("page_views"),
        coalesce("cart_contents", create_map().cast(CART)).alias("cart_contents"),
        visit_outcome().alias("conversion_status"),
        "origin.referrer",
        lit(None).cast("int").alias("chunk_no"),
        "page_path",
        *(
            null_to_zero(name).cast("int").alias(name)
            for name in ("viewed_count", "cart_item_count")
        ),
    )


def _build_order_line(entry: Column) -> Column:
    quantity = entry["value"]["quantity"]
    price = entry["value"]["price"]
    return struct(
        entry["key"].alias("product_id"),
        quantity.alias("quantity"),
        price.alias("unit_price"),
        (quantity * price).cast(MONEY).alias("subtotal"),
    )


def orders_from_carts(
    sessions: DataFrame, discount_rate: Column | float = 0
) -> DataFrame:
    """Build one completed order, in the order schema, per converted session with at least one priced cart item.

    The order timestamp is the session's end time. The order id is derived from the session id, so reruns are
    idempotent. ``discount_rate`` is a fraction of the subtotal, and may be an expression over the session's columns.
    """
    rate = (
        discount_rate
        if isinstance(discount_rate, Column)
        else decimal_lit(discount_rate)
    )
    priced_entries = map_filter(
        non_empty_cart_entries(), lambda _, entry: entry["price"].isNotNull()
    )
    return (
        sessions.filter(is_converted() & (size(priced_entries) > 0))
        .withColumn("items", transform(map_entries(priced_entries), _build_order_line))
        .withColumn("subtotal", sum_elements("items.subtotal", MONEY))
        .withColumn(
            "discount",
            F.round(col("subtotal") * rate.cast("decimal(12,9)"), 2).cast(MONEY),
        )
        .select(
            concat(lit("txn_"), "session_id").alias("transaction_id"),
            "session_id",
            "user_id",
            col("end_time").alias("timestamp"),
            "items",
            "subtotal",
            "discount",
            (col("subtotal") - col("discount")).cast(MONEY).alias("total"),
            lit(None).cast("string").alias("payment_method"),
            lit("completed").alias("status"),
            "chunk_no",
        )
    )
