"""Streaming jobs over page events: abandoned cart tracking and cross-device user sessionization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.columns import null_to_false, all_not_null, sum_or_zero
from tillscope.functions.money import MONEY_SUM_TYPE
from tillscope.functions.shop import (
    PRODUCT_PAGE,
    is_cart_add,
    visit_funnel_flags,
    visit_outcome,
)
from tillscope.functions.times import MINUTE, moment, interval_seconds, time_bucket
from tillscope.operators.visits import VISIT_ORDER
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.sources.keyed_table import KeyedTable
from tillscope.sources.scratch import staged
from tillscope.streaming.runtime import (
    deduplicate_stream,
    start_foreach_batch,
    upsert_batch,
    with_event_time,
)

_VISIT_COUNTS = ("event_count", "product_views", "payments")


def abandoned_carts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``abandoned_carts`` table, with one row per visit that has a cart and has not converted."""
    schema = f"session_id string, user_id string, last_ts timestamp_ntz, cart_units bigint, cart_value {MONEY_SUM_TYPE}"
    return KeyedTable(spark, f"{folder}/abandoned_carts", schema, ["session_id"])


def _visit_state_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of per-visit state.

    Each visit has one row per add-to-cart event, plus a row with a null ``add_id`` that aggregates all other events.
    """
    schema = """
        session_id string, add_id bigint, product_id string, units bigint, last_ts timestamp_ntz,
        first_user struct<ts: timestamp_ntz, event_id: bigint, user_id: string>,
        has_cart boolean, reached_checkout boolean, paid boolean
    """
    return KeyedTable(spark, f"{folder}/visit_parts", schema, ["session_id", "add_id"])


def start_abandoned_carts(
    page_events: DataFrame,
    products: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains the ``abandoned_carts`` table.

    A payment deletes its visit from the table, no matter how late it arrives. Visit state is persisted in a table
    instead of Spark's state store, and updates are idempotent, so duplicate events have no effect. Each
    micro-batch reads and prices only the visits it affects.
    """
    spark = page_events.sparkSession
    carts_table = abandoned_carts_table(spark, folder)
    state_table = _visit_state_table(spark, folder)
    events = page_events.filter(all_not_null("session_id", "ts")).select(
        "event_id",
        "session_id",
        "user_id",
        "ts",
        "page_type",
        "product_id",
        "cart_quantity",
        "paid",
    )
    cart_add_mapping = {
        "add_id": "event_id",
        "product_id": "product_id",
        "units": "cart_quantity",
    }
    state_aggs = [
        F.max("last_ts").alias("last_ts"),
        F.min("first_user").alias("first_user"),
        *(
            bool_or(name).alias(name)
            for name in ("has_cart", "reached_checkout", "paid")
        ),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cart_add_columns = (
            when(is_cart_add(), col(source)).alias(name)
            for name, source in cart_add_mapping.items()
        )
        batch_state = batch_df.groupBy("session_id", *cart_add_columns).agg(
            F.max("ts").alias("last_ts"),
            F.min(when(all_not_null("user_id"), struct(*VISIT_ORDER, "user_id"))).alias(
                "first_user"
            ),
            *visit_funnel_flags(),
        )
        combined_state = union_by_name(
            [batch_state, state_table.read_touched(batch_df, before_load=batch_id)]
        )
        with staged(
            combined_state.groupBy("session_id", *cart_add_mapping).agg(*state_aggs),
            spark,
        ) as updated_state:
            upsert_batch(state_table, batch_id, updated_state)
            priced = join_dimension(
                updated_state,
                products.select("product_id", "base_price"),
                "product_id",
                "left",
            )
            cart_value = sum_or_zero(col("units") * col("base_price")).alias(
                "cart_value"
            )
            visits = priced.groupBy("session_id").agg(
                *state_aggs, F.sum("units").alias("cart_units"), cart_value
            )
            visits_with_cart = visits.filter("has_cart").withColumn(
                "user_id", col("first_user.user_id")
            )
            upsert_batch(
                carts_table,
                batch_id,
                visits_with_cart,
                remove_where=visit_outcome() == "converted",
            )

    return start_foreach_batch(events, carts_table, interval, process_batch)


def user_visits_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``user_visits`` table, with one row per user and visit."""
    schema = """
        user_id string, visit_start timestamp_ntz, visit_end timestamp_ntz,
        event_count bigint, product_views bigint, payments bigint
    """
    return KeyedTable(
        spark, f"{folder}/user_visits", schema, ["user_id", "visit_start"]
    )


def start_user_visits(
    page_events: DataFrame,
    folder: str,
    interval: str | None = None,
    lateness: str | None = None,
    idle_minutes: int = 30,
) -> StreamingQuery:
    """Start a streaming query that sessionizes each user's events into visits.

    A visit ends after more than ``idle_minutes`` of inactivity. Open visits are written immediately, and a late
    event can extend a stored visit or merge two. Each micro-batch reads only the stored visits of its own users,
    skipping those that timed out before its earliest event. Streaming state is used only for deduplication;
    ``lateness``, if given, sets the watermark that bounds its retention.
    """
    gap_seconds = idle_minutes * MINUTE
    table = user_visits_table(page_events.sparkSession, folder)
    events = page_events.filter(all_not_null("user_id", "ts")).select(
        "event_id", "user_id", "ts", "page_type", "paid"
    )
    deduplicated_events = deduplicate_stream(
        with_event_time(events, "ts", lateness)
    ).drop("event_time")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_ts = batch_df.agg(F.min("ts").cast("string")).first()[0]
        lookback_filter = (
            col("visit_end") >= moment(min_ts) - interval_seconds(gap_seconds)
            if min_ts
            else None
        )
        stored_visits = table.read_touched(
            batch_df, before_load=batch_id, where=lookback_filter
        )
        upsert_batch(
            table,
            batch_id,
            _merge_visits(
                _aggregate_time_buckets(batch_df, gap_seconds),
                stored_visits,
                gap_seconds,
            ),
            col("merged_away"),
        )

    return start_foreach_batch(deduplicated_events, table, interval, process_batch)


def _aggregate_time_buckets(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each user's events into time buckets of ``gap_seconds``.

    A user's events in one bucket always belong to the same visit. Aggregating them limits skew: the row count
    per user is bounded by the time range rather than by event volume.
    """
    return events.groupBy("user_id", time_bucket("ts", gap_seconds).alias("slot")).agg(
        F.min("ts").alias("visit_start"),
        F.max("ts").alias("visit_end"),
        count("*").alias("event_count"),
        count_if(col("page_type") == PRODUCT_PAGE).alias("product_views"),
        count_if("paid").alias("payments"),
    )


def _merge_visits(
    buckets: DataFrame, stored_visits: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge aggregated time buckets with the stored visits.

    Return the new and updated visits, plus a tombstone row flagged ``merged_away`` for each stored visit that
    was merged into one with an earlier start.
    """
    start = col("visit_start")
    is_stored = col("is_stored")
    user_window = Window.partitionBy("user_id").orderBy(start, is_stored)
    max_previous_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = (
        union_by_name(
            [
                buckets.withColumn("is_stored", lit(False)),
                stored_visits.withColumn("is_stored", lit(True)),
            ]
        )
        .withColumn(
            "opens_visit",
            ~null_to_false(start <= max_previous_end + interval_seconds(gap_seconds)),
        )
        .withColumn(
            "merged_start", F.max(when(col("opens_visit"), start)).over(user_window)
        )
    )
    return (
        segments.groupBy("user_id", "merged_start")
        .agg(
            F.max("visit_end").alias("visit_end"),
            *(F.sum(name).alias(name) for name in _VISIT_COUNTS),
            collect_list(when(is_stored & (start != col("merged_start")), start)).alias(
                "absorbed"
            ),
            bool_and(is_stored).alias("unchanged"),
        )
        .filter(~col("unchanged"))
        .withColumn(
            "visit_start", explode(array_append("absorbed", col("merged_start")))
        )
        .withColumn("merged_away", start != col("merged_start"))
    )
