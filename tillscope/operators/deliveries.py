"""Deduplication, upserts and reporting for duplicate, corrected and late-arriving records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    datediff,
    desc,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from tillscope.functions.columns import all_not_null
from tillscope.functions.times import to_day, parse_timestamp
from tillscope.plans.combine import union_by_name
from tillscope.plans.ranking import first_per_key

# Only rows read from delivered files have a record_no. It breaks ties between versions in the same file.
_ARRIVAL_ORDER = ("chunk_no", "record_no")


def _get_latest_records(
    df: DataFrame, key: str, columns: Sequence[Column | str]
) -> DataFrame:
    arrival_cols = [name for name in _ARRIVAL_ORDER if name in df.columns]
    selected = df.select(key, *arrival_cols, *columns) if columns else df
    latest = first_per_key(selected, [key], *map(desc, arrival_cols))
    return latest.drop("record_no") if columns else latest


def latest_orders(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate orders, keeping the last delivered version of each.

    If ``columns`` is given, only those columns, the ID and ``chunk_no`` are kept. The projection runs before the
    shuffle, so a value derived from a nested column is shuffled instead of the whole column.
    """
    return _get_latest_records(orders, "transaction_id", columns)


def latest_sessions(sessions: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate sessions, keeping the last delivered version of each. See `latest_orders` for ``columns``."""
    return _get_latest_records(sessions, "session_id", columns)


def deduplicate_events(page_events: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate page events, selecting ``event_id`` and ``columns``. Assumes rows with the same ID are identical."""
    return page_events.select("event_id", *columns).distinct()


def upsert_by_key(
    base: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``updates`` into ``base``, keeping one row per key and breaking ties by ``order`` descending."""
    combined = union_by_name(
        [
            base.withColumn("_update", lit(False)),
            updates.withColumn("_update", lit(True)),
        ]
    )
    return first_per_key(combined, keys, *map(desc, ["_update", *order])).drop(
        "_update"
    )


def order_corrections(orders: DataFrame) -> DataFrame:
    """Return each delivered order version that differs from the previous one, with its ``changed_fields``.

    These restatements explain changes in historical metrics. Each delivery is deduplicated first, so an order's
    window partition has at most one row per delivery.
    """
    fields = [
        name
        for name in orders.columns
        if name not in ("transaction_id", *_ARRIVAL_ORDER)
    ]
    arrival_desc = [desc(name) for name in _ARRIVAL_ORDER if name in orders.columns]
    previous_version = lag(struct("chunk_no", *fields)).over(
        Window.partitionBy("transaction_id").orderBy("chunk_no")
    )
    changed_fields = array(
        *(when(~col(name).eqNullSafe(col("earlier")[name]), name) for name in fields)
    )
    return (
        first_per_key(orders, ["transaction_id", "chunk_no"], *arrival_desc)
        .withColumn("earlier", previous_version)
        .filter(
            all_not_null("earlier")
            & (struct(*fields) != col("earlier").dropFields("chunk_no"))
        )
        .select(
            "transaction_id",
            "chunk_no",
            col("earlier.chunk_no").alias("previous_chunk_no"),
            array_join(changed_fields, ",").alias("changed_fields"),
            col("earlier.status").alias("previous_status"),
            "status",
            (col("total") - col("earlier.total")).alias("total_change"),
        )
    )


def delivery_lateness(df: DataFrame, time_col: str) -> DataFrame:
    """How many rows are how many ``days_late``: behind the newest day in any earlier delivery.

    That is how a stream's watermark sees them, so ``share_within`` tells what a given lateness would keep.
    ``time`` names the column with the time text. The windows run over counts per delivery and day.
    """
    earlier_deliveries = Window.orderBy("chunk_no").rangeBetween(
        Window.unboundedPreceding, -1
    )
    days_late = greatest(datediff(F.max("day").over(earlier_deliveries), "day"), lit(0))
    cumulative_count = F.sum("row_count").over(Window.orderBy("days_late"))
    return (
        df.groupBy("chunk_no", to_day(parse_timestamp(time_col)).alias("day"))
        .count()
        .filter(all_not_null("day"))
        .withColumn("days_late", days_late)
        .groupBy("days_late")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "share_within",
            cumulative_count / F.sum("row_count").over(Window.partitionBy()),
        )
    )
