"""Incrementally update each buyer's purchase summary as batches of orders arrive.

A later batch may change any field of an order, including its buyer. A narrow ledger table therefore tracks each
order's contribution, and a load retracts the old contribution before adding the new one. A buyer's other
orders are rescanned only if a correction retracts their latest purchase.

Both tables are written under the same load number, the summary last. The summary write commits the load;
until then, a retry reads the ledger as of the previous load and rewrites the uncommitted ledger changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tillscope.functions.columns import any_of, null_to_false, all_not_null, sum_or_zero
from tillscope.functions.money import MONEY_SUM_TYPE
from tillscope.functions.times import parse_timestamp
from tillscope.jobs import Reports
from tillscope.operators.deliveries import latest_orders
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.ranking import first_per_key
from tillscope.schemas import MONEY
from tillscope.sources.json_files import load_json_shop
from tillscope.sources.keyed_table import KeyedTable
from tillscope.sources.scratch import staged


def summary_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``purchase_summary`` table, which has one row per user with at least one order."""
    schema = f"user_id string, order_count bigint, total_spent {MONEY_SUM_TYPE}, last_purchase_ts timestamp_ntz"
    return KeyedTable(spark, f"{folder}/purchase_summary", schema, ["user_id"])


def _ledger_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``order_ledger`` table. Its key includes ``user_id`` so buyers can be filtered before any shuffle."""
    schema = f"transaction_id string, chunk_no int, user_id string, total {MONEY}, order_ts timestamp_ntz"
    return KeyedTable(
        spark, f"{folder}/order_ledger", schema, ["transaction_id", "user_id"]
    )


def apply_deliveries(orders: DataFrame, folder: str) -> list[int]:
    """Apply the unprocessed batches in ``orders`` and return their ``chunk_no`` values."""
    summary = summary_table(orders.sparkSession, folder)
    ledger = _ledger_table(orders.sparkSession, folder)
    load_id = summary.next_load()
    applied_ranges = summary.last_note() or []
    is_missing_chunk_no = col("chunk_no").isNull()
    orders = orders.filter(
        is_missing_chunk_no
        | ~any_of(col("chunk_no").between(*bounds) for bounds in applied_ranges)
    )
    batch_ids, missing_count = orders.agg(
        collect_set("chunk_no"), count_if(is_missing_chunk_no)
    ).first()
    if missing_count:
        raise ValueError(
            f"{missing_count} orders have no chunk_no, so there is no telling whether they are new."
        )
    if not batch_ids:
        return []

    spark = orders.sparkSession
    incoming_df = latest_orders(
        orders, "user_id", "total", parse_timestamp("timestamp").alias("order_ts")
    )
    with staged(
        _signed_changes(incoming_df, ledger.read_touched(orders, before_load=load_id)),
        spark,
    ) as changes_df:
        ledger.upsert(
            first_per_key(changes_df, ledger.keys, desc("sign")),
            remove_where=col("sign") < 0,
            load=load_id,
        )
        changes_df = changes_df.filter(all_not_null("user_id"))
        with staged(
            _compute_updated_totals(changes_df, summary.read_touched(changes_df)), spark
        ) as totals_df:
            totals_df = _recompute_last_purchase(totals_df, ledger)
            summary.upsert(
                totals_df,
                remove_where=col("order_count") == 0,
                note=_merge_consecutive_ranges(applied_ranges, batch_ids),
            )
    return sorted(batch_ids)


def _merge_consecutive_ranges(
    ranges: list[list[int]], batch_ids: list[int]
) -> list[list[int]]:
    """Merge batch ids into inclusive ``[start, end]`` ranges. The result is a single range if no batch is missing."""
    merged = []
    for start, end in sorted(
        [*ranges, *([batch_id, batch_id] for batch_id in batch_ids)]
    ):
        if merged and merged[-1][1] + 1 == start:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def _signed_changes(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return new order versions with ``sign`` 1 and the versions they supersede with -1, ignoring stale updates."""
    order_struct = struct("chunk_no", "user_id", "total", "order_ts")
    new_df = incoming_df.select(
        "transaction_id", order_struct.withField("sign", lit(1)).alias("new")
    )
    old_df = ledger_df.select(
        "transaction_id", order_struct.withField("sign", lit(-1)).alias("old")
    )
    return (
        new_df.join(old_df, "transaction_id", "left")
        .filter(~null_to_false(col("old.chunk_no") > col("new.chunk_no")))
        .select("transaction_id", inline(array_compact(array("new", "old"))))
    )


def _compute_updated_totals(changes_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return updated summary rows for the users affected by the changes."""
    sign, order_ts = col("sign"), col("order_ts")
    deltas_df = changes_df.select(
        "user_id",
        sign.alias("order_count"),
        (sign * col("total")).alias("total_spent"),
        when(sign > 0, order_ts).alias("last_purchase_ts"),
        when(sign > 0, order_ts).alias("added_ts"),
        when(sign < 0, order_ts).alias("withdrawn_ts"),
    )
    retracted_ts = F.max("withdrawn_ts")
    is_latest_retracted = null_to_false(
        retracted_ts == F.max("last_purchase_ts")
    ) & ~retracted_ts.eqNullSafe(F.max("added_ts"))
    return (
        union_by_name([summary_df, deltas_df])
        .groupBy("user_id")
        .agg(
            F.sum("order_count").alias("order_count"),
            sum_or_zero("total_spent").alias("total_spent"),
            when(~is_latest_retracted, F.max("last_purchase_ts")).alias(
                "last_purchase_ts"
            ),
            is_latest_retracted.alias("lost_latest"),
        )
    )


def _recompute_last_purchase(totals_df: DataFrame, ledger: KeyedTable) -> DataFrame:
    if totals_df.filter("lost_latest").isEmpty():
        return totals_df
    last_purchase_df = (
        join_dimension(
            ledger.read(), totals_df.filter("lost_latest"), "user_id", "left_semi"
        )
        .groupBy("user_id")
        .agg(F.max("order_ts").alias("found_ts"))
    )
    joined_df = totals_df.join(last_purchase_df, "user_id", "left")
    return joined_df.withColumn(
        "last_purchase_ts", coalesce("last_purchase_ts", "found_ts")
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> Reports:
    """Update the stored purchase summary with any unprocessed order batches.

    Orders without a ``chunk_no`` take their batch number from the file name, so new ones must arrive in a new file.
    """
    apply_deliveries(load_json_shop(spark, input_dir).orders, output_dir)
    return {"purchase_summary": summary_table(spark, output_dir).read()}
