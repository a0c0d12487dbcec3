"""Maintain daily HyperLogLog sketches of active users, so that audience metrics never need to rescan the events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, desc, hll_union_agg, lit

from tillscope.jobs import Reports
from tillscope.operators.traffic import approx_active_users, daily_user_sketches
from tillscope.plans.combine import union_by_name
from tillscope.sources.keyed_table import KeyedTable
from tillscope.sources.tables import parquet_shop


def sketches_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ``daily_user_sketches`` table, which has one row of a few kilobytes per day."""
    return KeyedTable(
        spark, f"{output_dir}/daily_user_sketches", "day date, users binary", ["day"]
    )


def merge_events_into_sketches(page_events: DataFrame, output_dir: str) -> DataFrame:
    """Merge events into the stored sketches and return all sketches. Reprocessing events is idempotent."""
    table = sketches_table(page_events.sparkSession, output_dir)
    new_sketches = daily_user_sketches(page_events).withColumn("is_new", lit(True))
    merged_sketches = (
        union_by_name([new_sketches, table.read()])
        .groupBy("day")
        .agg(hll_union_agg("users").alias("users"), bool_or("is_new").alias("is_new"))
    )
    table.upsert(merged_sketches.filter("is_new"))
    return table.read()


def run(spark: SparkSession, data_dir: str, output_dir: str) -> Reports:
    """Add the raw page events to the stored daily sketches, and report daily, weekly and monthly active users."""
    sketches = merge_events_into_sketches(
        parquet_shop(spark, data_dir).page_events, output_dir
    )
    return {"active_users": approx_active_users(sketches).orderBy(desc("day"))}
