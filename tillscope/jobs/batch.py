"""Clean and write orders and sessions, then build the product affinity and cohort reports."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tillscope.jobs import Reports
from tillscope.operators.baskets import product_affinity
from tillscope.operators.cleaning import (
    clean_sessions,
    clean_transactions,
    cleaning_counts,
)
from tillscope.operators.cohorts import cohort_analysis
from tillscope.plans.combine import union_by_name
from tillscope.plans.concurrency import run_concurrently
from tillscope.plans.ranking import top_n
from tillscope.sources import versions
from tillscope.sources.json_files import load_json_shop
from tillscope.sources.parquet import publish_table, publish_tables
from tillscope.sources.versions import Publisher

TOP_PAIRS_LIMIT = 15

_CLEANERS = {"transactions": clean_transactions, "sessions": clean_sessions}


def store_cleaned(
    rows: DataFrame,
    entity: str,
    output_dir: str,
    publish: Publisher = versions.publish,
    raw: Observation | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``cleaned_<entity>`` table and return it with its row of the cleaning report.

    Raw row counts are observed during the write, so the input is scanned only once. Pass an Observation as ``raw``
    to get the `cleaning_counts` metrics without evaluating the report, which scans the written table.
    """
    raw = raw or Observation()
    cleaned_df = _CLEANERS[entity](rows.observe(raw, *cleaning_counts(entity)))
    published_df = publish_table(
        cleaned_df, f"{output_dir}/cleaned_{entity}", publish=publish
    )
    count_cols = {name: lit(count).cast("bigint") for name, count in raw.get.items()}
    count_cols |= {
        "clean_rows": F.count("*"),
        "dropped_rows": count_cols["raw_rows"] - F.count("*"),
    }
    report_df = published_df.agg(
        lit(entity).alias("entity"),
        *(col.alias(name) for name, col in count_cols.items()),
    )
    return published_df, report_df


def write_order_reports(
    cleaned_orders: DataFrame,
    users: DataFrame,
    output_dir: str,
    publish: Publisher = versions.publish,
) -> Reports:
    """Overwrite the ``product_affinity`` and ``cohort_analysis`` tables."""
    reports = {
        "product_affinity": product_affinity(cleaned_orders),
        "cohort_analysis": cohort_analysis(cleaned_orders, users),
    }
    return publish_tables(reports, output_dir, publish)


def run(spark: SparkSession, input_dir: str, output_dir: str) -> Reports:
    """Clean and write orders and sessions, then build the product affinity and cohort reports.

    No table is replaced unless all four writes succeed.
    """
    shop = load_json_shop(spark, input_dir)
    raw_dfs = shop.entities(*_CLEANERS)
    with versions.together() as publish:
        clean_entity = partial(store_cleaned, output_dir=output_dir, publish=publish)
        results = run_concurrently(
            {
                entity: partial(clean_entity, df, entity)
                for entity, df in raw_dfs.items()
            }
        )
        orders, _ = results["transactions"]
        order_reports = write_order_reports(orders, shop.users, output_dir, publish)
    affinity_df = order_reports["product_affinity"]
    return {
        "cleaning_report": union_by_name(
            report_df for _, report_df in results.values()
        ),
        "product_affinity": affinity_df,
        "top_pairs": top_n(
            affinity_df,
            TOP_PAIRS_LIMIT,
            desc("co_purchase_count"),
            "product_a",
            "product_b",
        ),
        "cohort_analysis": order_reports["cohort_analysis"].orderBy(
            "reg_month", "txn_month"
        ),
    }
