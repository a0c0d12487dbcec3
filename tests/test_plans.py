"""Query plan tests for skew handling, pruning and predicate pushdown at cluster scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tillscope.jobs import entity_store, serving_tables
from tillscope.operators import visits
from tillscope.plans.combine import join_dimension
from tillscope.plans.pairs import member_pairs
from tillscope.queries.index import QUERIES
from tillscope.sources.keyed_table import KeyedTable
from tillscope.sources.tables import parquet_shop


@pytest.fixture
def large(spark):
    """Return a SparkSession with lowered size thresholds, so small inputs are planned like large ones."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "10000",
    }.items():
        session.conf.set(key, value)
    return session


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def extract_plan_details(plan: str, label: str) -> list[str]:
    return re.findall(rf"^{label}: (.*)$", plan, flags=re.MULTILINE)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_with_aggregated_dimension_splits_skewed_partition(large, how):
    ids_df = large.range(200_000, numPartitions=16)
    facts_df = ids_df.selectExpr(
        "if(id % 2 = 0, 0, id % 500) AS key", "xxhash64(id) AS load"
    )
    joined_df = join_dimension(
        facts_df, facts_df.groupBy("key").count(), "key", how
    ).agg(count("*"), F.max("load"))
    assert joined_df.collect()[0][0] == 200_000
    assert "skew=true" in get_query_plan(joined_df)


def test_pairs_of_large_set_are_distributed_across_partitions(large):
    members_df = large.range(1500).selectExpr("id div 1500 AS set_id", "id AS member")
    pair_counts = dict(
        member_pairs(members_df, ["set_id"], "member", 100)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(pair_counts.values()) == 1500 * 1499 // 2
    assert max(pair_counts.values()) < sum(pair_counts.values()) / 4


@pytest.mark.parametrize(
    "name",
    [
        "top_spenders",
        "top_clv",
        "top_categories",
        "top_purchased_products",
        "top_viewed_products",
    ],
)
def test_top_n_queries_avoid_global_sort(large, sample_dir, name):
    plan = get_query_plan(QUERIES[name](large, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_recent_sessions_applies_window_group_limit_before_each_shuffle(
    large, sample_dir
):
    plan_args = extract_plan_details(
        get_query_plan(QUERIES["recent_sessions"](large, sample_dir)), "Arguments"
    )
    assert [text.split(", ")[-2] for text in plan_args if text.endswith("Partial")] == [
        "1",
        "10",
    ]


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("revenue_by_category", "unit_price|price_history|payment_method"),
        ("top_purchased_products", "unit_price|price_history"),
        ("conversion_by_device", "page_views|browser"),
        ("conversion_funnel", "view_duration|cart_contents"),
        ("product_daily_metrics", "page_views|unit_price"),
        ("approx_dwell_quantiles", "timestamp|category_id"),
        ("clean_sessions", "page_type"),
        ("viewed_then_bought", "page_views|cart_contents"),
        ("page_dwell", "device_profile|ip_address"),
    ],
)
def test_scans_prune_unused_columns(large, sample_dir, name, unneeded):
    schemas = extract_plan_details(
        get_query_plan(QUERIES[name](large, sample_dir)), "ReadSchema"
    )
    assert schemas and not [schema for schema in schemas if re.search(unneeded, schema)]


def test_order_lookups_use_partition_pruning_and_predicate_pushdown(
    large, sample_dir, tmp_path
):
    entity_store.store_entities(parquet_shop(large, sample_dir), str(tmp_path))
    results = entity_store.run_search(
        large, str(tmp_path), user_id="u", start="2026-03-01", end="2026-03-31"
    )
    assert (
        "EqualTo(user_id,u)"
        in extract_plan_details(get_query_plan(results["sessions"]), "PushedFilters")[0]
    )
    plan = get_query_plan(results["orders"])
    [partition_filters], [pushed_filters] = extract_plan_details(
        plan, "PartitionFilters"
    ), extract_plan_details(plan, "PushedFilters")
    assert ">= 2026-03" in partition_filters and "<= 2026-03" in partition_filters
    assert (
        "EqualTo(user_id,u)" in pushed_filters
        and "LessThan(timestamp,2026-03-31T00:00:00)" in pushed_filters
    )


def test_keyed_lookups_push_down_filters_after_multiple_upserts(
    large, odd_dir, tmp_path
):
    shop = parquet_shop(large, odd_dir)
    for _ in range(2):
        serving_tables.upsert_serving_tables(shop.sessions, shop.orders, str(tmp_path))
    results = serving_tables.run_lookups(large, str(tmp_path), "u", "p")
    [user_filters], [product_filters] = (
        extract_plan_details(get_query_plan(df), "PushedFilters")
        for df in results.values()
    )
    assert "EqualTo(user_id,u)" in user_filters
    assert (
        "EqualTo(product_id,p)" in product_filters
        and "GreaterThanOrEqual(day,2026-03-01)" in product_filters
    )


def test_page_dwell_distributes_skewed_session_across_partitions(uncoalesced):
    events_df = uncoalesced.range(24_000, numPartitions=8).selectExpr(
        "id AS event_id",
        "if(id % 3 = 0, 'stuck', string(id div 10)) AS session_id",
        "timestamp_ntz '2026-03-01 10:00:00' AS ts",
        "'home' AS page_type",
    )
    partition_stats = (
        visits.page_dwell(events_df)
        .groupBy(spark_partition_id())
        .agg(count("*"), F.max("page_no"))
        .collect()
    )
    assert max(max_page_no for _, _, max_page_no in partition_stats) == 8000
    assert max(row_count for _, row_count, _ in partition_stats) < 1.5 * 24_000 / 8


@pytest.mark.parametrize(
    ("name", "lists"), [("build_carts", 0), ("assemble_sessions", 2)]
)
def test_collect_aggregations_are_only_used_for_session_paths(
    large, sample_dir, name, lists
):
    assert (
        get_query_plan(QUERIES[name](large, sample_dir)).count("partial_collect_")
        == lists
    )


def test_small_batch_avoids_full_scan_of_keyed_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = KeyedTable(session, str(tmp_path), "id string, amount bigint", ["id"])
    df = session.range(1_000_000).selectExpr("md5(string(id)) AS id", "id AS amount")
    table.upsert(df)
    matched_df = table.read_touched(df.filter("amount < 4"))
    assert sorted(row.amount for row in matched_df.collect()) == [0, 1, 2, 3]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000
    assert table.read_touched(df.filter("amount < 1000")).count() == 1000
