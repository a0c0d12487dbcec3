"""Test that sketch-based estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, expr

from tests.compare import connect_duckdb
from tillscope.operators import traffic
from tillscope.queries import sql_parts
from tillscope.queries.customers import CUSTOMER_LIFETIME_VALUE_SQL
from tillscope.queries.index import QUERIES


def rank_error(value: float, sorted_values: list[float], probability: float) -> float:
    """Return the distance in ranks from the target quantile to the nearest occurrence of ``value``."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} does not occur"
    return max(
        min_rank - probability * len(sorted_values),
        probability * len(sorted_values) - max_rank,
        0,
    )


def test_lifetime_value_summary(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT estimated_annual_clv FROM ({CUSTOMER_LIFETIME_VALUE_SQL}) ORDER BY 1"
    )
    values = [value for (value,) in exact.fetchall()]
    count, min_value, *quartiles, max_value, mean = QUERIES["clv_summary"](
        spark, data_dir
    ).first()
    assert (count, min_value, max_value, mean) == (
        len(values),
        values[0],
        values[-1],
        pytest.approx(sum(values) / count),
    )
    for value, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
        assert rank_error(value, values, probability) <= count / 1000 + 1


def test_dwell_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT page.page_type, device_profile.type, list(page.view_duration ORDER BY page.view_duration)
           FROM (SELECT device_profile, unnest(page_views) AS page FROM shop_sessions)
           WHERE page.view_duration >= 0 GROUP BY ALL"""
    )
    durations = {row[:2]: row[2] for row in exact.fetchall()}
    for page, device, count, *quantiles, max_duration in QUERIES[
        "approx_dwell_quantiles"
    ](spark, data_dir).collect():
        values = durations.pop((page, device))
        assert (count, max_duration) == (len(values), values[-1])
        for value, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert rank_error(value, values, probability) <= count / 500 + 1
    assert not durations


def test_active_users(spark, data_dir):
    user_days = (
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT ts::date, user_id FROM page_events")
        .fetchall()
    )
    user_days = [(day, user) for day, user in user_days if day and user is not None]
    actual = QUERIES["approx_active_users"](spark, data_dir).collect()
    assert sorted(row.day for row in actual) == sorted({day for day, _ in user_days})
    for window_end, *estimates in actual:
        exact = [
            len(
                {
                    user
                    for day, user in user_days
                    if 0 <= (window_end - day).days < window_days
                }
            )
            for window_days in (1, 7, 30)
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_daily_sketches_estimate_date_ranges_at_high_cardinality(spark):
    events_df = spark.range(600_000).select(
        (col("id") % 250_000).cast("string").alias("user_id"),
        expr("timestamp_ntz '2026-03-01' + make_dt_interval(int(id div 100000))").alias(
            "ts"
        ),
    )
    sketches_df = traffic.daily_user_sketches(events_df)
    for end_date, expected_users in {
        "2026-03-01": 0,
        "2026-03-03": 200_000,
        "2026-04-01": 250_000,
    }.items():
        assert traffic.active_users_between(
            sketches_df, "2026-03-01", end_date
        ).first()[0] == pytest.approx(expected_users, rel=0.05)


def test_product_reach(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT ['product', 'category', NULL, 'all'][grouping(category_id, product_id) + 1], category_id,
                   product_id, count(*), count(DISTINCT user_id)
            FROM {sql_parts.PRODUCT_VIEWS} JOIN shop_products USING (product_id)
            WHERE user_id IS NOT NULL GROUP BY ROLLUP (category_id, product_id)"""
    )
    actual = {
        row[:4]: row.viewers
        for row in QUERIES["approx_product_reach"](spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        {row[:4]: row[4] for row in exact.fetchall()}, rel=0.05, abs=2
    )


def assert_heavy_hitters(actual: list, exact_counts: list[tuple]) -> None:
    reported = {(row.week_start, row.product_id): row for row in actual}
    for week, product, count, week_hits in exact_counts:
        if row := reported.pop((week, product), None):
            assert row.week_hits == week_hits and count >= 0.004 * week_hits
            assert abs(row.estimated_hits - count) <= 0.001 * week_hits
        else:
            assert count < 0.005 * week_hits
    assert not reported


def test_heavy_products(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        """SELECT date_trunc('week', ts)::date AS week, product_id, count(*), sum(count(*)) OVER (PARTITION BY week)
           FROM page_events WHERE page_type = 'product_detail' AND product_id IS NOT NULL AND ts IS NOT NULL
           GROUP BY week, product_id"""
    )
    assert_heavy_hitters(
        QUERIES["approx_heavy_products"](spark, data_dir).collect(),
        exact_counts.fetchall(),
    )


def test_heavy_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 260 = 1 THEN 'just out' ELSE string(id) END"
    events_df = spark.range(400_000).selectExpr(
        f"{product_expr} AS product_id",
        "'product_detail' AS page_type",
        "timestamp_ntz '2026-03-02' AS ts",
    )
    [heavy_hitter] = traffic.approx_heavy_products(events_df).collect()
    assert_heavy_hitters(
        [heavy_hitter], [(heavy_hitter.week_start, "just in", 2000, 400_000)]
    )
