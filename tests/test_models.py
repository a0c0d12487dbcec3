"""Model tests on a time-based holdout: baseline comparisons, data leakage and scoring with saved models."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit, sort_array

from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import make_df, line, order, make_shop, table
from tillscope.functions.columns import null_to_false
from tillscope.functions.times import moment, parse_timestamp
from tillscope.jobs import modelling
from tillscope.models import anomalies, demand
from tillscope.queries import sql_parts as sql
from tillscope.queries.customers import CUSTOMER_LIFETIME_VALUE_SQL
from tillscope.queries.index import QUERIES
from tillscope.queries.models import CUTOFF, FORECAST_START
from tillscope.sources.tables import Shop, parquet_shop

BUYERS_SQL = f"""
    SELECT user_id, count(*) FILTER (past) AS past_orders, count(*) FILTER (NOT past) > 0 AS ordered_again,
           {sql.total("if(past, total, 0)")} AS past_spend, {sql.total("if(past, 0, total)")} AS actual_spend
    FROM (SELECT *, {sql.time("timestamp")} AS ts, ts < '{CUTOFF}' AS past FROM {sql.LATEST_ORDERS})
    WHERE user_id IS NOT NULL AND total >= 0 AND ts < '2026-04-15'
    GROUP BY user_id HAVING past_orders > 0
"""


@pytest.fixture
def has_patterns(data_dir, sample_dir) -> bool:
    """Whether the data has learnable signal. The edge-case dataset is noise, so only result shape can be checked."""
    return data_dir == sample_dir


def run_and_check_query(
    spark, name: str, data_dir: str, reference_sql: str
) -> pd.DataFrame:
    """Run a query, check its non-prediction columns against the reference SQL and return a pandas DataFrame."""
    result_df = QUERIES[name](spark, data_dir)
    rows = result_df.collect()
    expected = connect_duckdb(data_dir).sql(reference_sql)
    assert_same_rows(
        [[row[column] for column in expected.columns] for row in rows],
        expected.fetchall(),
    )
    return pd.DataFrame(rows, columns=result_df.columns)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_conversion(spark, data_dir, has_patterns):
    sessions_sql = f"""SELECT session_id, coalesce(conversion_status = 'converted', false) AS converted
                   FROM {sql.LATEST_SESSIONS} WHERE {sql.time("start_time")} >= '{CUTOFF}'"""
    scored = run_and_check_query(spark, "conversion_model", data_dir, sessions_sql)
    assert scored.probability.between(0, 1).all()
    if has_patterns:
        assert roc_auc(scored.converted, scored.probability) >= 0.72
        assert scored.probability.mean() == pytest.approx(
            scored.converted.mean(), abs=0.03
        )


def test_repeat_purchase(spark, data_dir, has_patterns):
    buyers_sql = f"SELECT user_id, past_orders, ordered_again FROM ({BUYERS_SQL})"
    scored = run_and_check_query(spark, "repeat_purchase_model", data_dir, buyers_sql)
    assert scored.probability.between(0, 1).all()
    if has_patterns:
        assert roc_auc(scored.ordered_again, scored.probability) >= 0.75


def test_future_spend(spark, data_dir, has_patterns):
    scored = run_and_check_query(
        spark,
        "future_spend_model",
        data_dir,
        f"SELECT user_id, past_spend, actual_spend FROM ({BUYERS_SQL})",
    )
    assert scored.predicted_spend.between(0, 1e12).all()
    if has_patterns:
        rank_correlation = scored.drop(columns="user_id").rank().corr().actual_spend
        assert rank_correlation.predicted_spend > max(0.5, rank_correlation.past_spend)
        assert 0.67 < scored.predicted_spend.sum() / scored.actual_spend.sum() < 1.5


def test_recommendations(spark, data_dir, has_patterns):
    purchases = connect_duckdb(data_dir).sql(
        f"""SELECT DISTINCT user_id, product_id, order_ts < '{CUTOFF}' AS past FROM {sql.lines()}
            WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND past IS NOT NULL"""
    )
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for user, product, is_before_cutoff in purchases.fetchall():
        (train_purchases if is_before_cutoff else holdout_purchases)[user].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    hits = baseline_hits = 0
    recommendations = sorted(QUERIES["product_recommender"](spark, data_dir).collect())
    rows_by_user = {
        user: list(rows)
        for user, rows in groupby(recommendations, key=lambda row: row.user_id)
    }
    for user, products in train_purchases.items():
        candidates, rows = [
            product for product in bestsellers if product not in products
        ], rows_by_user.pop(user, [])
        recommended_ids = {row.product_id for row in rows}
        assert recommended_ids <= set(candidates) and len(recommended_ids) == len(
            candidates[:10]
        )
        assert [row.place for row in rows] == list(range(1, len(recommended_ids) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += len(recommended_ids & holdout_purchases[user])
        baseline_hits += len(set(candidates[:10]) & holdout_purchases[user])
    assert not rows_by_user
    if has_patterns:
        assert hits > 1.4 * baseline_hits


def test_segments(spark, data_dir):
    users_sql = f"SELECT user_id, order_count, total_spent, session_count FROM ({CUSTOMER_LIFETIME_VALUE_SQL})"
    clustered = run_and_check_query(
        spark, "customer_clusters", data_dir, users_sql
    ).sort_values(["total_spent", "user_id"], ignore_index=True)
    log_features = np.log1p(
        clustered[["order_count", "total_spent", "session_count"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .sum(axis=1)
            .sum()
        )

    centroids = scaled_features.groupby(clustered.segment).mean()
    nearest_centroid = np.linalg.norm(
        scaled_features.values[:, None] - centroids.values, axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (nearest_centroid == clustered.segment).mean() >= 0.98
    assert compute_inertia(clustered.segment) < compute_inertia(
        clustered.index * 5 // len(clustered)
    )


def test_identical_users_share_a_segment(spark, tmp_path):
    shop = make_shop(spark, {"users": [{"user_id": "u1"}, {"user_id": "u2"}]})
    assert [
        row.segment
        for row in modelling.segment_customers(shop, f"{tmp_path}/model").collect()
    ] == [0, 0]


def test_demand(spark, data_dir, has_patterns):
    daily_units_sql = f"""
        WITH sold AS (
            SELECT category_id, order_ts::date AS day, sum(quantity)::bigint AS units
            FROM {sql.lines(sql.LATEST_ORDERS)} JOIN shop_products USING (product_id)
            WHERE quantity > 0 AND category_id IS NOT NULL GROUP BY ALL
        )
        SELECT category_id, day, coalesce(sold.units, 0) AS actual_units, coalesce(before.units, 0) AS last_week
        FROM (
            SELECT DISTINCT category_id, DATE '{FORECAST_START}' + ahead::int AS day,
                   DATE '{FORECAST_START}' + ahead::int % 7 - 7 AS model_day
            FROM sold, range(14) days(ahead) WHERE sold.day < '{FORECAST_START}'
        )
        LEFT JOIN sold USING (category_id, day)
        LEFT JOIN (SELECT * RENAME (day AS model_day) FROM sold) before USING (category_id, model_day)
    """
    forecast = run_and_check_query(
        spark,
        "demand_forecast",
        data_dir,
        f"SELECT * EXCLUDE (last_week) FROM ({daily_units_sql})",
    )
    assert forecast.forecast_units.between(0, 1e9).all()
    if has_patterns:
        seasonal_naive = connect_duckdb(data_dir).sql(
            f"SELECT sum(abs(actual_units - last_week)) FROM ({daily_units_sql})"
        )
        [[baseline_error]] = seasonal_naive.fetchall()
        assert (
            forecast.forecast_units - forecast.actual_units
        ).abs().sum() < 0.85 * baseline_error


def forecast_from_history(spark, units_fn) -> dict:
    """Return forecast units by day, given twelve weeks of sales generated by ``units_fn(day, days_ago)``."""
    history = [
        (FORECAST_START - timedelta(days_ago), days_ago) for days_ago in range(1, 85)
    ]
    sales = [("c", str(day), units_fn(day, days_ago)) for day, days_ago in history]
    forecast_df = demand.forecast(
        table(spark, "category_id string, day date, units long", sales), FORECAST_START
    )
    return {row.day: row.forecast_units for row in forecast_df.collect()}


def test_forecast_captures_weekly_seasonality_and_ignores_promotion_spike(spark):
    forecast = forecast_from_history(
        spark,
        lambda day, days_ago: (
            500 if days_ago == 2 else 30 if day.weekday() == 5 else 10
        ),
    )
    assert (
        forecast
        == pytest.approx({day: 30 if day.weekday() == 5 else 10 for day in forecast})
        and len(forecast) == 14
    )


def test_forecast_handles_level_shift_and_intermittent_demand(spark):
    assert (
        min(
            forecast_from_history(
                spark, lambda _, days_ago: 200 if days_ago <= 35 else 100
            ).values()
        )
        > 170
    )
    assert sum(
        forecast_from_history(
            spark, lambda _, days_ago: 0 if days_ago % 3 else 30
        ).values()
    ) == pytest.approx(140, rel=0.1)


def test_forecast_gives_old_sales_small_nonzero_weight(spark):
    sales = [
        (
            "old" if days_ago > 84 else "new",
            str(FORECAST_START - timedelta(days_ago)),
            100,
        )
        for days_ago in range(1, 200)
    ]
    forecast = demand.forecast(
        table(spark, "category_id string, day date, units long", sales), FORECAST_START
    ).collect()
    assert [
        3 < row.forecast_units < 7 for row in forecast if row.category_id == "old"
    ] == [True] * 14


def test_anomaly_score_does_not_saturate_for_large_bursts(spark):
    signals_df = spark.range(1000).withColumns(dict.fromkeys(anomalies.SIGNALS, lit(0)))
    bursts_df = signals_df.withColumn(
        "burst_of_orders", expr("if(id IN (70, 700), id, 0)")
    )
    scores = dict(
        anomalies.score(anomalies.fit(signals_df), bursts_df)
        .select("id", "anomaly_score")
        .collect()
    )
    assert scores[700] > scores[70] > scores[7] == 0


def test_recommendations_are_independent_of_array_order(spark, odd_dir, tmp_path):
    shop = parquet_shop(spark, odd_dir)
    array_cols = {"transactions": "items", "sessions": "viewed_products"}
    sorted_shop = Shop(
        lambda name: shop.dataset(name).withColumn(
            array_cols[name], sort_array(array_cols[name])
        )
    )
    results = (
        modelling.recommend_products(source, f"{tmp_path}/model", CUTOFF).collect()
        for source in (shop, sorted_shop)
    )
    assert_same_rows(*results)


def test_embedding_neighbours_tend_to_share_category_without_category_features(
    spark, sample_dir
):
    categories = dict(
        connect_duckdb(sample_dir)
        .sql("SELECT product_id, category_id FROM shop_products")
        .fetchall()
    )
    rows = QUERIES["product_embeddings"](spark, sample_dir).collect()
    vectors = {row.product_id: np.array(row.embedding) for row in rows}
    assert len(vectors) >= 0.95 * len(categories)
    for row in rows:
        assert np.linalg.norm(row.embedding) == pytest.approx(1)
        assert row.similarities == pytest.approx(
            [vectors[other] @ row.embedding for other in row.similar_products]
        )
    matrix = np.array(list(vectors.values()))
    top5_threshold = {
        product: np.sort(matrix @ vector)[-6] for product, vector in vectors.items()
    }
    top5_hits = sum(
        cosine >= top5_threshold[row.product_id] - 1e-9
        for row in rows
        for cosine in row.similarities
    )
    assert top5_hits >= 0.9 * 5 * len(rows)
    random_match_rate = sum(
        (count / len(categories)) ** 2
        for count in Counter(categories.values()).values()
    )
    matches = [
        categories.get(row.product_id) == categories.get(other)
        for row in rows
        for other in row.similar_products
    ]
    assert np.mean(matches) > 4 * random_match_rate


def test_injected_anomalies_are_flagged_with_expected_reason(
    spark, sample_dir, tmp_path
):
    anomaly_cases = {
        "large_quantity": (line("prod_00003", 400, 0.5), {}),
        "large_discount": (line("prod_00003", 1, 900), {"discount": 810, "total": 90}),
        "amounts_disagree": (line("prod_00003", 1, 90000), {"total": 150}),
    }
    # Place the orders on separate days so they do not also trigger the burst signal.
    injected = {
        reason: order(
            reason, "user_000001", f"2026-03-0{day}T12:00:00", item, **amounts
        )
        for day, (reason, (item, amounts)) in enumerate(anomaly_cases.items(), 3)
    }
    base_shop = parquet_shop(spark, sample_dir)
    orders_df = base_shop.orders.unionByName(
        make_df(spark, "transactions", list(injected.values()))
    )
    shop = Shop(
        lambda name: orders_df if name == "transactions" else base_shop.dataset(name)
    )
    scored = {
        row.transaction_id: row
        for row in modelling.score_orders(shop, f"{tmp_path}/model").collect()
    }
    assert len(scored) == orders_df.select("transaction_id").distinct().count()
    assert np.mean([row.flagged for row in scored.values()]) == pytest.approx(
        0.01, abs=0.003
    )
    assert [
        (scored[reason].flagged, scored[reason].main_reason) for reason in injected
    ] == [(True, r) for r in injected]


def filter_before_cutoff(shop: Shop, cutoff) -> Shop:
    """Return a Shop that excludes transactions and sessions at or after the cutoff."""
    timestamps = {
        "transactions": parse_timestamp("timestamp"),
        "sessions": parse_timestamp("start_time"),
    }
    return Shop(
        lambda name: shop.dataset(name).filter(
            ~null_to_false(timestamps.get(name, lit(None)) >= moment(cutoff))
        )
    )


def assert_close(actual, expected, columns: list[str]) -> None:
    """Assert that two DataFrames match on ``columns``, comparing the last column with a small tolerance."""
    actual, expected = (
        {row[:-1]: row[-1] for row in df.select(*columns).collect()}
        for df in (actual, expected)
    )
    assert expected and actual == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    ("predict", "columns"),
    [
        (modelling.predict_repeat_purchase, ["user_id", "probability"]),
        (modelling.predict_future_spend, ["user_id", "predicted_spend"]),
        (modelling.recommend_products, ["user_id", "place", "product_id", "score"]),
    ],
)
def test_future_activity_does_not_leak_into_predictions(
    spark, sample_dir, tmp_path, predict, columns
):
    shop = parquet_shop(spark, sample_dir)
    assert_close(
        predict(filter_before_cutoff(shop, CUTOFF), f"{tmp_path}/a", CUTOFF),
        predict(shop, f"{tmp_path}/b", CUTOFF),
        columns,
    )


def test_future_sales_do_not_leak_into_forecast(spark, sample_dir):
    shop = parquet_shop(spark, sample_dir)
    forecasts = (
        modelling.forecast_demand(source, FORECAST_START)
        for source in (filter_before_cutoff(shop, FORECAST_START), shop)
    )
    assert_close(*forecasts, ["category_id", "day", "forecast_units"])


def test_saved_conversion_model_scores_unseen_sessions(spark, sample_dir, tmp_path):
    shop = parquet_shop(spark, sample_dir)
    modelling.predict_conversion(
        filter_before_cutoff(shop, CUTOFF), f"{tmp_path}/saved", CUTOFF
    )
    unlabelled = Shop(
        lambda _: shop.sessions.withColumn("conversion_status", lit("browsed"))
    )
    assert_close(
        modelling.predict_conversion(
            unlabelled, f"{tmp_path}/saved", CUTOFF, train=False
        ),
        modelling.predict_conversion(shop, f"{tmp_path}/fresh", CUTOFF),
        ["session_id", "probability"],
    )
