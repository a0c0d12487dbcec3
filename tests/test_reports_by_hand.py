"""Test reports, their options and edge cases against hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_same_rows
from tests.rows import (
    make_basket_order,
    event,
    make_df,
    order,
    session,
    make_shop,
    table,
)
from tests.small_shop import DATASETS
from tillscope.functions.money import cast_decimals_to_double
from tillscope.functions.times import parse_timestamp
from tillscope.operators import (
    baskets,
    catalogue,
    cleaning,
    cohorts,
    conversion,
    customers,
    deliveries,
    inventory,
    lifetime_value,
    products,
    sales,
    serving,
    visits,
)


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop(spark, DATASETS)


def rows(df, *columns) -> list[tuple]:
    return [
        tuple(row)
        for row in cast_decimals_to_double(df.select(*columns or ["*"])).collect()
    ]


def test_parse_timestamp_accepts_only_valid_full_iso_timestamps(spark):
    valid_cases = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500000),
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "2026",
            "2026-02-30T10:00:00",
            "2026-03-01T24:00:00",
            "0000-01-01T00:00:00",
        ]
    )
    input_df = table(spark, "text string", zip(valid_cases | invalid_cases))
    assert (
        dict(rows(input_df, "text", parse_timestamp("text")))
        == valid_cases | invalid_cases
    )


def test_cleaning_drops_invalid_rows_fills_defaults_and_is_idempotent(shop):
    orders = cleaning.clean_transactions(shop.orders)
    sessions = cleaning.clean_sessions(shop.sessions)
    expected = [("t1", 0, "completed"), ("t2", 19, "shipped"), ("t3", 0, "unknown")]
    assert rows(orders, "transaction_id", "discount", "status") == expected
    assert rows(sessions, "session_id") == [("s1",), ("s2",)]
    assert_same_rows(cleaning.clean_transactions(orders), orders)
    assert_same_rows(cleaning.clean_sessions(sessions), sessions)


def test_discounts_apply_to_monthly_revenue_but_not_category_revenue(shop):
    inputs = (shop.orders, shop.products, shop.categories)
    assert rows(sales.revenue_by_category(*inputs)) == [
        ("Audio", 145, 10),
        ("Garden", 100, 1),
    ]
    assert rows(sales.revenue_by_category_month(*inputs)) == [
        ("Audio", "2026-03", 135, 9),
        ("Garden", "2026-03", 100, 1),
        ("Audio", "2026-04", 10, 1),
    ]
    assert rows(sales.top_categories(*inputs, k=1)) == [(1, "Audio", 145)]
    assert rows(sales.monthly_revenue(shop.orders)) == [
        ("2026-03", 216),
        ("2026-04", 50),
    ]


def test_avg_order_value_rounds_half_away_from_zero(spark):
    totals = [("up", 1.0), ("up", 1.01), ("down", -1.0), ("down", -1.01)]
    orders = make_df(
        spark,
        "transactions",
        [order("t", user, None, total=total) for user, total in totals],
    )
    stats = customers.user_purchase_stats(orders)
    assert dict(rows(stats, "user_id", "avg_order_value")) == {
        "up": 1.01,
        "down": -1.01,
    }


def test_product_affinity_counts_line_item_pairs(spark, shop):
    assert_same_rows(
        baskets.product_affinity(shop.orders),
        [("p0", "p1", 2), ("p0", "p2", 1), ("p1", "p2", 1)],
    )
    repeated_product_df = make_df(
        spark, "transactions", [make_basket_order("t", "A", "B", "A")]
    )
    assert rows(baskets.product_affinity(repeated_product_df)) == [("A", "B", 2)]


def test_cohort_analysis(shop):
    result = cohorts.cohort_analysis(
        cleaning.clean_transactions(shop.orders), shop.users
    )
    assert rows(result) == [
        ("2025-10", "2026-03", 1, 216, 108),
        ("2025-10", "2026-04", 1, 10, 10),
    ]


def test_lifetime_value(shop):
    clv_df = lifetime_value.customer_lifetime_value(
        shop.users, shop.orders, shop.sessions
    )
    assert sorted(
        rows(
            clv_df,
            "user_id",
            "estimated_annual_clv",
            "engagement_factor",
            "avg_session_duration_sec",
        )
    ) == [
        ("u1", 963.60, 1.1, 210),
        ("u2", 212.92, 1.05, 0),
        ("u3", 0, 1, None),
    ]


def test_lifetime_value_with_custom_formula(shop):
    formula = lifetime_value.ClvFormula(
        window_days=365, session_scale=5, max_boost=0.25
    )
    clv_df = lifetime_value.customer_lifetime_value(
        shop.users, shop.orders, shop.sessions, formula
    )
    assert dict(rows(clv_df, "user_id", "estimated_annual_clv")) == {
        "u1": 270,
        "u2": 60,
        "u3": 0,
    }


@pytest.mark.parametrize("exact_quartiles", [False, True])
def test_quartiles_are_not_interpolated(spark, exact_quartiles):
    clv_df = table(spark, "estimated_annual_clv decimal(18,2)", zip(range(1, 11)))
    assert rows(lifetime_value.clv_summary(clv_df, exact_quartiles)) == [
        (10, 1, 3, 5, 8, 10, 5.5)
    ]


def test_conversion_by_device(shop):
    assert rows(conversion.conversion_by_device(shop.sessions)) == [
        ("mobile", 2, 1, 50),
        ("desktop", 1, 0, 0),
    ]


def test_spend_buckets_include_all_users_and_tiers_only_buyers(shop):
    user_summaries = customers.users_with_purchase_summary(shop.users, shop.orders)
    assert rows(customers.spend_buckets(user_summaries)) == [
        ("0", 1, 0),
        ("50", 1, 2),
        ("150", 1, 2),
    ]
    assert rows(customers.spend_tiers(shop.orders), "customers") == [
        (0,),
        (1,),
        (1,),
        (0,),
        (0,),
    ]
    assert rows(customers.spend_tiers(shop.orders, bounds=[50.01])) == [
        ("$0-50.01", 1),
        ("$50.01+", 1),
    ]


def test_negative_spend_falls_in_last_bucket_but_first_tier(spark, shop):
    orders = make_df(
        spark,
        "transactions",
        [order("a", "u1", None, total=-1), order("b", "u2", None, total=100000)],
    )
    user_summaries = customers.users_with_purchase_summary(shop.users, orders)
    assert rows(customers.spend_buckets(user_summaries)) == [
        ("0", 1, 0),
        ("100000+", 2, 1),
    ]
    assert rows(customers.spend_tiers(orders), "customers") == [
        (1,),
        (0,),
        (0,),
        (0,),
        (1,),
    ]


def test_unknown_product_leaves_gap_in_ranking(spark, shop):
    orders = make_df(
        spark, "transactions", [make_basket_order("t", "gone", "gone", "p2", "p1")]
    )
    assert rows(
        products.top_purchased_products(orders, shop.products, k=2),
        "place",
        "product_id",
    ) == [(2, "p1")]


def test_daily_metrics_range_is_half_open(shop):
    metrics = products.product_daily_metrics(shop.sessions, shop.orders)
    expected_before_boundary = [
        ("p0_20260301", 1, 1, 2, 20),
        ("p0_20260330", 1, 1, 0, 0),
    ]
    expected_from_boundary = [
        ("p0_20260331", 0, 0, 4, 40),
        ("p0_20260402", 0, 0, 1, 10),
    ]
    assert (
        rows(serving.product_metrics_range(metrics, "p0", "2026-03-01", "2026-03-31"))
        == expected_before_boundary
    )
    assert (
        rows(
            serving.product_metrics_range(
                metrics, "p0", date(2026, 3, 31), date(2027, 1, 1)
            )
        )
        == expected_from_boundary
    )


def test_session_row_keys_sort_newest_first(shop):
    flat_sessions = serving.user_sessions(shop.sessions)
    assert rows(flat_sessions, "row_key", "cart_item_count")[0] == (
        "u1_8227640799999",
        2,
    )
    assert rows(flat_sessions.orderBy("row_key"), "session_id") == [
        ("s2",),
        ("s1",),
        ("s3",),
    ]
    assert rows(
        serving.recent_sessions(flat_sessions, "u1", limit=1), "session_id"
    ) == [("s2",)]


def test_time_range_lookup_respects_fractional_seconds(spark):
    timestamps = [
        "2026-03-01T10:00:00",
        "2026-03-01T10:00:00.50",
        "2026-03-01T10:00:00.75",
        "2026-03-01T10:00:01.000",
    ]
    orders = make_df(
        spark, "transactions", [order("t", "u1", timestamp) for timestamp in timestamps]
    )
    result = serving.find_transactions(
        orders, start="2026-03-01T10:00:00.5", end=datetime(2026, 3, 1, 10, 0, 1)
    )
    assert rows(result, "timestamp") == list(zip(timestamps[1:3]))


def test_available_products_filters_by_category(shop):
    result = catalogue.available_products(
        shop.products, shop.categories, category_id="c0"
    )
    assert rows(result, "product_id", "category_name") == [("p0", "Audio")]


def test_allocate_stock_accepts_smaller_request_after_rejection(shop):
    requests = inventory.stock_requests(shop.orders)
    opening_stock = inventory.opening_stock(shop.products)
    allocations = inventory.allocate_stock(requests, opening_stock)
    p0_allocations = rows(
        allocations.filter("product_id = 'p0'"),
        "transaction_id",
        "accepted",
        "stock_after",
    )
    assert sorted(p0_allocations) == [
        ("t1", True, 3),
        ("t2", False, 3),
        ("t3", True, 2),
    ]


def test_upsert_replaces_base_row_regardless_of_version(spark):
    base = table(spark, "id string, version int", [("a", 9), ("b", 1)])
    updates = table(spark, "id string, version int", [("a", 1), ("a", 2), ("c", None)])
    assert_same_rows(
        deliveries.upsert_by_key(base, updates, ["id"], ["version"]),
        [("a", 2), ("b", 1), ("c", None)],
    )


def test_last_page_dwell_uses_given_end_time(spark):
    events = make_df(
        spark,
        "page_events",
        [event(1, "s", "2026-03-01T10:00:00"), event(2, "s", "2026-03-01T11:00:00.9")],
    )
    events_with_end = events.withColumn(
        "left_at", lit("2026-03-01 11:01:00").cast("timestamp_ntz")
    )
    assert sorted(
        rows(visits.page_dwell(events_with_end, "left_at"), "page_no", "view_duration")
    ) == [(1, 3600), (2, 59)]


def test_assemble_sessions_builds_complete_record_from_events(spark):
    product_page_fields = {
        "page_type": "product_detail",
        "product_id": "p0",
        "category_id": "c0",
    }
    events = [
        event(
            3,
            "s",
            "2026-03-01T13:00:00",
            "checkout",
            paid=True,
            user_id="u2",
            ip_address="192.0.2.2",
        ),
        event(
            2,
            "s",
            "2026-03-01T10:00:07.5",
            cart_quantity=2,
            user_id="u1",
            **product_page_fields,
        ),
        event(
            2,
            "s",
            "2026-03-01T10:00:07.5",
            cart_quantity=2,
            user_id="u1",
            **product_page_fields,
        ),
        event(
            1,
            "s",
            "2026-03-01T10:00:00",
            cart_quantity=1,
            ip_address="192.0.2.1",
            referrer="email",
            **product_page_fields,
        ),
    ]
    shop = make_shop(
        spark,
        {
            "page_events": events,
            "users": [
                {
                    "user_id": "u1",
                    "geo_data": {"city": "Ås", "state": "N", "country": "A"},
                }
            ],
            "products": [{"product_id": "p0", "base_price": 9.99}],
        },
    )
    assembled = visits.assemble_sessions(shop.page_events, shop.users, shop.products)
    assert rows(assembled, "viewed_count", "cart_item_count") == [(1, 1)]
    assert rows(visits.build_carts(shop.page_events, shop.products)) == rows(
        assembled, "session_id", "cart_contents"
    )
    assembled = assembled.drop("page_path", "viewed_count", "cart_item_count")
    assert assembled.dtypes == shop.sessions.dtypes
    assert rows(assembled) == [
        (
            *(
                "s",
                "u1",
                "2026-03-01T10:00:00",
                "2026-03-01T13:00:00",
                10800,
                ("Ås", "N", "A", "192.0.2.1"),
                None,
            ),
            ["p0"],
            [
                ("2026-03-01T10:00:00", "product_detail", "p0", "c0", 7),
                ("2026-03-01T10:00:07.5", "product_detail", "p0", "c0", 10792),
                ("2026-03-01T13:00:00", "checkout", None, None, 0),
            ],
            *({"p0": (3, Decimal("9.99"))}, "converted", "email", None),
        )
    ]


def test_only_oversized_visits_are_split(spark):
    hits = [
        ("stuck", "10:00:01"),
        ("stuck", "10:00:59"),
        ("stuck", "10:01:00"),
        ("s", "10:00:00"),
        ("s", "11:00:00"),
    ]
    events = make_df(
        spark,
        "page_events",
        [
            event(n, session_id, f"2026-03-01T{time}")
            for n, (session_id, time) in enumerate(hits)
        ],
    )
    event_counts = (
        visits.split_oversized_visits(events, max_events=2)
        .groupBy("session_id")
        .count()
    )
    assert dict(rows(event_counts)) == {
        "stuck#2026-03-01T10:00": 2,
        "stuck#2026-03-01T10:01": 1,
        "s": 2,
    }


def test_orders_from_carts_builds_complete_order_with_per_session_discount(spark, shop):
    cart = {
        "p0": {"quantity": 3, "price": 0.35},
        "p1": {"quantity": 0, "price": 5},
        "p2": {"quantity": 1},
    }
    converted_session = session(
        "s",
        "u1",
        None,
        cart_contents=cart,
        conversion_status="converted",
        referrer="email",
    )
    discount_rate = when(col("referrer") == "email", 0.1).otherwise(0)
    orders = visits.orders_from_carts(
        make_df(spark, "sessions", [converted_session]), discount_rate
    )
    assert orders.dtypes == shop.orders.dtypes
    assert rows(orders, "items", "discount", "total") == [
        ([("p0", 3, Decimal("0.35"), Decimal("1.05"))], 0.11, 0.94)
    ]
