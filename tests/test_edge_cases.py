"""Test built-in queries on small edge-case inputs (ties, boundaries and nulls) against hand-computed results."""

import inspect
from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.rows import make_basket_order, event, line, order, session, make_shop
from tillscope.queries.index import QUERIES

MONDAY = datetime(2026, 3, 2)
MICROSECOND_IN_HOURS = 1 / 3_600_000_000


def timestamp_at(hours: float) -> datetime:
    return MONDAY + timedelta(hours=hours)


def text(hours: float) -> str:
    return timestamp_at(hours).isoformat()


def make_cart(**quantities: int) -> dict:
    return {
        product: {"quantity": quantity, "price": 5}
        for product, quantity in quantities.items()
    }


def make_stock_record(product_id: str, stock: int | None, active: bool = True) -> dict:
    return {"product_id": product_id, "current_stock": stock, "is_active": active}


@pytest.fixture
def check(spark, monkeypatch):
    """Return a helper that runs a query on only the given records and asserts the expected rows."""

    def assert_query_result(
        query_name: str, expected: list[tuple], **datasets: list[dict]
    ) -> None:
        monkeypatch.setattr(
            inspect.getmodule(QUERIES[query_name]),
            "parquet_shop",
            lambda *_: make_shop(spark, datasets),
        )
        assert_same_rows(QUERIES[query_name](spark, "unused"), expected)

    return assert_query_result


def test_aov_rounds_half_away_from_zero_and_groups_null_keys(check):
    payments = [
        (0.01, "card"),
        (0.02, "card"),
        (None, "card"),
        (-0.01, "Card"),
        (-0.02, "Card"),
    ]
    orders = [
        order("t", "u", text(0), total=total, payment_method=method)
        for total, method in payments
    ]
    expected = [
        ("2026-03", "card", 0.02, 3),
        ("2026-03", "Card", -0.02, 2),
        (None, None, None, 1),
    ]
    check(
        "aov_by_payment_month",
        expected,
        transactions=[*orders, order("t", "u", "n/a", total=None)],
    )


def test_transitions_break_ties_by_id_and_skip_null_page_types(check):
    pages = [
        (3, 0, "cart"),
        (3, 0, "cart"),
        (2, 0, "home"),
        (4, 1, None),
        (1, 2, "home"),
        (5, 3, "home"),
    ]
    events = [
        event(event_id, "s", text(hour), page) for event_id, hour, page in pages
    ] + [event(6, None, text(0))]
    expected = [
        ("(start)", "home", 1, 1.0),
        ("home", "cart", 1, 0.5),
        ("home", "home", 1, 0.5),
    ]
    check("page_transitions", [*expected, ("cart", "home", 1, 1.0)], page_events=events)


def test_conversion_requires_cart_checkout_and_payment(check):
    events = [
        event(
            1, "all", None, "confirmation", product_id="p", cart_quantity=0, paid=True
        ),
        event(
            2,
            "no checkout",
            text(0),
            "Checkout",
            product_id="p",
            cart_quantity=1,
            paid=True,
        ),
        event(3, "no cart", text(0), "checkout", cart_quantity=1),
    ]
    expected = [
        ("all", True, True, True, "converted"),
        ("no checkout", True, False, True, "abandoned"),
        ("no cart", False, True, False, "browsed"),
    ]
    check("classify_conversion", expected, page_events=events)


def test_last_price_entry_wins_date_ties_and_effective_date_is_inclusive(check):
    entries = [
        (9, text(5)),
        (7, text(5) + ".0"),
        (8, text(1)),
        (None, text(9)),
        (1, "n/a"),
    ]
    history = [
        {"price": price, "date": effective_from} for price, effective_from in entries
    ]
    products = [
        {"product_id": "p", "base_price": 9, "price_history": history},
        {"product_id": "q"},
    ]
    check(
        "current_prices",
        [("p", 3, 7.0, timestamp_at(1), True), ("q", 0, None, None, False)],
        products=products,
    )
    orders = [
        order(order_id, "u", text(hour), line("p"))
        for order_id, hour in [("a", 0), ("b", 5 - MICROSECOND_IN_HOURS), ("c", 5)]
    ]
    expected = [
        ("a", 1, "p", 10.0, None, None, None),
        ("b", 1, "p", 10.0, 8.0, timestamp_at(1), 2.0),
        ("c", 1, "p", 10.0, 7.0, timestamp_at(5), 3.0),
    ]
    check("price_at_purchase", expected, products=products, transactions=orders)


def test_rejected_request_does_not_consume_stock(check):
    orders = [
        order(order_id, "u", text(0), line("p", units))
        for order_id, units in [("c", 2), ("a", 3), ("a", 3), ("b", 4)]
    ]
    products = [
        make_stock_record("p", 5),
        make_stock_record("q", -1),
        make_stock_record("off", 9, active=False),
        make_stock_record("unknown", None),
    ]
    expected = [("p", 5, 5, 4, 0), ("q", -1, 0, 0, -1), (None, 4, 5, 4, -1)]
    check("remaining_stock", expected, transactions=orders, products=products)


def test_stock_cover_ignores_outlier_dates_and_shortens_window_for_new_products(check):
    sales = [
        ("old", "2026-03-17", 99),
        ("old", "2026-03-18", 14),
        ("new", "2026-04-08", 14),
        ("odd", "2027-01-01", 1),
    ]
    orders = [
        order(day, "u", f"{day}T12:00:00", line(product, units))
        for product, day, units in sales
    ]
    products = [
        make_stock_record(product_id, 10) for product_id in ("old", "new", "odd")
    ]
    expected = [("old", 10, 14, 20.0), ("new", 10, 14, 5.0), ("odd", 10, 0, None)]
    check("stock_cover", expected, transactions=orders, products=products)


def test_find_sessions_deduplicates_repeated_product_views_per_lookup(check):
    repeat_view_session = session(
        "a", "user_000001", "n/a", viewed_products=["prod_00000", None, "prod_00000"]
    )
    sessions = [
        repeat_view_session,
        session("b", "user_000042", None, viewed_products=[None]),
    ]
    expected = [
        (lookup, "a", "user_000001", "n/a", 60, "browsed")
        for lookup in ("viewed", "both")
    ]
    check(
        "find_sessions",
        [*expected, ("user", "b", "user_000042", None, 60, "browsed")],
        sessions=sessions,
    )


def test_duplicate_keys_uses_exact_match_and_counts_batches(check):
    users = [{"user_id": user_id} for user_id in ("u", "u", "U", "u ")]
    orders = [order("t", "u", None, chunk_no=chunk_no) for chunk_no in (0, 0, 4)]
    check(
        "duplicate_keys",
        [("users", "u", 2, None), ("transactions", "t", 3, 2)],
        users=users,
        transactions=orders,
    )


def test_margin_rollup_uses_first_margin_and_does_not_match_null_subcategory(check):
    margins = [
        {"subcategory_id": subcategory_id, "profit_margin": margin}
        for subcategory_id, margin in [("s", 0.25), ("s", 0.5), (None, 1)]
    ]
    check(
        "margin_rollup",
        [
            ("subcategory", "c", "s", 20.0, 5.0, 0.0),
            ("subcategory", "c", None, -10.0, 0.0, -10.0),
            ("category", "c", None, 10.0, 5.0, -10.0),
            ("all", None, None, 10.0, 5.0, -10.0),
        ],
        categories=[{"category_id": "c", "subcategories": margins}],
        products=[
            {"product_id": p, "category_id": "c", "subcategory_id": s}
            for p, s in [("p", "s"), ("q", None)]
        ],
        transactions=[
            order("t", "u", None, line("p", 2), line("q", -1), line("unknown"))
        ],
    )


def test_revenue_concentration_breaks_ties_by_id_and_skips_products_without_revenue(
    check,
):
    sale = order(
        "t", "u", None, line("b"), line("a"), line("c", 2), line("d"), line("d", -1)
    )
    expected = [
        ("c", 20.0, 1, 20.0, 0.5),
        ("a", 10.0, 2, 30.0, 0.75),
        ("b", 10.0, 3, 40.0, 1.0),
    ]
    check("revenue_concentration", expected, transactions=[sale, sale])


def test_rfm_assigns_equal_scores_to_tied_values(check):
    purchases = [("a", 0), ("b", 0), ("c", 0), ("c", 1)]
    orders = [
        order(f"t{n}", user, text(hour), line("p"))
        for n, (user, hour) in enumerate(purchases)
    ]
    expected = [
        ("a", timestamp_at(0), 1, 10.0, 1, 1, 1),
        ("b", timestamp_at(0), 1, 10.0, 1, 1, 1),
        ("c", timestamp_at(1), 2, 20.0, 4, 4, 4),
    ]
    check(
        "rfm_segments", expected, transactions=[*orders, order("empty", "d", text(2))]
    )


def test_retention_weeks_start_on_monday_and_cohort_includes_inactive_users(check):
    check(
        "cohort_retention",
        [
            ("2026-03", date(2026, 2, 23), 4, 1, 0, 1, 0.25),
            ("2026-03", date(2026, 3, 2), 4, 1, 2, 2, 0.5),
        ],
        users=[{"user_id": user_id, "registration_date": text(0)} for user_id in "abcd"]
        + [{"user_id": "e"}],
        sessions=[
            session("s", user, text(hour))
            for user, hour in [("a", -MICROSECOND_IN_HOURS), ("a", 0), ("e", 0)]
        ],
        transactions=[
            order("t", user, text(168 - MICROSECOND_IN_HOURS)) for user in "aab"
        ],
    )


def test_engagement_is_capped_at_ten_and_median_averages_middle_values(check):
    sessions = [session("s", "a", None)] * 10 + [
        session("s", "b", None, duration_seconds=30)
    ] * 12
    check(
        "value_by_engagement",
        [(10, 2, 1, 15.0, 15.0, -1.0), (0, 1, 1, 0.0, 0.0, None)],
        users=[{"user_id": user_id} for user_id in "abc"],
        sessions=sessions,
        transactions=[
            order("t", "b", None, total=30),
            order("t", "c", None, total=None),
        ],
    )


def test_tied_products_share_rank_with_null_category(check):
    check(
        "product_popularity",
        [
            ("a", None, 2, 1, 0.5, 1, 1),
            ("b", None, 2, 0, 0.0, 1, 2),
            ("c", None, 0, -1, None, 3, 3),
        ],
        products=[{"product_id": product_id} for product_id in "abc"],
        sessions=[session("s", "u", None, viewed_products=[*"aabbx", None])],
        transactions=[order("t", "u", None, line("a"), line("c", -1))],
    )


def test_rolling_windows_use_calendar_days(check):
    daily_metrics = [
        (0, 1, 10.0, 0, 0.0),
        (6, 2, 10.0, 0, 0.0),
        (7, 2, 0.0, 1, 10.0),
        (14, 1, 0.0, 2, 0.0),
    ]
    check(
        "product_rolling_metrics",
        [
            ("p", timestamp_at(24 * day).date(), *metrics)
            for day, *metrics in daily_metrics
        ],
        sessions=[
            session("s", "u", text(24 * day), viewed_products=["p"])
            for day, *_ in daily_metrics
        ],
        transactions=[order("t", "u", text(23), line("p"))],
    )


def test_basket_rules_require_three_baskets_and_count_single_product_baskets(check):
    orders = [
        make_basket_order(f"t{n}", *items)
        for n, items in enumerate(["aab", "abc", "abc", "a", "d", ""])
    ]
    check(
        "basket_rules",
        [("a", "b", 3, 0.6, 0.75, 1.25), ("b", "a", 3, 0.6, 1.0, 1.25)],
        transactions=orders * 2,
    )


def test_shared_ip_links_twenty_users_but_not_twenty_one(check):
    office_users = [f"o{n:02}" for n in range(20)]
    gateway_users = [f"g{n:02}" for n in range(21)]
    users_by_ip = {
        "office": office_users,
        "gateway": gateway_users,
        "home": ["o19", "z"],
        "": ["g00", "g01"],
    }
    sessions = [
        session("s", user, None, geo_data={"ip_address": ip})
        for ip, users in users_by_ip.items()
        for user in users
    ]
    expected = [(user, "o00", 21) for user in [*office_users, "z"]] + [
        (user, user, 1) for user in gateway_users
    ]
    check("linked_accounts", expected, sessions=sessions)


def test_funnel_steps_count_only_in_order(check):
    paths = [
        "cart product_detail checkout",
        "product_detail home cart confirmation checkout",
        "",
    ]
    sessions = [
        session(
            path, "u", None, page_views=[{"page_type": page} for page in path.split()]
        )
        for path in paths
    ]
    check("conversion_funnel", [(None, 3, 2, 1, 1, 0)], sessions=sessions)


@pytest.mark.parametrize(
    ("delay", "follows", "recovers"),
    [
        (-MICROSECOND_IN_HOURS, False, False),
        (0, True, False),
        (168, True, True),
        (168 + MICROSECOND_IN_HOURS, False, False),
    ],
)
def test_seven_day_attribution_window_boundaries(check, delay, follows, recovers):
    abandoned_fields = {
        "end_time": text(0),
        "conversion_status": "abandoned",
        "cart_contents": make_cart(p=2, q=0),
    }
    datasets = {
        "sessions": [
            session(
                "s2",
                "u",
                text(0),
                viewed_products=["p", "p"],
                referrer="email",
                **abandoned_fields,
            ),
            session("s1", "u", text(0), referrer="social"),
        ],
        "transactions": [
            order(order_id, "u", text(delay), line("p")) for order_id in ("t2", "t1")
        ],
    }
    check("viewed_then_bought", [("p", 1, int(follows), float(follows))], **datasets)
    check(
        "referrer_attribution",
        [("last_session", "email", 2, 20.0) if follows else ("none", None, 2, 20.0)],
        **datasets,
    )
    recovery = ("t1", timestamp_at(delay)) if recovers else (None, None)
    check(
        "abandoned_cart_recovery",
        [("s2", "u", timestamp_at(0), 10.0, *recovery)],
        **datasets,
    )


def test_concurrent_sessions_exclude_end_time_and_span_midnight(check):
    intervals = [(23, 26), (24, 25), (25, 27), (25, 25)]
    sessions = [
        session(f"s{n}", "u", text(start), end_time=text(end))
        for n, (start, end) in enumerate(intervals)
    ]
    check(
        "peak_concurrent_sessions",
        [
            (timestamp_at(0).date(), 1, 1, timestamp_at(23)),
            (timestamp_at(24).date(), 2, 2, timestamp_at(24)),
        ],
        sessions=sessions,
    )


def test_orphans_are_counted_by_occurrence_and_by_key(check):
    expected_counts = {
        "order_user": (2, 0, 2, 1),
        "session_user": (1, 0, 0, 0),
        "order_session": (2, 2, 0, 0),
        "line_product": (6, 2, 2, 1),
        "viewed_product": (0, 0, 0, 0),
        "cart_product": (2, 0, 1, 1),
        "product_category": (1, 1, 0, 0),
    }
    check(
        "orphan_references",
        [(relation, *counts) for relation, counts in expected_counts.items()],
        users=[{"user_id": "u"}],
        products=[{"product_id": "p"}],
        sessions=[session("s", "u", None, cart_contents=make_cart(p=1, q=0))],
        transactions=[order("t", "U", None, line("p"), line("p "), line(None))] * 2,
    )


def test_reconciliation_assigns_first_matching_status_per_session(check):
    converted_fields = {
        "conversion_status": "converted",
        "cart_contents": make_cart(p=2, q=0),
    }
    purchases = [
        ("same", "p"),
        ("same", "p"),
        ("other", "p"),
        ("other", None),
        ("browsed", "p"),
        ("lost", "p"),
    ]
    check(
        "reconcile_sessions_orders",
        [
            ("same", 2, 2, 2, "matched"),
            ("other", 2, 2, 2, "cart_differs"),
            ("unpaid", 0, 2, 0, "no_order"),
            ("browsed", 1, 0, 1, "not_converted"),
            ("lost", 1, 0, 1, "no_session"),
        ],
        sessions=[session("browsed", "u", None)]
        + [
            session(session_id, "u", None, **converted_fields)
            for session_id in ("same", "other", "unpaid")
        ],
        transactions=[
            order(f"t{n}", "u", None, line(p), session_id=session_id)
            for n, (session_id, p) in enumerate(purchases)
        ],
    )


def test_last_active_never_decreases(check):
    last_active_by_user = {
        "equal": text(1),
        "ahead": text(2),
        "behind": text(0),
        "junk": "n/a",
    }
    check(
        "refresh_last_active",
        [
            ("equal", timestamp_at(1), False),
            ("ahead", timestamp_at(2), False),
            ("behind", timestamp_at(1), True),
            ("junk", timestamp_at(1), True),
        ],
        users=[
            {"user_id": user_id, "last_active": ts}
            for user_id, ts in last_active_by_user.items()
        ],
        sessions=[session("s", user_id, text(1)) for user_id in last_active_by_user],
    )


def test_last_repurchase_bucket_counts_remaining_orders_and_distinct_buyers(check):
    orders = [order(f"t{day}", "loyal", text(48 * day), line("p")) for day in range(13)]
    expected = [
        (1, 2, 2, None),
        *((step, 1, 1, 2.0) for step in range(2, 10)),
        (10, 1, 4, 2.0),
    ]
    check(
        "repurchase_intervals",
        expected,
        transactions=[*orders, order("only", "other", text(0), line("p"))],
    )


def test_order_corrections_ignores_unchanged_redeliveries(check):
    original = order("t", "u", text(0), line("p"))
    orders = [
        original,
        original,
        original | {"chunk_no": 1},
        original | {"chunk_no": 3, "total": 8, "status": None},
    ]
    check(
        "order_corrections",
        [("t", 3, 1, "total,status", "completed", None, -2.0)],
        transactions=orders,
    )


def test_lateness_is_measured_against_earlier_batches_only(check):
    orders = [
        order("t", "u", text(24 * day), chunk_no=chunk_no)
        for chunk_no, day in [(0, 5), (0, 0), (1, 2), (1, 9)]
    ]
    check(
        "delivery_lateness",
        [("transactions", 0, 3, 0.75), ("transactions", 3, 1, 1.0)],
        transactions=orders,
    )
