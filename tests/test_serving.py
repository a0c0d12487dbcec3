"""Test the derived columns of the sessions serving table."""

from decimal import Decimal

from tests.compare import assert_same_rows
from tests.rows import make_df, session
from tillscope.jobs import serving_tables


def test_upsert_sessions_stores_exact_cart_value(spark, tmp_path):
    valid_entries = {
        "p0": {"quantity": 3, "price": 0.1},
        "p1": {"quantity": 1, "price": 19.99},
    }
    invalid_entries = {
        "p2": {"quantity": -1, "price": 5},
        "p3": {"quantity": 2},
        "p4": {"price": 7},
        "p5": None,
    }
    carts = {"mixed": valid_entries | invalid_entries, "empty": {}, "missing": None}
    sessions = [
        session(name, name, "2026-03-01T10:00:00", cart_contents=cart)
        for name, cart in carts.items()
    ]
    serving_tables.upsert_sessions(make_df(spark, "sessions", sessions), str(tmp_path))
    stored_df = (
        serving_tables.sessions_table(spark, str(tmp_path))
        .read()
        .select("session_id", "cart_value")
    )
    assert_same_rows(
        stored_df, [("mixed", Decimal("20.29")), ("empty", 0), ("missing", 0)]
    )
