"""Test that success probabilities match whether a session is sorted in one task or split across several."""

import pytest

from tests.rows import event, make_df
from tillscope.operators.navigation import page_success_probability


def test_short_and_oversized_sessions_count_distinct_events_until_first_confirmation(
    uncoalesced,
):
    paths = {
        "long": ["home"] * 9 + ["cart", "confirmation", "home"],
        "short": ["home", "cart"],
        "bounce": ["home"],
    }
    pages = [(session_id, page) for session_id, path in paths.items() for page in path]
    events = [
        event(i, session_id, "2026-03-01T10:00:00", page)
        for i, (session_id, page) in enumerate(pages)
    ]
    rows = page_success_probability(
        make_df(uncoalesced, "page_events", events * 2), events_per_task=4
    ).collect()
    assert {row.page_type: row.moves for row in rows} == {"home": 11, "cart": 2}
    assert {row.page_type: row.success_probability for row in rows} == pytest.approx(
        {"home": 1 / 3, "cart": 1 / 2}
    )
