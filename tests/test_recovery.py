"""Test that plans with sampled partition boundaries return the same result after losing shuffle output."""

from tests.compare import assert_same_rows
from tests.failures import losing_shuffles
from tillscope.queries.index import QUERIES


def test_ordered_scan_result_is_unchanged_after_shuffle_loss(uncoalesced, sample_dir):
    expected = QUERIES["page_dwell"](uncoalesced, sample_dir).collect()
    with losing_shuffles(uncoalesced) as lost_shuffles:
        actual = QUERIES["page_dwell"](uncoalesced, sample_dir).collect()
    assert lost_shuffles
    assert_same_rows(actual, expected)
