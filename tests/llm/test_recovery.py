"""Operators that number rows or blocks, or append to a store, must return the same result after shuffle data loss."""

import pytest

from tests.compare import assert_same_rows
from tests.failures import losing_shuffles
from tillscope.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.cached_token_counts, queries.ngram_scores],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    uncoalesced, odd_corpus, query
):
    expected = query(uncoalesced, odd_corpus).collect()
    with losing_shuffles(uncoalesced) as lost_shuffles:
        actual = query(uncoalesced, odd_corpus).collect()
    assert lost_shuffles
    assert_same_rows(actual, expected)
