from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, when

from tests.compare import assert_same_rows
from tests.llm.corpus import split_words
from tillscope.llm import mixing, queries


def reference_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3.0 * source_sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def many(spark):
    """Skewed corpus whose hot source is large enough to require refining its boundary bucket."""
    source = when(col("id") % 1000 == 0, "tiny").when(col("id") % 5 > 0, "hot")
    return spark.range(40_000).select(
        col("id").alias("doc_id"),
        repeat(lit("w "), col("id") % 7).alias("text"),
        source.alias("source"),
    )


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(
        [("hot", 1), ("tiny", 1), (None, 1), ("absent", 9)], "source string, weight int"
    )


def test_query_allocates_budget_and_meets_targets_within_half_a_document(
    spark, corpus, rows
):
    source_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += len(split_words(row.text))
    targets = reference_targets(source_sizes)
    actual = queries.source_mix(spark, corpus).collect()
    expected = [
        (
            row.doc_id,
            len(split_words(row.text)),
            source_sizes[row.source],
            targets[row.source],
        )
        for row in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in actual)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_mixes_meet_budgets_and_are_nested_regardless_of_partitioning(many, weights):
    budgets = {"small": 0.1, "medium": 0.55, "large": 1.7}
    plan_df = mixing.plan_mixes(many, weights, budgets)
    assert plan_df.filter(
        "small.copies > medium.copies OR medium.copies > large.copies OR large.copies > 3"
    ).isEmpty()
    error_exprs = (
        F.sum(col("size") * col(name)["copies"]) - F.max(col(name)["target"])
        for name in budgets
    )
    assert all(
        abs(error) <= 3
        for row in plan_df.groupBy("source").agg(*error_exprs).collect()
        for error in row[1:]
    )
    assert plan_df.exceptAll(
        mixing.plan_mixes(many.repartition(5), weights, budgets)
    ).isEmpty()


def test_source_with_only_duplicate_rows_meets_targets(uncoalesced):
    docs = uncoalesced.range(1000).selectExpr(
        "7L AS doc_id", "'two words' AS text", "'only' AS source"
    )
    plan_df = mixing.plan_mixes(
        docs, mixing.assign_round_robin_weights(docs, [1]), {"small": 0.3, "large": 1.5}
    )
    counts_df = plan_df.groupBy(
        col("small.copies").alias("few"), "large.copies"
    ).count()
    assert_same_rows(counts_df, [(1, 2, 300), (0, 2, 200), (0, 1, 500)])


def test_oversized_budget_repeats_weighted_sources_to_max_epochs_and_drops_others(
    many, weights
):
    docs = many.filter("text != ''")
    mixed_df = mixing.mix_documents(
        docs, weights.filter("source = 'tiny'"), share=5.0, max_epochs=2
    )
    assert_same_rows(mixed_df, 2 * docs.filter("source = 'tiny'").collect())
