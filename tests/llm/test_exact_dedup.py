import re

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_numbered_documents
from tillscope.llm import queries
from tillscope.llm.exact_dedup import (
    DigestIndex,
    compact_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def collect_dedup_results(spark, index_path, batch, rows) -> list[tuple]:
    result_df = find_exact_duplicates(
        make_documents(spark, rows), DigestIndex(spark, str(index_path)), batch
    )
    return sorted(map(tuple, result_df.drop("text_sha256").collect()))


def test_exact_duplicates_query_matches_sql(spark, corpus):
    table = queries.read_documents(spark, corpus).toArrow()
    expected = (
        duckdb.connect()
        .register("documents", table)
        .sql(queries.EXACT_DUPLICATES_SQL)
        .fetchall()
    )
    assert_same_rows(queries.exact_duplicates(spark, corpus), expected)


def test_incremental_dedup_prefers_indexed_rows_and_is_idempotent(spark, tmp_path):
    path = tmp_path / "it's here"
    monday = [(1, "a b"), (2, "a  b"), (3, "c")]
    tuesday = [(0, "a   b"), (5, "d")]
    for _ in range(2):
        assert collect_dedup_results(spark, path, "monday", monday) == [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
        ]
        assert collect_dedup_results(spark, path, "tuesday", tuesday) == [
            (0, 2, 1, False),
            (5, 5, 1, True),
        ]
        assert DigestIndex(spark, str(path)).entries().count() == 3
    deduped_df = drop_exact_duplicates(
        make_documents(spark, [*monday, (6, "e")]),
        DigestIndex(spark, str(path)),
        "wednesday",
    )
    assert_same_rows(deduped_df.select("doc_id"), [(6,)])


def test_drop_exact_duplicates_returns_rows_flagged_as_kept(spark, tmp_path):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    index = DigestIndex(spark, str(tmp_path))
    deduped_rows = drop_exact_duplicates(docs, index, "all").select("doc_id").collect()
    assert_same_rows(
        deduped_rows,
        find_exact_duplicates(docs, index, "all").filter("kept").select("doc_id"),
    )


def test_index_is_bucketed_sorted_and_not_shuffled(spark, tmp_path, capsys):
    find_exact_duplicates(
        make_numbered_documents(spark, map(str, range(200))),
        DigestIndex(spark, str(tmp_path), buckets=5),
        "first",
    )
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("digests/*.parquet")
    ]
    assert len(digests_per_file) == 5 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    DigestIndex(spark, str(tmp_path), buckets=9).unseen(
        spark.createDataFrame([(b"new",)], "digest binary")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_compaction_preserves_entries_and_writes_one_file_per_bucket(spark, tmp_path):
    path = str(tmp_path / "old")
    with pytest.raises(FileNotFoundError):
        compact_index(spark, path, str(tmp_path / "new"))
    old_index = DigestIndex(spark, path, buckets=2)
    for size in (40, 80):
        old_index.append(
            spark.range(size).selectExpr(
                "binary(string(id)) AS digest", "id AS keep_id"
            ),
            f"up to {size}",
        )
    for name, buckets, n_files in [("same", None, 2), ("wider", 3, 3), ("wider", 3, 3)]:
        assert_same_rows(
            compact_index(spark, path, str(tmp_path / name), buckets).entries(),
            old_index.entries(),
        )
        assert len(list(tmp_path.glob(f"{name}/digests/*.parquet"))) == n_files
    assert (
        old_index.entries().count() == 80
        and len(list(tmp_path.glob("old/digests/*.parquet"))) == 4
    )
