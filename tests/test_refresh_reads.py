"""Test that a refresh avoids redundant scans and shuffles while still reporting accurate row counts."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.rows import make_df, line, order, session, write_json
from tests.shuffles import measure_shuffle_bytes
from tests.small_shop import DATASETS
from tillscope.jobs import batch, refresh, serving_tables
from tillscope.operators.serving import keyed_sessions
from tillscope.sources.tables import parquet_shop

START = "2026-03-01T10:00:00"
# The duplicates, nulls and unparseable timestamps are synthetic test data.
SESSIONS = [
    session("s1", "u1", START, referrer="first record"),
    session("s1", "u1", START, referrer="later record"),
    session("s0", "u1", START, referrer="lesser id"),
    session("s2", "u2", START, referrer="later delivery", chunk_no=1),
    session("s3", "u2", START, referrer="earlier delivery"),
    session(None, "u3", START, referrer="first without id"),
    session(None, "u3", START, referrer="later without id", duration_seconds=None),
    session("s4", None, START, viewed_products=["p1", None]),
    session("s5", "u1", "yesterday", duration_seconds=0),
]
ORDERS = [
    *[order("t1", "u1", START, line("p0"))] * 2,
    order("t2", None, None, line("p2"), total=None),
]
EXPECTED_COUNTS = {
    "cleaned_transactions": 2,
    "cleaned_sessions": 7,
    "users": 3,
    "clv_results": 3,
    "user_sessions": 3,
    "product_daily_metrics": 2,
}


@pytest.fixture(scope="module")
def sent(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("sent")
    for entity, records in (
        DATASETS | {"sessions": SESSIONS, "transactions": ORDERS}
    ).items():
        write_json(input_dir / f"{entity}.json", records)
    return str(input_dir)


@pytest.fixture(scope="module")
def store(spark, sent, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("store"))
    refresh.Refresh(spark, sent, store_dir).advance()
    return store_dir


def test_report_does_not_rescan_tables_counted_on_write(spark, sent, store):
    report_df = refresh.run(spark, sent, store)["table_counts"]
    assert dict(report_df.collect()) == EXPECTED_COUNTS
    assert {Path(file).parents[1].name for file in report_df.inputFiles()} == {
        "users",
        "clv_results",
    }


def test_report_recounts_tables_modified_by_another_job(spark, sent, tmp_path):
    store_dir = str(tmp_path)
    refresh.Refresh(spark, sent, store_dir).advance()
    new_sessions_df = make_df(spark, "sessions", [session("s9", "u9", START)])
    serving_tables.upsert_sessions(new_sessions_df, store_dir)
    batch.store_cleaned(new_sessions_df, "sessions", store_dir)
    report_df = refresh.run(spark, sent, store_dir)["table_counts"]
    assert dict(report_df.collect()) == EXPECTED_COUNTS | {
        "user_sessions": 4,
        "cleaned_sessions": 1,
    }


def test_checkpoint_without_row_counts_is_treated_as_complete(
    spark, sent, store, tmp_path
):
    store_dir = shutil.copytree(
        store, tmp_path / "store", ignore=shutil.ignore_patterns("*.crc")
    )
    for path in store_dir.glob("_progress/*/*.json"):
        checkpoint = json.loads(path.read_text())
        path.write_text(
            json.dumps({key: checkpoint[key] for key in ("input", "complete")})
        )
    resumed = refresh.Refresh(spark, sent, str(store_dir))
    assert resumed.advance() == []
    assert dict(resumed.report()["table_counts"].collect()) == EXPECTED_COUNTS


def test_deduplication_prefers_latest_chunk_then_highest_id_then_latest_record(
    spark, store
):
    sessions_df = (
        serving_tables.sessions_table(spark, store).read().select("user_id", "referrer")
    )
    assert_same_rows(
        sessions_df,
        [("u1", "later record"), ("u2", "later delivery"), ("u3", "later without id")],
    )


def test_single_pass_session_ranking_shuffles_less_and_returns_same_rows(
    spark, sample_dir, tmp_path
):
    sessions_df = parquet_shop(spark, sample_dir).sessions.withColumn(
        "record_no", lit(None).cast("int")
    )
    one_pass_table, two_pass_table = (
        serving_tables.sessions_table(spark, str(tmp_path / name))
        for name in ("once", "twice")
    )
    one_pass_bytes = measure_shuffle_bytes(
        spark,
        lambda: serving_tables.replace_sessions(sessions_df, str(tmp_path / "once")),
    )
    two_pass_bytes = measure_shuffle_bytes(
        spark, lambda: two_pass_table.replace(keyed_sessions(sessions_df))
    )
    assert one_pass_bytes < 0.8 * two_pass_bytes
    assert_same_rows(one_pass_table.read(), two_pass_table.read())
