"""Test restarts, crash recovery and late data handling in streaming jobs."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import monotonically_increasing_id

from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import event, make_df, line, order, write_json
from tillscope.functions.money import cast_decimals_to_double
from tillscope.jobs.entity_store import store_entities
from tillscope.jobs.serving_tables import metrics_table, upsert_metrics
from tillscope.queries.index import get_reference_sql
from tillscope.sources.json_files import write_json_chunks
from tillscope.sources.tables import parquet_shop
from tillscope.streaming import counters, launch, visits
from tillscope.streaming.runtime import read_file_stream

JOBS = {
    "product-metrics": "stream_product_daily_metrics",
    "category-revenue": "stream_category_revenue",
    "customer-value": "stream_customer_value",
    "order-ingest": "stream_order_ingest",
    "session-match": "stream_session_order_match",
    "abandoned-carts": "stream_abandoned_carts",
    "user-visits": "stream_user_visits",
}


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("store"))
    store_entities(parquet_shop(spark, odd_dir), store_dir)
    return store_dir


def simulate_crash_before_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    latest_commit = max(
        output_dir.glob("*/_checkpoint/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS)
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark, odd_dir, store, tmp_path, job
):
    shop = parquet_shop(spark, odd_dir)
    input_dir = tmp_path / "incoming"
    output_dir = tmp_path / "output"

    def write_split_and_run(split_index: int):
        for name in ("transactions", "sessions", "page_events"):
            split_df = shop.dataset(name).filter(
                monotonically_increasing_id() % 2 == split_index
            )
            write_json_chunks(split_df, f"{input_dir}/{name}/{split_index}")
        return launch.run(spark, job, str(input_dir), store, str(output_dir))[job]

    write_split_and_run(0)
    simulate_crash_before_commit(output_dir)
    expected = connect_duckdb(odd_dir).sql(get_reference_sql(JOBS[job]))
    assert_same_rows(
        cast_decimals_to_double(write_split_and_run(1).select(*expected.columns)),
        expected.fetchall(),
    )


def add_stream_file(spark, input_dir: Path, dataset: str, *records: dict):
    """Write records to a new file in the dataset's directory and return a streaming DataFrame over that directory."""
    write_json(
        input_dir / dataset / f"{len(list(input_dir.glob(f'{dataset}/*')))}.json",
        list(records),
    )
    return read_file_stream(spark, str(input_dir / dataset), dataset)


def test_late_event_merges_visits_and_duplicates_are_ignored(spark, tmp_path):
    def ingest_and_get_visits(*minutes: int) -> list[tuple]:
        events = [
            event(n, None, f"2026-03-01T{n // 60:02}:{n % 60:02}:00", user_id="u")
            for n in minutes
        ]
        visits.start_user_visits(
            add_stream_file(spark, tmp_path, "page_events", *events), str(tmp_path)
        ).awaitTermination()
        stored_rows = visits.user_visits_table(spark, str(tmp_path)).read().collect()
        return sorted(
            (f"{row.visit_start:%H:%M}", f"{row.visit_end:%H:%M}", row.event_count)
            for row in stored_rows
        )

    assert ingest_and_get_visits(10, 70, 101) == [
        ("00:10", "00:10", 1),
        ("01:10", "01:10", 1),
        ("01:41", "01:41", 1),
    ]
    assert ingest_and_get_visits(0, 40, 70) == [
        ("00:00", "01:10", 4),
        ("01:41", "01:41", 1),
    ]
    simulate_crash_before_commit(tmp_path)
    assert ingest_and_get_visits(40) == [("00:00", "01:10", 4), ("01:41", "01:41", 1)]


def test_late_payment_removes_abandoned_cart(spark, tmp_path):
    products = make_df(spark, "products", [{"product_id": "p", "base_price": 2.5}])

    def ingest_and_get_carts(*events: dict):
        stream = add_stream_file(spark, tmp_path, "page_events", *events)
        visits.start_abandoned_carts(stream, products, str(tmp_path)).awaitTermination()
        return visits.abandoned_carts_table(spark, str(tmp_path)).read().collect()

    cart_add_event = event(
        2, "s", "2026-03-01T10:00:00", product_id="p", cart_quantity=2
    )
    assert ingest_and_get_carts(cart_add_event) == [
        ("s", None, datetime(2026, 3, 1, 10), 2, 5)
    ]
    assert (
        ingest_and_get_carts(
            event(1, "s", "2026-01-01T00:00:00", "checkout", paid=True)
        )
        == []
    )


def test_watermark_bounds_state_and_drops_late_data(spark, tmp_path):
    def ingest_and_count_state_rows(day: str):
        orders = add_stream_file(
            spark,
            tmp_path,
            "transactions",
            order("t", "u", f"{day}T12:00:00", line("p")),
        )
        query = counters.start_product_daily_metrics(
            add_stream_file(spark, tmp_path, "sessions"),
            orders,
            str(tmp_path),
            lateness="7 days",
        )
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert [
        ingest_and_count_state_rows(day)
        for day in ("2026-01-01", "2026-03-01", "2026-02-27", "2026-01-01")
    ] == [1, 1, 2, 2]
    stored_df = (
        metrics_table(spark, str(tmp_path)).read().select("row_key", "purchases")
    )
    assert_same_rows(
        stored_df, [("p_20260101", 1), ("p_20260227", 1), ("p_20260301", 1)]
    )


def test_watermark_evicts_old_event_ids_from_visit_state(spark, tmp_path):
    january_event, march_event = (
        event(n, None, f"2026-0{n}-01T12:00:00", user_id="u") for n in (1, 3)
    )
    for page_event in (january_event, march_event, january_event):
        stream = add_stream_file(spark, tmp_path, "page_events", page_event)
        query = visits.start_user_visits(stream, str(tmp_path), lateness="7 days")
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert_same_rows(
        visits.user_visits_table(spark, str(tmp_path)).read().select("event_count"),
        [[1], [1]],
    )


def test_stream_does_not_overwrite_batch_loaded_table(spark, tmp_path):
    sale = order("t", "u", "2026-01-01T12:00:00", line("p"))
    upsert_metrics(
        make_df(spark, "sessions", []),
        make_df(spark, "transactions", [sale] * 100),
        str(tmp_path),
    )
    streams = add_stream_file(spark, tmp_path, "sessions"), add_stream_file(
        spark, tmp_path, "transactions", sale
    )
    with pytest.raises(StreamingQueryException, match="loaded by a batch job"):
        counters.start_product_daily_metrics(*streams, str(tmp_path)).awaitTermination()
    assert metrics_table(spark, str(tmp_path)).read().first().purchases == 100


def test_stream_skips_temp_files_and_fails_on_corrupt_file_until_repaired(
    spark, store, tmp_path
):
    def ingest():
        return launch.run(
            spark,
            "order-ingest",
            str(tmp_path),
            store,
            f"{tmp_path}/out",
            indented=True,
        )["order-ingest"]

    # The malformed data is synthetic.
    write_json(
        tmp_path / "transactions" / "0.json.tmp", [order("unfinished", "u", None)]
    )
    (tmp_path / "transactions" / "1.json").write_text(
        '[{"transaction_id": "a"}, {"transa'
    )
    with pytest.raises(StreamingQueryException, match="Unreadable JSON in .*1.json"):
        ingest()
    (tmp_path / "transactions" / "1.json").write_text(
        '[\n{"transaction_id": "a"},\n{"transaction_id": "b"}\n]'
    )
    assert_same_rows(ingest().select("transaction_id"), [["a"], ["b"]])
