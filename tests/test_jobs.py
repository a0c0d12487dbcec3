"""End-to-end tests for the batch jobs: stored tables, reports and rerun behaviour."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error, udf

from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import event, make_df, line, order, session, write_json
from tests.small_shop import DATASETS
from tillscope import cli
from tillscope.jobs import (
    audience,
    batch,
    entity_store,
    export,
    intake,
    lifetime_value,
    modelling,
    purchase_summary,
    refresh,
    retention,
    serving_tables,
    sql_analytics,
)
from tillscope.operators.deliveries import latest_orders
from tillscope.operators.traffic import approx_active_users
from tillscope.queries import sql_parts as sql
from tillscope.queries.index import QUERIES
from tillscope.sources import json_files, parquet
from tillscope.sources.keyed_table import KeyedTable


@pytest.fixture
def sent(tmp_path) -> Path:
    """Write the small shop dataset as raw JSON input files, with sessions split into two chunks."""
    input_dir = tmp_path / "sent"
    for entity in ("categories", "products", "users", "transactions"):
        write_json(input_dir / f"{entity}.json", DATASETS[entity])
    write_json(input_dir / "sessions_0.json", DATASETS["sessions"][:1])
    write_json(input_dir / "sessions_1.json", DATASETS["sessions"][1:])
    return input_dir


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def column(df, name: str) -> list:
    return [row[0] for row in df.select(name).collect()]


def test_batch_job_overwrites_tables_on_rerun(spark, sent, output):
    for _ in range(2):
        reports = batch.run(spark, str(sent), output)
        assert_same_rows(
            reports["cleaning_report"],
            [("transactions", 4, 3, 1, 0, 1), ("sessions", 3, 2, 1, 0, 0)],
        )
    assert reports["top_pairs"].first() == (1, "p0", "p1", 2)
    assert column(reports["cohort_analysis"], "txn_month") == ["2026-03", "2026-04"]
    stored_df = parquet.read_table(spark, f"{output}/cleaned_transactions")
    assert sorted(column(stored_df, "items.quantity")) == [[1], [2, 1], [4, 2, 1]]


def test_sql_job_runs_ad_hoc_queries(spark, sent):
    query = "SELECT sum(item.quantity), sum(quantity) FROM transaction_items JOIN users USING (user_id)"
    reports = sql_analytics.run(spark.newSession(), str(sent), query)
    assert reports["sql"].first() == (11, 11)
    assert column(reports["top_spenders"], "user_id") == ["u1", "u2"]


def test_lifetime_value_job_stores_and_ranks_nested_profiles(spark, sent, output):
    reports = lifetime_value.run(spark, str(sent), output)
    assert "geo_data" in parquet.read_table(spark, f"{output}/clv_results").columns
    assert column(reports["top_clv"], "user_id") == ["u1", "u2", "u3"]
    assert reports["clv_summary"].first().user_count == 3


def test_entity_load_overwrites_store_and_rejects_duplicate_users(spark, sent, output):
    entity_store.run_load(spark, str(sent), output)
    reports = entity_store.run_reports(spark, output)
    assert column(reports["top_purchased_products"], "product_name") == [
        "Cable",
        "Earbuds",
        "Hose",
    ]
    assert column(reports["top_viewed_products"], "view_count") == [2, 1, 1]
    assert column(reports["spend_buckets"], "bucket") == ["0", "50", "150"]

    write_json(sent / "transactions.json", [])
    write_json(sent / "users.json", DATASETS["users"] + [{"user_id": "u2"}])
    with pytest.raises(ValueError, match="u2"):
        entity_store.run_load(spark, str(sent), output)
    assert entity_store.load_stored_shop(spark, output).orders.count() == 4

    write_json(sent / "users.json", DATASETS["users"])
    audit = {
        row.table_name: row[1:]
        for row in entity_store.run_load(spark, str(sent), output)[
            "load_audit"
        ].collect()
    }
    assert (audit["transactions"], audit["users"]) == ((0, 0, 0), (3, 3, 0))


def test_failed_write_keeps_previous_table_version_readable(
    spark, sent, output, monkeypatch
):
    def run_failing_load():
        with monkeypatch.context() as patch, pytest.raises(
            SparkRuntimeException, match="disk full"
        ):
            patch.setattr(
                parquet,
                "even_ranges",
                lambda df, _: df.filter(raise_error("disk full").isNull()),
            )
            entity_store.run_load(spark, str(sent), output)

    run_failing_load()
    with pytest.raises(FileNotFoundError):
        entity_store.run_reports(spark, output)
    entity_store.run_load(spark, str(sent), output)
    run_failing_load()
    assert (
        entity_store.run_reports(spark, output)["top_purchased_products"].count() == 3
    )
    superseded = column(retention.run(spark, output)["superseded"], "path")
    [active_version] = {
        Path(file).parents[1].name
        for file in entity_store.load_stored_shop(spark, output).orders.inputFiles()
    }
    assert sum(
        "/transactions/" in path for path in superseded
    ) == 2 and active_version not in str(superseded)


@pytest.mark.parametrize(
    ("job", "orders", "cut_off"),
    [
        (entity_store.run_load, "transactions", "sessions_1.json"),
        (batch.run, "cleaned_transactions", "users.json"),
    ],
)
def test_failure_on_one_table_leaves_other_tables_unchanged(
    spark, sent, output, job, orders, cut_off
):
    parquet.publish_table(
        spark.sql("SELECT 'earlier' AS transaction_id"), f"{output}/{orders}"
    )
    # Simulate a truncated upload with synthetic data.
    (sent / cut_off).write_text('[{"user_id": "u')
    with pytest.raises(SparkRuntimeException, match="Unreadable JSON"):
        job(spark, str(sent), output)
    assert column(
        parquet.read_table(spark, f"{output}/{orders}"), "transaction_id"
    ) == ["earlier"]
    assert (
        sum(
            f"/{orders}/" in path
            for path in column(retention.run(spark, output)["superseded"], "path")
        )
        == 1
    )


def test_load_parses_each_record_once(spark, sent, output, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_read = entity_store.read_entity
    count_udf = udf(lambda: parse_count.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        entity_store,
        "read_entity",
        lambda *args: original_read(*args).filter(count_udf()),
    )
    entity_store.run_load(spark, str(sent), output)
    assert parse_count.value == sum(map(len, DATASETS.values()))


def test_deduplication_uses_file_and_record_order_without_chunk_no(spark, sent, output):
    def make_order_versions(*totals: int) -> list[dict]:
        return [
            order("t1", "u9", "2026-03-01T10:00:00", total=total, chunk_no=None)
            for total in totals
        ]

    write_json(sent / "transactions_2.json", make_order_versions(1, 2))
    write_json(sent / "transactions_10.json", make_order_versions(5, 3, 4))
    sessions = [
        session("s9", "u9", "2026-03-01T10:00:00", referrer=referrer, chunk_no=None)
        for referrer in "acb"
    ]
    write_json(sent / "sessions_2.json", sessions)
    entity_store.run_load(spark, str(sent), output)
    latest_df = latest_orders(
        entity_store.load_stored_shop(spark, output).orders, "total"
    )
    assert_same_rows(latest_df.filter("transaction_id = 't1'"), [("t1", 10, 4)])
    summary_df = purchase_summary.run(spark, str(sent), output)["purchase_summary"]
    assert_same_rows(
        summary_df.filter("user_id = 'u9'").select("order_count", "total_spent"),
        [(1, 4)],
    )
    serving_tables.run_load(spark, str(sent), output)
    assert column(
        serving_tables.sessions_table(spark, output).read().filter("user_id = 'u9'"),
        "referrer",
    ) == ["b"]


def test_entity_search_applies_given_filters(spark, sent, output):
    entity_store.run_load(spark, str(sent), output)
    results = entity_store.run_search(
        spark, output, user_id="u1", product_id="p1", end="2026-03-31T09:00:00"
    )
    assert (
        column(results["orders"], "transaction_id"),
        column(results["sessions"], "session_id"),
    ) == (["t1"], ["s1"])


def test_serving_load_is_idempotent_and_preserves_other_keys(spark, sent, output):
    for _ in range(2):
        assert serving_tables.run_load(spark, str(sent), output)[
            "load_counts"
        ].first() == (3, 3, 7)
    write_json(sent / "transactions.json", [])
    write_json(sent / "sessions_0.json", [])
    write_json(
        sent / "sessions_1.json",
        [session("s9", "u1", "2026-03-15T00:00:00", viewed_products=["p0"])],
    )
    serving_tables.run_load(spark, str(sent), output)
    results = serving_tables.run_lookups(spark, output, "u1", "p0")
    assert column(results["recent_sessions"], "session_id") == ["s2", "s9", "s1"]
    daily_views = results["product_metrics"].select("row_key", "views").collect()
    assert daily_views == [("p0_20260301", 1), ("p0_20260315", 1), ("p0_20260330", 1)]


def test_export_excludes_stale_files_and_reports_control_totals(spark, odd_dir, output):
    totals = connect_duckdb(odd_dir).sql(
        f"""SELECT 'categories', count(*), {sql.total("len(subcategories)")} FROM shop_categories
            UNION ALL SELECT 'products', count(*), sum(current_stock) FROM shop_products
            UNION ALL SELECT 'users', count(*), count(geo_data.city) FROM shop_users
            UNION ALL SELECT 'transactions', count(*), sum(total) FROM shop_transactions
            UNION ALL SELECT 'sessions', count(*), sum(list_sum([e.quantity FOR e IN map_values(cart_contents)]))
            FROM shop_sessions"""
    )
    assert (
        max(
            column(
                export.run(spark, odd_dir, output, chunk_size=7)["export_report"],
                "largest_file_rows",
            )
        )
        == 7
    )
    report = export.run(spark, odd_dir, output)["export_report"].collect()
    for row in report:
        current_dir = Path(json_files.resolve_entity_path(spark, output, row.entity))
        assert row.file_count == len(list(current_dir.glob("*.json")))
    assert retention.run(spark, output)["superseded"].count() == len(report)
    assert_same_rows(
        [(row.entity, row.row_count, float(row.control_total)) for row in report],
        totals.fetchall(),
    )


def test_failed_export_is_not_visible_to_readers(spark, output):
    def run_failing_export():
        with pytest.raises(Exception, match="disk full"):
            export.export_entities(
                {
                    "users": users_df.filter(
                        "assert_true(user_id = '0', 'disk full') IS NULL"
                    )
                },
                output,
            )

    users_df = spark.range(2, numPartitions=2).selectExpr("string(id) AS user_id")
    run_failing_export()
    with pytest.raises(FileNotFoundError):
        json_files.read_entity(spark, output, "users")
    export.export_entities({"users": users_df}, output)
    run_failing_export()
    assert_same_rows(
        json_files.read_entity(spark, output, "users").select("user_id"), users_df
    )


def test_monthly_partitions_contain_all_orders(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(
        f"""SELECT coalesce({sql.month("timestamp")}, 'unknown'), count(*), {sql.total("len(items)", "bigint")},
                   {sql.total("total")}, min(user_id), max(user_id), true
            FROM shop_transactions GROUP BY 1"""
    )
    actual = QUERIES["write_clustered"](spark, data_dir).collect()
    assert_same_rows(
        [(*row[:-1], row.file_count >= 1) for row in actual], expected.fetchall()
    )


def test_refresh_resumes_after_crash_and_restarts_on_new_input(
    spark, sent, output, monkeypatch
):
    def fail_after_partial_write(*_):
        Path(output, "clv_results").mkdir()
        Path(output, "clv_results", "part-0.parquet").write_text(
            "half a file, made up for the test"
        )
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(lifetime_value, "store_values", fail_after_partial_write)
        refresh.run(spark, str(sent), output)

    resumed = refresh.Refresh(spark, str(sent), output)
    with pytest.raises(RuntimeError, match="clv_results"):
        resumed.report()
    assert resumed.advance() == ["clv_results"]
    assert dict(resumed.report()["table_counts"].collect()) == {
        "cleaned_transactions": 3,
        "cleaned_sessions": 2,
        "users": 3,
        "clv_results": 3,
        "user_sessions": 3,
        "product_daily_metrics": 7,
    }

    write_json(sent / "sessions_1.json", [])
    counts = dict(refresh.run(spark, str(sent), output)["table_counts"].collect())
    assert (
        counts["cleaned_sessions"],
        counts["user_sessions"],
        counts["product_daily_metrics"],
    ) == (1, 1, 6)


def test_malformed_files_are_quarantined_with_raw_content(spark, sent, output):
    truncated_json = '[{"user_id": "made up for the te'
    (sent / "users.json").write_text(truncated_json)
    (sent / "notes.txt").write_text("export finished")
    reports = intake.run_file_audit(spark, str(sent), output)
    assert sorted(column(reports["file_audit"], "verdict")) == [
        "ignored",
        "malformed",
        *["ok"] * 5,
    ]
    assert column(reports["quarantined_files"], "content") == [truncated_json]


def test_valid_orders_are_stored_intact_and_invalid_orders_are_quarantined(
    spark, sent, output
):
    reports = intake.run_order_validation(spark, str(sent), output)
    valid_df = reports["sound_orders"].drop("record_no")
    assert_same_rows(
        valid_df, make_df(spark, "transactions", DATASETS["transactions"][:3])
    )
    quarantined_df = reports["quarantined_orders"].select(
        "transaction_id", "broken_rules"
    )
    assert_same_rows(quarantined_df, [("t4", ["no_items", "order_total"])])


def test_profile_merge_is_idempotent_and_ignores_stale_updates(spark, output):
    def make_export_files_df(day: int, content: str):
        file = {
            "file_path": f"drop_{day}/users.json",
            "landed_at": f"2026-04-{day}T00:00:00",
            "content": content,
        }
        return make_df(spark, "export_files", [file])

    users_df = make_df(spark, "users", DATASETS["users"][:2])
    newer_df = make_export_files_df(
        21, '[{"user_id": "u1", "last_active": "new"}, {"user_id": "u9"}]'
    )
    older_df = make_export_files_df(20, '[{"user_id": "u1", "last_active": "old"}]')
    for files_df in (newer_df, newer_df, older_df):
        merged_df = intake.merge_profiles(users_df, files_df, output).select(
            "user_id", "last_active", "origin"
        )
        assert_same_rows(
            merged_df,
            [("u1", "new", "updated"), ("u2", None, "kept"), ("u9", None, "inserted")],
        )


def test_purchase_summary_handles_corrections_replays_and_crash_recovery(
    spark, output, monkeypatch
):
    def make_batch(chunk_no: int, *orders: tuple[str, str, int]):
        records = [
            order(txn_id, user, f"2026-03-{day:02}T00:00:00", line("p0"))
            for txn_id, user, day in orders
        ]
        return make_df(
            spark,
            "transactions",
            [record | {"chunk_no": chunk_no} for record in records],
        )

    def assert_summary(*expected: tuple[str, int, int]):
        actual = purchase_summary.summary_table(spark, output).read().collect()
        assert sorted(actual) == [
            (user, count, 10 * count, datetime(2026, 3, day))
            for user, count, day in expected
        ]

    initial_df = make_batch(0, ("t1", "u1", 1), ("t2", "u1", 9), ("t3", "u2", 5))
    corrections_df = make_batch(2, ("t2", "u3", 9), ("t3", "u3", 4))
    assert purchase_summary.apply_deliveries(initial_df, output) == [0]

    original_upsert = KeyedTable.upsert

    def fail_summary_upsert(table, *args, **kwargs):
        if table.path.endswith("purchase_summary"):
            raise OSError("power cut")
        return original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(KeyedTable, "upsert", fail_summary_upsert)
        purchase_summary.apply_deliveries(corrections_df, output)
    assert_summary(("u1", 2, 9), ("u2", 1, 5))

    assert purchase_summary.apply_deliveries(
        initial_df.union(corrections_df), output
    ) == [2]
    assert purchase_summary.apply_deliveries(corrections_df, output) == []
    assert purchase_summary.apply_deliveries(
        make_batch(1, ("t2", "outdated", 20)), output
    ) == [1]
    assert_summary(("u1", 1, 1), ("u3", 2, 9))
    assert purchase_summary.summary_table(spark, output).last_note() == [[0, 2]]


def test_daily_sketches_handle_late_and_duplicate_events(spark, output):
    for users in (["a", "b"], ["b", "c"], ["b", "c"]):
        events = [
            event(event_id, "s", "2026-03-01T10:00:00", user_id=user)
            for event_id, user in enumerate(users)
        ]
        sketches_df = audience.merge_events_into_sketches(
            make_df(spark, "page_events", events), output
        )
    assert column(approx_active_users(sketches_df), "users_1d") == [3]


def test_cli_runs_job_and_prints_reports(spark, sent, output, capsys):
    cli.main(
        ["lifetime-value", str(sent), output, "--window-days", "365", "--show", "3"]
    )
    assert "237.60" in capsys.readouterr().out


@pytest.mark.parametrize("model", ["segments", "recommender", "unusual-orders"])
def test_saved_model_reproduces_scores_without_retraining(spark, sent, output, model):
    entity_store.run_load(spark, str(sent), output)
    with pytest.raises(FileNotFoundError, match="No model"):
        modelling.run(spark, model, output, output, "2026-04-15", score_only=True)
    expected = modelling.run(spark, model, output, output, "2026-04-15")[
        "scores"
    ].collect()
    assert_same_rows(
        modelling.run(spark, model, output, output, "2026-04-15", score_only=True)[
            "scores"
        ],
        expected,
    )
    assert expected and len(list(Path(output, model, "model").glob("2*"))) == 1


def test_cli_reports_missing_input(spark, tmp_path, output, capsys):
    with pytest.raises(SystemExit):
        cli.main(["charts", str(tmp_path), output])
    assert "transactions.json" in capsys.readouterr().err


def test_cli_lists_all_queries(capsys):
    cli.main(["list"])
    assert [text.split()[0] for text in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
