"""Test file and table readers and writers."""

from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, map_keys

from tests.compare import assert_same_rows
from tests.rows import make_df, session, table, write_json
from tillscope.schemas import ENTITY_IDS
from tillscope.sources import journal, json_files, landing, parquet, scratch
from tillscope.sources.keyed_table import KeyedTable, superseded_paths
from tillscope.sources.tables import parquet_shop


@pytest.mark.parametrize("entity", ENTITY_IDS)
def test_edge_case_records_round_trip_through_json(spark, odd_dir, tmp_path, entity):
    records = parquet_shop(spark, odd_dir).dataset(entity)
    json_files.write_json_chunks(records, f"{tmp_path}/{entity}", rows_per_file=40)
    assert_same_rows(json_files.read_entity(spark, str(tmp_path), entity), records)
    assert (
        max(file.read_bytes().count(b"\n") for file in tmp_path.glob("*/*.json")) <= 40
    )


def test_reads_all_session_chunks_regardless_of_indentation(spark, tmp_path):
    write_json(
        tmp_path / "sessions_0.json", [session("a", "u", None), session("b", "u", None)]
    )
    write_json(
        tmp_path / "sessions_1.json",
        [session("c", "u", None, cart_contents={"p": {"quantity": 2}})],
        indent=2,
    )
    write_json(tmp_path / "sessions_2.json", [])
    write_json(tmp_path / "sessions_3.json.tmp", [session("unfinished", "u", None)])
    sessions = json_files.read_session_chunks(spark, str(tmp_path))
    assert_same_rows(
        sessions.select("session_id", "cart_contents.p.quantity"),
        [("a", None), ("b", None), ("c", 2)],
    )


def test_reads_all_records_from_json_lines_entity_file(spark, tmp_path):
    (tmp_path / "users.json").write_text('{"user_id": "a"}\n{"user_id": "b"}\n')
    assert json_files.read_entity(spark, str(tmp_path), "users").count() == 2


def test_read_entity_tolerates_invalid_field_but_rejects_truncated_file(
    spark, tmp_path
):
    # The malformed data is synthetic.
    input_file = tmp_path / "transactions.json"
    write_json(
        input_file,
        [
            {"transaction_id": "a", "total": "n/a", "status": "x"},
            {"transaction_id": "b", "total": 2},
        ],
    )
    orders = json_files.read_entity(spark, str(tmp_path), "transactions")
    assert_same_rows(
        orders.select("total", "status"), [(None, "x"), (Decimal("2.00"), None)]
    )
    input_file.write_text(input_file.read_text()[:-9])
    with pytest.raises(
        SparkRuntimeException, match="Unreadable JSON in .*transactions.json"
    ):
        json_files.read_entity(spark, str(tmp_path), "transactions").filter(
            "total >= 0"
        ).count()


def test_reads_mixed_json_array_and_json_lines_files(spark, tmp_path):
    (tmp_path / "sessions_0.json").write_text(
        "".join(f'{{"session_id": "s{n}"}}\r\n\n' for n in range(1000))
    )
    write_json(tmp_path / "sessions_1.json", [session("last", "u", None)], indent=2)
    assert json_files.read_session_chunks(spark, str(tmp_path)).count() == 1001


# The malformed data is synthetic.
@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("users.json", '[{"user_id": "a"}]\n[{"user_id": "b"}]'),
        ("users.json", '{"user_id": "a"} {"user_id": "b"}'),
        ("users.json", " \n"),
        ("users.json", ""),
        ("users/part-0.json", '{"user_id": "a"}\n{"user_id": "b", "last_ac'),
    ],
)
def test_concatenated_blank_or_truncated_json_fails_in_either_layout(
    spark, tmp_path, name, content
):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text(content)
    with pytest.raises(
        (SparkRuntimeException, ValueError), match="Unreadable JSON|0 bytes"
    ):
        json_files.read_entity(spark, str(tmp_path), "users").count()


@pytest.mark.parametrize("layout", ["{}_0.json", "{}/part-0.json", "landing"])
def test_only_invalid_amounts_and_elements_become_null(spark, tmp_path, layout):
    def write_and_read(entity: str, record: dict):
        if layout == "landing":
            write_json(
                tmp_path / f"{entity.replace('sessions', 'sessions_0')}.json", [record]
            )
            return landing.parse_landed_records(
                landing.read_landing_folder(spark, str(tmp_path)), entity
            )
        write_json(tmp_path / layout.format(entity), [record])
        return json_files.read_entity(spark, str(tmp_path), entity)

    # The malformed data is synthetic.
    items = [{"quantity": 2, "subtotal": "1,5", "unit_price": 0.125}, 3]
    orders = write_and_read(
        "transactions",
        {"total": "12,50", "discount": True, "subtotal": 2.675, "items": items},
    )
    assert_same_rows(
        orders.select(
            "total",
            "discount",
            "subtotal",
            "items.quantity",
            "items.subtotal",
            "items.unit_price",
        ),
        [
            (
                None,
                None,
                Decimal("2.68"),
                [2, None],
                [None, None],
                [Decimal("0.13"), None],
            )
        ],
    )
    sessions = write_and_read(
        "sessions",
        {"session_id": "s", "cart_contents": {"p1": "x", "p2": {"quantity": 2}}},
    )
    assert_same_rows(
        sessions.select(map_keys("cart_contents"), "cart_contents.p2.quantity"),
        [(["p1", "p2"], 2)],
    )


def test_audit_rejects_nan_null_records_and_trailing_content(spark):
    # The malformed data is synthetic.
    contents = [
        '[{"total": NaN}]',
        '[{}], [{"end of file": true}]] junk',
        "[{}, null]",
        "[{}] ",
    ]
    files = make_df(
        spark,
        "export_files",
        [{"file_path": "drop/users.json", "content": text} for text in contents],
    )
    assert_same_rows(
        landing.audit_files(files).select("content", "verdict"),
        zip(contents, ["malformed"] * 3 + ["ok"]),
    )


def test_journal_returns_last_entry_at_any_length(spark, tmp_path):
    assert journal.read_last_entry(spark, str(tmp_path)) is None
    for entry in range(20):
        journal.append_entry(spark, str(tmp_path), entry)
        assert journal.read_last_entry(spark, str(tmp_path)) == entry


def test_missing_or_ambiguous_entity_source_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        json_files.read_entity(spark, str(tmp_path), "users")
    write_json(tmp_path / "users.json", [])
    (tmp_path / "users").mkdir()
    with pytest.raises(ValueError, match="twice"):
        json_files.read_entity(spark, str(tmp_path), "users")


def test_type_mismatch_nulls_only_affected_field(spark, tmp_path):
    # The malformed data is synthetic.
    malformed_record = {
        "total": {"x": 1},
        "items": [{"subtotal": "n/a", "quantity": 2}, {"quantity": 3}],
        "status": "ok",
    }
    write_json(
        tmp_path / "drop" / "transactions.json",
        [malformed_record, {"items": "none", "status": "also ok"}],
    )
    records = landing.parse_landed_records(
        landing.read_landing_folder(spark, str(tmp_path)), "transactions"
    )
    expected = [(0, None, [2, 3], "ok"), (1, None, None, "also ok")]
    assert_same_rows(
        records.select("position", "total", "items.quantity", "status"), expected
    )


def test_write_clustered_sorts_rows_and_splits_hot_key_across_files(
    uncoalesced, tmp_path
):
    skewed_df = uncoalesced.range(8000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, id, 4000) AS key", "id % 2 AS part"
    )
    assert_same_rows(
        parquet.write_clustered(skewed_df, f"{tmp_path}/table", ["key"], ["part"]),
        skewed_df,
    )
    partition_dirs = list(tmp_path.glob("table/*/part=*"))
    assert len(partition_dirs) == 2
    for partition_dir in partition_dirs:
        keys_per_file = sorted(
            pq.ParquetFile(file).read()["key"].to_pylist()
            for file in partition_dir.glob("*.parquet")
        )
        assert all(keys == sorted(keys) and len(keys) < 2000 for keys in keys_per_file)
        key_ranges = sorted((keys[0], keys[-1]) for keys in keys_per_file)
        assert len(key_ranges) > 2 and all(
            prev[1] <= curr[0] for prev, curr in pairwise(key_ranges)
        )


def test_publish_table_replaces_all_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    dynamic_spark = spark.newSession()
    dynamic_spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for rows in ([(1, "old")], [(2, "new")], []):
        stored_df = parquet.publish_table(
            table(dynamic_spark, "id int, part string", rows),
            f"{tmp_path}/table",
            ["part"],
        )
        assert_same_rows(stored_df, rows)
        assert_same_rows(
            parquet.read_table(
                dynamic_spark, f"{tmp_path}/table", "id int, part string"
            ),
            rows,
        )


@pytest.mark.parametrize("write", [parquet.write_parquet, json_files.write_json_chunks])
def test_writer_does_not_overwrite_existing_directory(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write(spark.range(3), str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["mine"]


def test_staged_tables_use_checkpoint_dir_and_are_cleaned_up(spark, tmp_path):
    configured_spark = spark.newSession()
    configured_spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configured_spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    with scratch.staged(configured_spark.range(3), configured_spark) as staged_df:
        assert staged_df.count() == 3 and all(
            str(tmp_path) in file for file in staged_df.inputFiles()
        )
    assert not list(tmp_path.iterdir())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(mock_spark, "anything")


class TestKeyedTable:
    SCHEMA = "id string, version int"

    @pytest.fixture(autouse=True)
    def _bind(self, spark, tmp_path):
        self.spark, self.path = spark, tmp_path / "table"

    def open(self, **options) -> KeyedTable:
        return KeyedTable(self.spark, str(self.path), self.SCHEMA, ["id"], **options)

    def rows(self, **versions):
        return table(self.spark, self.SCHEMA, versions.items())

    def test_upsert_inserts_updates_deletes_and_retains_rows(self):
        keyed_table = self.open()
        assert keyed_table.read().collect() == []
        assert keyed_table.upsert(self.rows(a=5, b=5, c=5)) == 3
        assert (
            keyed_table.upsert(
                self.rows(a=1, b=0, d=None),
                remove_where=col("version") == 0,
                note={"n": 2},
            )
            == 3
        )
        assert keyed_table.last_note() == {"n": 2}
        assert keyed_table.upsert(self.rows()) == 0
        assert dict(keyed_table.read().collect()) == {"a": 1, "c": 5, "d": None}
        assert dict(keyed_table.read(before_load=1).collect()) == {
            "a": 5,
            "b": 5,
            "c": 5,
        }

    def test_upsert_with_precedence_ignores_older_versions(self):
        keyed_table = self.open(precedence=["version"])
        keyed_table.upsert(self.rows(a=5, b=5).union(self.rows(a=6)))
        keyed_table.upsert(self.rows(a=1, b=7))
        assert dict(keyed_table.read().collect()) == {"a": 6, "b": 7}

    def test_uncommitted_load_is_not_visible_and_can_be_retried(self):
        keyed_table = self.open()
        keyed_table.upsert(self.rows(a=1))
        failing_df = self.spark.range(9).selectExpr(
            "string(id)", "if(id = 7, raise_error('disk full'), 1) AS version"
        )
        with pytest.raises(SparkRuntimeException, match="disk full"):
            keyed_table.upsert(failing_df)
        keyed_table.upsert(self.rows(a=2, lost=2))
        max(self.path.glob("_journal/*.json")).unlink()
        assert dict(keyed_table.read().collect()) == {"a": 1}
        keyed_table.upsert(self.rows(a=3))
        assert dict(keyed_table.read().collect()) == {"a": 3}

    def test_only_latest_load_can_be_replayed(self):
        keyed_table = self.open()
        for load_id, batch_df in [
            (0, self.rows(a=1)),
            (1, self.rows(b=1)),
            (1, self.rows(c=1)),
        ]:
            keyed_table.upsert(batch_df, load=load_id)
        assert dict(keyed_table.read().collect()) == {"a": 1, "c": 1}
        with pytest.raises(ValueError, match="Cannot repeat"):
            keyed_table.upsert(self.rows(), load=0)

    def test_compaction_limits_folder_count_and_defers_rewriting_large_base(self):
        keyed_table = self.open(max_folders=3)
        expected = {f"k{i}": 0 for i in range(100)}
        keyed_table.upsert(self.rows(**expected))

        def list_active_folders() -> list[str]:
            return sorted(
                {Path(file).parent.name for file in keyed_table.read().inputFiles()}
            )

        base_folder = list_active_folders()[0]
        for load_id in range(1, 9):
            updates = {f"k{i}": load_id for i in range(10, 12 if load_id < 6 else 90)}
            keyed_table.upsert(
                self.rows(**updates, **{f"k{load_id}": -1}),
                remove_where=col("version") < 0,
            )
            expected |= updates
            del expected[f"k{load_id}"]
            assert dict(keyed_table.read().collect()) == expected
            assert len(list_active_folders()) <= 3 and (
                base_folder in list_active_folders()
            ) == (load_id <= 6)
        superseded = [
            Path(path).name for path in superseded_paths(self.spark, keyed_table.path)
        ]
        assert sorted(superseded + list_active_folders()) == sorted(
            folder.name for folder in self.path.glob("load-*")
        )
