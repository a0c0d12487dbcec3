"""Test that files written during a load are compressed and round-trip unchanged."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from tillscope.jobs.entity_store import parsed_once
from tillscope.queries.replay import export_json_folder
from tillscope.sources.json_files import read_entity
from tillscope.sources.parquet import publish_table
from tillscope.sources.tables import parquet_shop


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def get_compression_codecs(df) -> set[str]:
    return {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in get_input_files(df)
    }


def test_sessions_json_export_is_compressed_and_round_trips(spark, sample_dir):
    json_records = sorted(parquet_shop(spark, sample_dir).sessions.toJSON().collect())
    exported_df = read_entity(
        spark, export_json_folder(spark, sample_dir, "sessions"), "sessions"
    )
    assert sorted(exported_df.toJSON().collect()) == json_records
    assert (
        sum(path.stat().st_size for path in get_input_files(exported_df))
        < sum(map(len, json_records)) / 4
    )


def test_published_tables_use_zstd_compression(spark, tmp_path):
    assert get_compression_codecs(publish_table(spark.range(1000), str(tmp_path))) == {
        "ZSTD"
    }


def test_staged_tables_use_zstd_compression(spark, sample_dir):
    with parsed_once(spark, export_json_folder(spark, sample_dir, "users")) as shop:
        assert get_compression_codecs(shop.users) == {"ZSTD"}
        assert shop.users.count() == parquet_shop(spark, sample_dir).users.count()
