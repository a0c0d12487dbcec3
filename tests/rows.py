"""Helpers for building small test inputs. Records are dicts, and omitted fields are null."""

import json
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from tillscope.schemas import ENTITY_IDS, SCHEMAS
from tillscope.sources.tables import Shop


def make_df(spark: SparkSession, schema: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame from dict records. ``schema`` is a dataset name or a DDL schema string."""
    json_df = spark.createDataFrame(
        pa.table({"text": pa.array(map(json.dumps, records), pa.string())})
    )
    record_col = from_json("text", SCHEMAS.get(schema, schema), {"mode": "FAILFAST"})
    return json_df.select(record_col.alias("record")).select("record.*")


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using `make_df`."""
    column_names = make_df(spark, schema, []).columns
    return make_df(
        spark, schema, [dict(zip(column_names, row, strict=True)) for row in rows]
    )


def make_shop(spark: SparkSession, datasets: dict[str, list[dict]]) -> Shop:
    """Create a `Shop` from the given records. Omitted datasets are empty."""
    return Shop(lambda name: make_df(spark, name, datasets.get(name, [])))


def write_shop(
    spark: SparkSession, output_dir: Path, datasets: dict[str, list[dict]]
) -> str:
    """Write the records as the shop's raw Parquet tables."""
    for name in SCHEMAS:
        prefix = "shop_" if name in ENTITY_IDS else ""
        make_df(spark, name, datasets.get(name, [])).coalesce(2).write.parquet(
            f"{output_dir}/{prefix}{name}.parquet"
        )
    return str(output_dir)


def write_json(path: Path, records: list[dict], indent: int | None = None) -> None:
    """Write the records as a single JSON array, matching the shop's export format."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(records, indent=indent))


def line(product_id: str | None, quantity: int = 1, unit_price: float = 10) -> dict:
    subtotal = round(quantity * unit_price, 2)
    return {
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": unit_price,
        "subtotal": subtotal,
    }


def order(
    transaction_id: str,
    user_id: str | None,
    timestamp: str | None,
    *items: dict,
    **overrides,
) -> dict:
    """Build an order record whose amounts match its line items, unless set in ``overrides``."""
    subtotal = round(sum(item["subtotal"] for item in items), 2)
    base_fields = {
        "transaction_id": transaction_id,
        "user_id": user_id,
        "timestamp": timestamp,
        "items": list(items),
    }
    amounts = {"subtotal": subtotal, "discount": 0, "total": subtotal}
    return base_fields | amounts | {"status": "completed", "chunk_no": 0} | overrides


def make_basket_order(
    transaction_id: str, *product_ids: str, user_id: str = "u1"
) -> dict:
    return order(
        transaction_id, user_id, "2026-03-01T10:00:00", *map(line, product_ids)
    )


def session(
    session_id: str, user_id: str | None, start_time: str | None, **overrides
) -> dict:
    base_fields = {
        "session_id": session_id,
        "user_id": user_id,
        "start_time": start_time,
    }
    return (
        base_fields
        | {"duration_seconds": 60, "conversion_status": "browsed", "chunk_no": 0}
        | overrides
    )


def event(
    event_id: int,
    session_id: str | None,
    ts: str | None,
    page_type: str | None = "home",
    **overrides,
) -> dict:
    return {
        "event_id": event_id,
        "session_id": session_id,
        "ts": ts,
        "page_type": page_type,
    } | overrides
