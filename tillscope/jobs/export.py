"""Export the entities as the JSON files that the other jobs read."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillscope.functions.columns import (
    count_elements,
    null_to_zero,
    all_not_null,
    sum_or_zero,
)
from tillscope.functions.money import MONEY_SUM_TYPE
from tillscope.functions.shop import cart_units
from tillscope.jobs import Reports
from tillscope.plans.combine import union_by_name
from tillscope.plans.concurrency import run_concurrently
from tillscope.sources import versions
from tillscope.sources.json_files import (
    RECORDS_PER_FILE,
    load_json_shop,
    write_json_chunks,
)
from tillscope.sources.tables import Shop, parquet_shop


def export_entities(
    entities: Mapping[str, DataFrame],
    output_dir: str,
    chunk_size: int = RECORDS_PER_FILE,
    compression: str | None = None,
) -> None:
    """Publish each entity unchanged as JSON files of at most ``chunk_size`` records.

    Files are written to new directories, which replace the previous export only after all writes succeed. Readers
    therefore never see a mix of stale and new files, or mistake an interrupted export for an empty entity.
    """
    with versions.together() as publish:

        def export_entity(entity: str, df: DataFrame) -> None:
            write_fn = partial(
                write_json_chunks, df, rows_per_file=chunk_size, compression=compression
            )
            publish(df.sparkSession, f"{output_dir}/{entity}", write_fn)

        run_concurrently(
            {
                entity: partial(export_entity, entity, df)
                for entity, df in entities.items()
            }
        )


def export_report(exported_shop: Shop) -> DataFrame:
    """Return each entity's row count, file statistics and a control total for downstream reconciliation."""
    control_cols = {
        "categories": count_elements("subcategories"),
        "products": col("current_stock"),
        "users": all_not_null("geo_data.city").cast("int"),
        "transactions": col("total"),
        "sessions": cart_units(),
    }
    return union_by_name(
        df.groupBy("_metadata.file_path")
        .agg(count("*").alias("records"), F.sum(control_cols[entity]).alias("control"))
        .agg(
            lit(entity).alias("entity"),
            sum_or_zero("records").alias("row_count"),
            sum_or_zero("control").cast(MONEY_SUM_TYPE).alias("control_total"),
            count("*").alias("file_count"),
            null_to_zero(F.max("records")).alias("largest_file_rows"),
        )
        for entity, df in exported_shop.entities().items()
    )


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    chunk_size: int = RECORDS_PER_FILE,
) -> Reports:
    """Export the five raw Parquet tables as JSON, then read the files back to build the export report."""
    export_entities(parquet_shop(spark, data_dir).entities(), output_dir, chunk_size)
    return {"export_report": export_report(load_json_shop(spark, output_dir))}
