"""A storage-agnostic interface to the shop's datasets."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillscope.schemas import ENTITY_IDS, SCHEMAS


class Shop:
    """The datasets of one shop. Each is loaded lazily, so only those that a job reads need to exist."""

    def __init__(self, load_dataset: Callable[[str], DataFrame]):
        self.dataset = cache(load_dataset)

    @property
    def categories(self) -> DataFrame:
        return self.dataset("categories")

    @property
    def products(self) -> DataFrame:
        return self.dataset("products")

    @property
    def users(self) -> DataFrame:
        return self.dataset("users")

    @property
    def orders(self) -> DataFrame:
        return self.dataset("transactions")

    @property
    def sessions(self) -> DataFrame:
        return self.dataset("sessions")

    @property
    def page_events(self) -> DataFrame:
        return self.dataset("page_events")

    @property
    def export_files(self) -> DataFrame:
        return self.dataset("export_files")

    def entities(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested entity DataFrames keyed by name, defaulting to all five."""
        return {name: self.dataset(name) for name in names or ENTITY_IDS}


def parquet_shop(spark: SparkSession, folder: str) -> Shop:
    """Load a shop from raw tables: ``shop_<entity>.parquet``, ``page_events.parquet`` and ``export_files.parquet``."""

    def load_dataset(name: str) -> DataFrame:
        table_name = f"shop_{name}" if name in ENTITY_IDS else name
        return spark.read.schema(SCHEMAS[name]).parquet(
            f"{folder}/{table_name}.parquet"
        )

    return Shop(load_dataset)
