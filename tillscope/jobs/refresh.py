"""A full refresh of all stored tables that can be interrupted at any point and resumed.

Each step checkpoints its start, completion and input fingerprint in ``_progress/``. A rerun on the same input runs
only the pending steps, while new input invalidates all of them. Each table is published atomically, so concurrent
readers see its previous version until the write completes.

Steps that count rows during the write also record the count, so the report does not need to rescan those tables.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tillscope.jobs import Reports, batch, entity_store, lifetime_value, serving_tables
from tillscope.operators.products import product_daily_metrics
from tillscope.operators.quality import table_counts
from tillscope.plans.concurrency import run_concurrently
from tillscope.schemas import ENTITY_IDS
from tillscope.sources import journal, versions
from tillscope.sources.json_files import resolve_entity_path
from tillscope.sources.parquet import read_table
from tillscope.sources.tables import Shop

_Steps = dict[str, Callable[[], object]]

_KEYED_TABLES = {
    "user_sessions": serving_tables.sessions_table,
    "product_daily_metrics": serving_tables.metrics_table,
}
# Each of these steps returns the number of rows it wrote to the table of the same name.
_COUNTING_STEPS = ("cleaned_transactions", "cleaned_sessions", *_KEYED_TABLES)


def _build_stages(spark: SparkSession, source: Shop, output_dir: str) -> list[_Steps]:
    """Group the steps into stages so that each step depends only on earlier stages.

    Only the entity store reads the source. Everything else is derived from the stored Parquet tables.
    """
    store = entity_store.load_stored_shop(spark, output_dir)
    copy_steps = {
        entity: partial(entity_store.store_entity, source, entity, output_dir)
        for entity in ENTITY_IDS
    }

    def write_cleaned_entity(entity: str) -> int:
        observation = Observation()
        batch.store_cleaned(
            store.dataset(entity).drop("month"), entity, output_dir, raw=observation
        )
        return observation.get["clean_rows"]

    def write_user_sessions() -> int:
        return serving_tables.replace_sessions(store.sessions, output_dir)

    def write_metrics() -> int:
        metrics_df = product_daily_metrics(store.sessions, store.orders)
        return serving_tables.metrics_table(spark, output_dir).replace(metrics_df)

    def write_reports() -> None:
        cleaned_orders = read_table(spark, f"{output_dir}/cleaned_transactions")
        batch.write_order_reports(cleaned_orders, store.users, output_dir)

    return [
        {"unique_users": lambda: entity_store.require_unique_users(source.users)},
        {entity: step for entity, step in copy_steps.items() if entity != "users"},
        {
            "users": copy_steps["users"],
            "cleaned_transactions": partial(write_cleaned_entity, "transactions"),
            "cleaned_sessions": partial(write_cleaned_entity, "sessions"),
            "user_sessions": write_user_sessions,
            "product_daily_metrics": write_metrics,
        },
        {
            "clv_results": partial(lifetime_value.store_values, store, output_dir),
            "order_reports": write_reports,
        },
    ]


def input_fingerprint(spark: SparkSession, input_dir: str) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten. Reads only metadata."""
    files = spark.read.format("binaryFile").load(
        [resolve_entity_path(spark, input_dir, name) for name in ENTITY_IDS]
    )
    file_count, digest = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count} files, digest {digest}"


class Refresh:
    """A resumable refresh of ``output_dir`` from the JSON files currently in ``input_dir``."""

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        self._spark = spark
        self._input_dir = input_dir
        self._output_dir = output_dir
        self._input = input_fingerprint(spark, input_dir)

    def open_steps(self) -> list[str]:
        """Return the pending steps for this input, in execution order."""
        with self._plan() as stages:
            return [
                step
                for stage in stages
                for step in stage
                if not self._is_complete(step)
            ]

    def advance(self, max_steps: int | None = None) -> list[str]:
        """Run the pending steps, or only the first ``max_steps`` of them, and return their names."""
        steps_to_run = self.open_steps()[:max_steps]
        with self._plan() as stages:
            for stage in stages:
                run_concurrently(
                    {
                        step: partial(self._run_step, step, step_fn)
                        for step, step_fn in stage.items()
                        if step in steps_to_run
                    }
                )
        return steps_to_run

    def report(self) -> Reports:
        """Return the row counts of the derived tables. Raises RuntimeError if any step is pending."""
        if pending_steps := self.open_steps():
            raise RuntimeError(
                f"The refresh is not complete; open steps: {', '.join(pending_steps)}"
            )
        spark, output_dir = self._spark, self._output_dir
        # A one-column schema is enough for counting and avoids a schema inference job per table.
        tables = {
            name: read_table(spark, f"{output_dir}/{name}", "user_id string")
            for name in (
                "cleaned_transactions",
                "cleaned_sessions",
                "users",
                "clv_results",
            )
        }
        tables |= {
            name: table_factory(spark, output_dir).read()
            for name, table_factory in _KEYED_TABLES.items()
        }
        return {"table_counts": table_counts(tables, self._recorded_counts())}

    @contextmanager
    def _plan(self) -> Iterator[list[_Steps]]:
        with entity_store.parsed_once(self._spark, self._input_dir) as source:
            yield _build_stages(self._spark, source, self._output_dir)

    def _journal(self, step: str) -> str:
        return f"{self._output_dir}/_progress/{step}"

    def _is_complete(self, step: str) -> bool:
        entry = journal.read_last_entry(self._spark, self._journal(step))
        return entry is not None and entry["input"] == self._input and entry["complete"]

    def _run_step(self, step: str, step_fn: Callable[[], object]) -> None:
        journal.append_entry(
            self._spark, self._journal(step), {"input": self._input, "complete": False}
        )
        result = step_fn()
        stats = (
            {"row_count": result, "version": self._version(step)}
            if step in _COUNTING_STEPS
            else {}
        )
        journal.append_entry(
            self._spark,
            self._journal(step),
            {"input": self._input, "complete": True} | stats,
        )

    def _version(self, table_name: str) -> int | str:
        """Return a version identifier that changes on every write to the table."""
        if table_name in _KEYED_TABLES:
            return _KEYED_TABLES[table_name](self._spark, self._output_dir).next_load()
        return versions.get_current_version_path(
            self._spark, f"{self._output_dir}/{table_name}"
        )

    def _recorded_counts(self) -> dict[str, int]:
        """Return the checkpointed row counts for tables that no other job has modified since."""
        entries = {
            step: journal.read_last_entry(self._spark, self._journal(step))
            for step in _COUNTING_STEPS
        }
        return {
            step: entry["row_count"]
            for step, entry in entries.items()
            if entry.get("version") == self._version(step)
        }


def run(spark: SparkSession, input_dir: str, output_dir: str) -> Reports:
    """Refresh every stored table from JSON files, resuming any earlier run on the same files."""
    refresh = Refresh(spark, input_dir, output_dir)
    refresh.advance()
    return refresh.report()
