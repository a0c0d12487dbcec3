"""Mix data sources to target weights using hash-based document sampling.

Each source's target is a number of full epochs plus a remainder, which is filled by the documents whose hash is
below a threshold. The threshold comes from a histogram of sizes by hash bucket. Only the boundary bucket is
refined, so documents are never sorted. All budgets use the same hash, so smaller mixes are subsets of larger ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from tillscope.functions.columns import any_of, null_to_false, null_to_zero
from tillscope.llm.documents import (
    SAMPLE_HASH_BITS,
    join_lookup,
    sample_hash,
    temp_column_name,
    sanitised_text,
    word_count,
)
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.ordered import scan_by_range
from tillscope.sources.scratch import materialize, materialize_with_metrics, staged

_BUCKET_BITS = 10
_QUOTA_KEYS = ["source", "budget"]


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = docs.select("source", col("source").isNull().alias("unnamed")).distinct()
    ranked = scan_by_range(
        materialize(sources, "sources"),
        [],
        ["unnamed", "source"],
        running={"place": lit(1)},
    )
    return ranked.select(
        "source", lit(list(weights))[(col("place") - 1) % len(weights)].alias("weight")
    )


def plan_mixes(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Mapping[str, float],
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, and for each budget a struct of the source's ``target`` and the row's ``copies``.

    ``budgets`` maps each struct's name to a fraction of the total size. ``size`` defaults to the word count; null or
    negative values become 0. ``weights`` has ``source`` and ``weight`` columns. Null is a valid source, and sources
    without a positive weight are not sampled. Targets are capped at ``max_epochs`` times the source's size, and the
    excess is redistributed to the other sources by weight.

    Each source's sampled size is within half a document of its target, even if all its rows are duplicates. Empty
    documents and null ids are sampled normally. A smaller budget never takes more copies of a row than a larger
    one. Row order and partitioning only affect which rows with the same id, source and text get an extra copy.
    """
    size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    doc_hash = sample_hash(lit(seed), "doc_id", "source", sanitised_text())
    hash_col = temp_column_name()
    offset_col = temp_column_name()
    with staged(
        docs.select("source", size.alias("size"), doc_hash.alias("position")),
        docs.sparkSession,
    ) as rows:
        quotas = materialize(
            _compute_quotas(rows, weights, budgets, max_epochs), "quotas"
        )
        rules = join_dimension(
            quotas,
            _compute_thresholds(rows, quotas),
            _QUOTA_KEYS,
            "left",
            match_nulls=True,
        )
        rule = struct("target", "epochs", "threshold", "room")
        source_rules = rules.groupBy("source", "source_size").agg(
            bool_or("tied").alias("tied"),
            *(F.max(when(col("budget") == name, rule)).alias(name) for name in budgets),
        )
        source_rules, metrics = materialize_with_metrics(
            source_rules, "mix", ties=count_if("tied")
        )

    def is_on_threshold(name: str) -> Column:
        return null_to_false(col(hash_col) == col(name)["threshold"])

    def build_allocation(name: str) -> Column:
        rule = col(name)
        fits_quota = is_on_threshold(name) & (
            col(offset_col) + col("size") / 2 <= rule["room"]
        )
        copies = rule["epochs"] + null_to_false(
            (col(hash_col) < rule["threshold"]) | fits_quota
        ).cast("int")
        return struct(rule["target"].alias("target"), copies.alias("copies"))

    hashed_docs = docs.withColumns(
        {"size": size, hash_col: doc_hash, offset_col: lit(0)}
    )
    joined = join_lookup(
        hashed_docs, col("source"), source_rules.drop("tied"), "source"
    )
    if metrics["ties"]:
        is_tied = any_of(map(is_on_threshold, budgets))
        joined = joined.filter(~is_tied).union(
            _add_duplicate_offsets(joined.filter(is_tied), hash_col, offset_col)
        )
    return joined.withColumns({name: build_allocation(name) for name in budgets}).drop(
        hash_col, offset_col
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build one mix by repeating each row by its copy count from `plan_mixes`, preserving the input columns."""
    budget_col = temp_column_name()
    size = word_count() if size is None else size
    wrapped = docs.select(
        "doc_id", "text", "source", size.alias("size"), struct("*").alias("document")
    )
    planned = plan_mixes(
        wrapped, weights, {budget_col: share}, max_epochs, col("size"), seed
    )
    return planned.select(inline(array_repeat("document", col(budget_col)["copies"])))


def _add_duplicate_offsets(
    rows: DataFrame, hash_col: str, offset_col: str
) -> DataFrame:
    """Set ``offset_col`` to the cumulative size of the preceding rows with the same hash.

    Duplicate rows share a hash, so a threshold alone cannot separate them.
    """
    wrapped = rows.select(
        col(hash_col).alias("position"), "size", struct("*").alias("document")
    )
    cumulative = scan_by_range(
        wrapped, ["position"], ["size"], running={"through": col("size")}
    )
    return cumulative.select(
        inline(
            array(col("document").withField(offset_col, col("through") - col("size")))
        )
    )


def _compute_quotas(
    rows: DataFrame, weights: DataFrame, budgets: Mapping[str, float], max_epochs: int
) -> DataFrame:
    """Compute the ``target`` size per source and budget, split into full ``epochs`` and a ``remainder``.

    This is a water-filling allocation: sources reach their caps in order of cap-to-weight ratio. The number of
    capped sources is chosen to maximise the size per unit of weight available to the remaining sources.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        join_dimension(sizes, weights, "source", "left", match_nulls=True),
        "source-sizes",
    )
    cap = col("source_size") * max_epochs
    weight = null_to_zero("weight")
    ranked = scan_by_range(
        sources.withColumn(
            "fullness", coalesce(cap / col("weight"), lit(float("inf")))
        ),
        [],
        ["fullness", "source"],
        running={"caps": cap, "weights": weight},
        overall={"all_sizes": col("source_size"), "all_weights": weight},
    )
    capped_size = col("caps") - cap
    uncapped_weight = col("all_weights") - col("weights") + col("weight")
    levels = ranked.agg(
        *(
            F.max((share * col("all_sizes") - capped_size) / uncapped_weight)
            for share in budgets.values()
        )
    )
    targets = [
        struct(
            lit(name).alias("budget"),
            least(cap, weight * (level or 0.0)).alias("target"),
        )
        for name, level in zip(budgets, levels.first())
    ]
    epochs = null_to_zero(floor(try_divide("target", "source_size"))).cast("int")
    return sources.select("source", "source_size", inline(array(*targets))).withColumns(
        {"epochs": epochs, "remainder": col("target") - epochs * col("source_size")}
    )


def _compute_thresholds(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` at which the remainder is exhausted, per source and budget.

    ``room`` is the quota left for rows at the threshold, and ``tied`` is true if several rows share that hash.
    """
    boundaries = quotas.filter("remainder > 0").select(
        *_QUOTA_KEYS, "remainder", lit(0).cast("bigint").alias("parent")
    )
    rows = rows.filter("size > 0")
    thresholds = []
    is_resolved = col("least") == col("greatest")
    for shift in range(SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        rows = rows.withColumn("bucket", shiftright("position", shift))
        histogram = rows.groupBy("source", "bucket").agg(
            F.sum("size").alias("size"),
            F.min("position").alias("least"),
            F.max("position").alias("greatest"),
            (count("*") > 1).alias("tied"),
        )
        histogram = histogram.withColumn("parent", shiftright("bucket", _BUCKET_BITS))
        preceding_size = F.sum("size").over(
            Window.partitionBy(*_QUOTA_KEYS).orderBy("bucket")
        ) - col("size")
        cutoffs = (
            join_dimension(
                histogram, boundaries, ["source", "parent"], match_nulls=True
            )
            .withColumn("remainder", col("remainder") - preceding_size)
            .filter("remainder >= 0 AND remainder < size")
        )
        cutoffs, metrics = materialize_with_metrics(
            cutoffs, "boundaries", unsettled=count_if(~is_resolved)
        )
        thresholds.append(
            cutoffs.filter(is_resolved).selectExpr(
                *_QUOTA_KEYS, "least AS threshold", "remainder AS room", "tied"
            )
        )
        if not metrics["unsettled"]:
            break
        cutoffs = cutoffs.filter(~is_resolved)
        boundaries = cutoffs.select(
            *_QUOTA_KEYS, "remainder", col("bucket").alias("parent")
        )
        boundary_rows = join_dimension(
            rows,
            cutoffs.select("source", "bucket"),
            ["source", "bucket"],
            "left_semi",
            match_nulls=True,
        )
        rows = materialize(boundary_rows, "boundary-rows")
    return union_by_name(thresholds)
