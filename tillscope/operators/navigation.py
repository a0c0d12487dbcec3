"""Page transition and conversion probabilities derived from clickstream events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillscope.functions.columns import null_to_zero, all_not_null
from tillscope.functions.shop import CONFIRMATION_PAGE
from tillscope.operators.visits import VISIT_ORDER, visit_events
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.fixed_point import solve_fixed_point
from tillscope.plans.iteration import repeated_lookup
from tillscope.plans.ordered import scan_by_range
from tillscope.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

START_PAGE = "(start)"

_CONFIRMED_STATE = -1


def page_transitions(page_events: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between page types.

    A session's first page counts as a transition from '(start)'. Events without a page type are skipped.
    """
    pages = visit_events(
        page_events.filter(all_not_null("page_type")), col("page_type").alias("to_page")
    )
    transitions = (
        scan_by_range(
            pages, ["session_id"], VISIT_ORDER, previous={"from_page": col("to_page")}
        )
        .groupBy(coalesce("from_page", lit(START_PAGE)).alias("from_page"), "to_page")
        .agg(count("*").alias("transitions"))
    )
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("transitions").alias("departures")
    )
    return join_dimension(transitions, outgoing_totals, "from_page").select(
        *transitions.columns,
        (col("transitions") / col("departures")).alias("probability"),
    )


def _count_transitions_until_confirmation(
    page_events: DataFrame, events_per_task: int
) -> DataFrame:
    """Count ``page`` to ``target`` transitions up to each session's first confirmation. A null target is an exit."""
    events = page_events.filter(all_not_null("session_id", "ts", "page_type"))
    page = struct("page_type", "product_id")
    is_confirmation = (col("page.page_type") == CONFIRMATION_PAGE).cast("int")
    scans = []
    skewed_sessions = (
        events.groupBy("session_id").count().filter(col("count") > events_per_task)
    )
    skewed_sessions, metrics = materialize_with_metrics(
        skewed_sessions, "visits", visits=count("*")
    )
    if metrics["visits"]:
        pages = visit_events(
            join_dimension(events, skewed_sessions, "session_id", "left_semi"),
            page.alias("page"),
        )
        running = {"confirmations": is_confirmation}
        following = {"target": col("page")}
        scans.append(
            scan_by_range(
                pages, ["session_id"], VISIT_ORDER, running=running, following=following
            )
        )
        events = join_dimension(events, skewed_sessions, "session_id", "left_anti")
    # Repartition by session so that deduplication and the window share one shuffle.
    pages = visit_events(events.repartition("session_id"), page.alias("page"))
    window = Window.partitionBy("session_id").orderBy(*VISIT_ORDER)
    confirmations = F.sum(is_confirmation).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scans.append(
        pages.withColumns(
            {"confirmations": confirmations, "target": lead("page").over(window)}
        )
    )
    return (
        union_by_name(scans)
        .filter(col("confirmations") == 0)
        .groupBy("page", "target")
        .count()
    )


def page_success_probability(
    page_events: DataFrame, tolerance: float = 1e-7, events_per_task: int = 100_000
) -> DataFrame:
    """Compute, for each page, the probability of reaching an order confirmation before exiting.

    A page is a page type plus its product, if any. The observed transitions form an absorbing Markov chain, which
    is solved iteratively until no relative change exceeds ``tolerance``. The relative error is then at most
    ``tolerance`` times the expected number of transitions to a confirmation. Pages that cannot reach one get exactly 0.

    Each session is sorted in one task. Sessions with more than ``events_per_task`` events are split across tasks.
    """
    transitions = materialize(
        _count_transitions_until_confirmation(page_events, events_per_task), "moves"
    )
    # Self-loops (page reloads) do not affect absorption probabilities, so exclude them from the edge weights.
    changes_page = ~col("target").eqNullSafe(col("page"))
    pages = transitions.groupBy("page").agg(
        F.sum("count").alias("moves"),
        F.sum(when(changes_page, col("count"))).alias("onward_moves"),
    )
    pages = materialize(
        pages.withColumn("number", monotonically_increasing_id()), "pages"
    )
    targets = pages.select(
        col("page").alias("target"), col("number").alias("target_number")
    )
    outgoing = join_dimension(
        transitions.filter(changes_page & all_not_null("target")), pages, "page"
    ).select(
        col("number").alias("page"),
        "target",
        (col("count") / col("onward_moves")).alias("chance"),
    )
    # Only confirmation pages have no outgoing transitions, so a target without an id is a confirmation.
    target = coalesce("target_number", lit(_CONFIRMED_STATE)).alias("target")
    edges = join_dimension(outgoing, targets, "target", "left").select(
        "page", target, "chance"
    )
    edges = _compress_linear_chains(materialize(edges, "steps"))

    base_probs = (
        edges.filter(col("target") == _CONFIRMED_STATE)
        .groupBy("page")
        .agg(F.sum("chance").alias("base"))
    )
    initial = pages.select(col("number").alias("page")).join(base_probs, "page", "left")
    with repeated_lookup(
        edges.filter(col("target") != _CONFIRMED_STATE).drop("skipped"), "target"
    ) as by_target:

        def propagate_probabilities(estimate: DataFrame) -> DataFrame:
            joined = by_target(estimate.select(col("page").alias("target"), "value"))
            return joined.groupBy("page").agg(
                F.sum(col("chance") * col("value")).alias("inflow")
            )

        solution = solve_fixed_point(
            initial.select(
                "page",
                null_to_zero("base").alias("base"),
                null_to_zero("base").alias("value"),
            ),
            "page",
            propagate_probabilities,
            is_settled=lambda value, residual: F.abs(residual) <= tolerance * value,
        )
    probs = solution.select(
        col("page").alias("number"),
        least("value", lit(1.0)).alias("success_probability"),
    )
    return pages.join(probs, "number").select("page.*", "moves", "success_probability")


def _compress_linear_chains(edges: DataFrame) -> DataFrame:
    """Redirect edges past pages with a single outgoing edge, using pointer jumping.

    A crawler can produce a chain of thousands of such pages, along which probabilities would otherwise propagate
    one page per iteration. Each iteration here halves the chain length without adding edges.
    """
    checkpointer = IterationCheckpointer("steps")
    while True:
        chain_pages = (
            edges.groupBy(col("page").alias("corridor"))
            .agg(
                count("*").alias("ways"), F.min(struct("target", "chance")).alias("way")
            )
            .filter(col("ways") == 1)
            .select(col("corridor").alias("target"), "way")
        )
        compressed = join_dimension(edges, chain_pages, "target", "left").select(
            "page",
            coalesce("way.target", "target").alias("target"),
            coalesce(col("chance") * col("way.chance"), "chance").alias("chance"),
            all_not_null("way").alias("skipped"),
        )
        # If a chain forms a cycle, its probability underflows to 0 and its edges are dropped, so the loop terminates.
        edges, metrics = checkpointer.store(
            compressed.filter("chance > 0"), skipped=count_if("skipped")
        )
        if not metrics["skipped"]:
            return edges
