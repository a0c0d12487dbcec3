"""First-come, first-served stock allocation for order lines.

A line is accepted in full if the remaining stock covers it. A rejected line consumes no stock, so a later,
smaller one can still succeed, and a running sum alone is incorrect. Processing each product's lines
sequentially in one task would be correct, but does not scale to bestsellers. Allocation therefore runs in two
phases, both of which distribute a product's lines across tasks:

1. While stock is above the low-stock threshold, running sums resolve lines until at least half of that stock
   is allocated. With typical quantities, one iteration leaves only a few units.
2. Only a few lines are candidates for the remaining units, and only those are processed sequentially.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    col,
    collect_list,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    min_by,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillscope.functions.columns import (
    null_to_false,
    null_to_zero,
    all_not_null,
    sum_elements,
    sum_or_zero,
)
from tillscope.functions.times import to_day, parse_timestamp
from tillscope.operators.sales import order_lines
from tillscope.plans.combine import join_dimension, roll_up, union_by_name
from tillscope.plans.ordered import scan_by_range
from tillscope.plans.ranking import top_per_key
from tillscope.sources.scratch import IterationCheckpointer, materialize

_ALLOCATION_ORDER = ("order_ts", "transaction_id", "line_no", "quantity")
_REQUEST_COLUMNS = ("transaction_id", "order_ts", "line_no", "product_id", "quantity")
_LOW_STOCK_THRESHOLD = 32


def stock_requests(orders: DataFrame) -> DataFrame:
    """Return the distinct order lines with a product, a positive quantity and a valid timestamp."""
    lines = order_lines(
        orders, "transaction_id", parse_timestamp("timestamp").alias("order_ts")
    )
    return (
        lines.filter(all_not_null("product_id", "order_ts") & (col("quantity") > 0))
        .select(*_REQUEST_COLUMNS)
        .distinct()
    )


def opening_stock(products: DataFrame) -> DataFrame:
    """Return the ``opening_stock`` of each active product with a non-null stock level."""
    stocked_products = products.filter(col("is_active") & all_not_null("current_stock"))
    return stocked_products.select(
        "product_id", col("current_stock").alias("opening_stock")
    )


def allocate_stock(requests: DataFrame, opening_inventory: DataFrame) -> DataFrame:
    """Allocate stock to `stock_requests`, adding an ``accepted`` flag and the ``stock_after`` each request.

    Requests for products missing from ``opening_inventory`` are rejected, with a null ``stock_after``.
    """
    is_pending = col("accepted").isNull()
    needs_another_pass = is_pending & null_to_false(col("stock") > _LOW_STOCK_THRESHOLD)
    stock = opening_inventory.select("product_id", col("opening_stock").alias("stock"))
    pending = join_dimension(
        requests.select(*_REQUEST_COLUMNS), stock, "product_id", "left"
    )
    checkpointer = IterationCheckpointer("requests")
    partial_results = []
    while True:
        allocations, metrics = checkpointer.store(
            _allocate_until_stock_halved(pending, checkpointer),
            waiting=count_if(needs_another_pass),
        )
        if not metrics["waiting"]:
            break
        partial_results.append(
            materialize(allocations.filter(~needs_another_pass), "requests")
        )
        pending = allocations.filter(needs_another_pass).drop("accepted")
    allocations = union_by_name([*partial_results, allocations])
    resolved_dfs = [
        allocations.filter(~is_pending),
        _allocate_low_stock(allocations.filter(is_pending)),
    ]
    return union_by_name(resolved_dfs).withColumnRenamed("stock", "stock_after")


def _allocate_until_stock_halved(
    pending: DataFrame, checkpointer: IterationCheckpointer
) -> DataFrame:
    """Resolve each product's requests up to and including a cutoff, leaving ``accepted`` null for the rest.

    A request is small if its quantity is at most half of the stock. The cutoff is the first small request
    that no longer fits or the first large one that does. Before it, small requests are accepted and large ones
    are rejected. After it, less than half of the stock remains.
    """
    quantity = col("quantity")
    stock = col("stock")
    sort_key = struct(*_ALLOCATION_ORDER)
    is_small = quantity <= shiftright(stock, 1)
    small_quantity = when(is_small, quantity).otherwise(0)
    running_totals = scan_by_range(
        pending,
        ["product_id"],
        _ALLOCATION_ORDER,
        running={"taken": small_quantity},
        passes=checkpointer,
    )

    stock_before = stock - col("taken") + small_quantity
    has_enough_stock = quantity <= stock_before
    stock_after = stock_before - when(has_enough_stock, quantity).otherwise(0)
    cutoffs = (
        running_totals.filter(has_enough_stock != is_small)
        .groupBy("product_id")
        .agg(
            F.min(sort_key).alias("turning_point"),
            min_by(stock_after, sort_key).alias("left_at_turn"),
        )
    )
    is_after_cutoff = null_to_false(sort_key > col("turning_point"))
    return join_dimension(running_totals, cutoffs, "product_id", "left").select(
        *_REQUEST_COLUMNS,
        when(~is_after_cutoff, null_to_false(has_enough_stock)).alias("accepted"),
        when(is_after_cutoff, col("left_at_turn"))
        .otherwise(stock_after)
        .alias("stock"),
    )


def _allocate_low_stock(pending: DataFrame) -> DataFrame:
    """Resolve all pending requests for low-stock products.

    Once a quantity is rejected it can never be accepted later, so only the first ``stock / quantity`` requests
    for each quantity are candidates.
    """
    quantity = col("quantity")
    stock = col("stock")
    sort_key = struct(*_ALLOCATION_ORDER)
    candidates = top_per_key(
        pending.filter(quantity <= stock),
        ["product_id", "quantity"],
        _LOW_STOCK_THRESHOLD,
        *_ALLOCATION_ORDER,
    )
    queues = (
        candidates.filter(col("place") * quantity <= stock)
        .groupBy("product_id", "stock")
        .agg(sort_array(collect_list(sort_key)).alias("queue"))
    )

    def accept_if_in_stock(acc: Column, request: Column) -> Column:
        has_enough_stock = sum_elements(acc["quantity"]) + request["quantity"] <= stock
        return when(has_enough_stock, array_append(acc, request)).otherwise(acc)

    accepted_requests = queues.select(
        "product_id",
        aggregate("queue", F.slice("queue", 1, 0), accept_if_in_stock).alias("winners"),
    )
    allocated_units = sum_elements(
        F.filter("winners", lambda request: request <= sort_key)["quantity"]
    )
    return join_dimension(pending, accepted_requests, "product_id", "left").select(
        *_REQUEST_COLUMNS,
        null_to_false(array_contains("winners", sort_key)).alias("accepted"),
        (stock - allocated_units).alias("stock"),
    )


def remaining_stock(allocations: DataFrame, opening_inventory: DataFrame) -> DataFrame:
    """Compute closing stock and unmet demand per stocked product, plus a grand total row with a null product."""
    demand = allocations.groupBy("product_id").agg(
        F.sum(when(col("accepted"), col("quantity"))).alias("allocated_units"),
        F.sum(when(~col("accepted"), col("quantity"))).alias("rejected_units"),
    )
    closing_inventory = opening_inventory.join(demand, "product_id", "left").withColumn(
        "closing_stock", col("opening_stock") - null_to_zero("allocated_units")
    )
    metric_cols = (
        "opening_stock",
        "allocated_units",
        "rejected_units",
        "closing_stock",
    )
    totals = [sum_or_zero(name).alias(name) for name in metric_cols]
    return roll_up(closing_inventory, {"product": "product_id"}, *totals).drop("level")


def stock_cover(
    orders: DataFrame,
    opening_inventory: DataFrame,
    as_of: date,
    lookback_days: int = 28,
) -> DataFrame:
    """Estimate each product's days of stock cover from its sales rate over the ``lookback_days`` before ``as_of``.

    For a product first sold within that window, the rate uses the days since its first sale. ``days_of_cover`` is
    null for products with no sales in the window. Each product's metrics are independent of other products' orders.
    """
    age_days = datediff(lit(as_of), to_day(parse_timestamp("timestamp"))).alias("age")
    sales = (
        order_lines(orders, age_days)
        .filter("quantity > 0 AND age > 0")
        .groupBy("product_id")
        .agg(
            F.sum(when(col("age") <= lookback_days, col("quantity"))).alias("units"),
            least(F.max("age"), lit(lookback_days)).alias("days_on_sale"),
        )
    )
    return opening_inventory.join(sales, "product_id", "left").select(
        "product_id",
        col("opening_stock").alias("stock"),
        null_to_zero("units").alias("recent_units"),
        (greatest("opening_stock", lit(0)) / col("units") * col("days_on_sale")).alias(
            "days_of_cover"
        ),
    )
