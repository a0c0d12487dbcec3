"""Shared DuckDB SQL fragments used by the queries."""


def time(column: str) -> str:
    """Return SQL that parses an ISO-8601 string as a timestamp, or null if it is malformed."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'"
    return f"(CASE WHEN {is_valid} THEN try_cast({column} AS timestamp) END)"


def month(column: str) -> str:
    """Return SQL that formats a timestamp string as ``YYYY-MM``."""
    return f"strftime({time(column)}, '%Y-%m')"


def total(amount: str, sql_type: str = "double") -> str:
    """Return SQL for a sum that defaults to 0 when there are no non-null values."""
    return f"coalesce(sum({amount}), 0)::{sql_type}"


def rounded_ratio(amount: str, divisor: str, places: int = 2) -> str:
    """Return SQL that divides an amount with cent precision by an integer, rounding half away from zero."""
    scaled = f"(({amount}) * 100)::hugeint * {10**places}"
    quotient = f"sign({scaled}) * ((2 * abs({scaled}) + 100 * ({divisor})) // nullif(200 * ({divisor}), 0))"
    return f"(({quotient})::decimal(30, 0) * {10**-places:.{places}f})"


def rounded_mean(amount: str, places: int = 2) -> str:
    """Return SQL for the mean of the non-null amounts, rounded from its exact value."""
    return rounded_ratio(f"sum({amount})", f"count({amount})", places)


def lines(orders: str = "shop_transactions") -> str:
    """Return a subquery with one row per line item, including the order's IDs and parsed timestamp."""
    return f"""(
        SELECT * EXCLUDE (line), line.product_id, line.quantity, line.unit_price, line.subtotal
        FROM (
            SELECT transaction_id, session_id, user_id, timestamp, total, {time("timestamp")} AS order_ts,
                   generate_subscripts(items, 1)::int AS line_no, unnest(items) AS line
            FROM {orders}
        )
    )"""


LATEST_ORDERS = """(
    SELECT * FROM shop_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY chunk_no DESC) = 1
)"""

LATEST_SESSIONS = """(
    SELECT * FROM shop_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY chunk_no DESC) = 1
)"""

CLEANED_ORDERS = "(SELECT * FROM shop_transactions WHERE total >= 0 AND len(items) > 0)"

VISIT_EVENTS = "(SELECT DISTINCT * FROM page_events WHERE session_id IS NOT NULL AND ts IS NOT NULL)"

PRODUCT_VIEWS = (
    "(SELECT user_id, unnest(viewed_products) AS product_id FROM shop_sessions)"
)

CATEGORY_LINES = f"""(
    SELECT l.*, c.name AS category_name
    FROM {lines()} l JOIN shop_products USING (product_id) JOIN shop_categories c USING (category_id)
)"""

BASKETS = f"(SELECT DISTINCT transaction_id, product_id FROM {lines()} WHERE total >= 0 AND product_id IS NOT NULL)"

BASKET_EDGES = f"""(
    SELECT a.product_id AS product_id, b.product_id AS partner, count(*) AS baskets
    FROM {BASKETS} a JOIN {BASKETS} b ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id
    GROUP BY ALL
)"""

PRODUCT_ACTIVITY = f"""(
    SELECT * FROM (
        SELECT unnest(viewed_products) AS product_id, {time("start_time")}::date AS day, 'view' AS kind
        FROM shop_sessions
        UNION ALL BY NAME
        SELECT unnest(map_keys(cart_contents)) AS product_id, {time("start_time")}::date AS day, 'cart' AS kind
        FROM shop_sessions
        UNION ALL BY NAME
        SELECT product_id, order_ts::date AS day, 'sale' AS kind, quantity, subtotal FROM {lines()}
    )
    WHERE product_id IS NOT NULL AND day IS NOT NULL
)"""
