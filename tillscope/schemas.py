"""Explicit schemas for the shop's raw data.

Schema inference is avoided because it requires an extra pass over the input, reads monetary amounts as
floating point, and infers a cart as a struct with one field per product.

Timestamps are ISO-8601 strings, as in the source data. ``chunk_no`` is the sequence number of the batch
that delivered a session or an order, and is null for files that omit it.
"""

MONEY = "decimal(18,2)"

DEVICE_PROFILE = "struct<type: string, os: string, browser: string>"
CART = f"map<string, struct<quantity: bigint, price: {MONEY}>>"

CATEGORIES = """
    category_id string, name string,
    subcategories array<struct<subcategory_id: string, name: string, profit_margin: double>>
"""

PRODUCTS = f"""
    product_id string, name string, category_id string, subcategory_id string,
    base_price {MONEY}, current_stock bigint, is_active boolean,
    price_history array<struct<price: {MONEY}, date: string>>, creation_date string
"""

USERS = """
    user_id string, geo_data struct<city: string, state: string, country: string>,
    registration_date string, last_active string
"""

SESSIONS = f"""
    session_id string, user_id string, start_time string, end_time string, duration_seconds bigint,
    geo_data struct<city: string, state: string, country: string, ip_address: string>,
    device_profile {DEVICE_PROFILE}, viewed_products array<string>,
    page_views array<struct<
        timestamp: string, page_type: string, product_id: string, category_id: string, view_duration: bigint
    >>,
    cart_contents {CART}, conversion_status string, referrer string, chunk_no int
"""

TRANSACTIONS = f"""
    transaction_id string, session_id string, user_id string, timestamp string,
    items array<struct<product_id: string, quantity: bigint, unit_price: {MONEY}, subtotal: {MONEY}>>,
    subtotal {MONEY}, discount {MONEY}, total {MONEY}, payment_method string, status string, chunk_no int
"""

PAGE_EVENTS = f"""
    event_id bigint, session_id string, user_id string, ts timestamp_ntz, page_type string,
    product_id string, category_id string, cart_quantity bigint, paid boolean,
    device_profile {DEVICE_PROFILE}, referrer string, ip_address string
"""

EXPORT_FILES = "file_path string, landed_at timestamp_ntz, content string"

SCHEMAS = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "users": USERS,
    "transactions": TRANSACTIONS,
    "sessions": SESSIONS,
    "page_events": PAGE_EVENTS,
    "export_files": EXPORT_FILES,
}

# Key column for each of the five entities that the shop exchanges as JSON.
ENTITY_IDS = {
    "categories": "category_id",
    "products": "product_id",
    "users": "user_id",
    "transactions": "transaction_id",
    "sessions": "session_id",
}

# Event time column for each entity that arrives in batches.
ENTITY_TIMES = {"transactions": "timestamp", "sessions": "start_time"}
