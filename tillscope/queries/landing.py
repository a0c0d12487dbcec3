"""Queries on the files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, map_keys, sort_array

from tillscope.functions.columns import count_elements, sum_elements
from tillscope.functions.money import cast_decimals_to_double
from tillscope.functions.shop import cart_units, device_type
from tillscope.jobs.intake import merge_profiles, quarantine_files
from tillscope.sources.landing import parse_landed_records
from tillscope.sources.scratch import create_scratch_folder
from tillscope.sources.tables import parquet_shop

_FILES = """(
    SELECT file_path, landed_at, entity,
           if(len([r FOR r IN parsed IF json_type(r) = 'OBJECT']) = len(parsed), parsed, NULL) AS records
    FROM (
        SELECT *, string_split(file_path, '/')[-1] AS name,
               CASE WHEN name IN ('users.json', 'products.json', 'categories.json', 'transactions.json')
                    THEN name[:-6] WHEN starts_with(name, 'sessions_') AND ends_with(name, '.json')
                    THEN 'sessions' END AS entity,
               CASE WHEN json_valid(content) THEN content::json END AS document,
               CASE WHEN json_type(document) = 'ARRAY' THEN document -> '$[*]' END AS parsed
        FROM export_files
    )
)"""


def _records_sql(entity: str) -> str:
    return f"""(
        SELECT file_path, landed_at, generate_subscripts(records, 1) AS position, unnest(records) AS r
        FROM {_FILES} WHERE entity = '{entity}'
    )"""


def _amount_sql(field: str) -> str:
    return f"round(try_cast(r ->> '{field}' AS decimal(38, 20)), 2)::double AS {field}"


def _json_sum_sql(path: str) -> str:
    return f"coalesce(list_sum(try_cast(r ->> '{path}' AS bigint[])), 0)::bigint"


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity, parse status and record count of each landed file."""
    files_df = parquet_shop(spark, data_dir).export_files
    return quarantine_files(files_df, create_scratch_folder(spark, "landing"))[
        "file_audit"
    ]


EXPORT_FILE_AUDIT_SQL = f"""
    SELECT file_path, entity,
           CASE WHEN entity IS NULL THEN 'ignored' WHEN records IS NULL THEN 'malformed'
                WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
           CASE WHEN entity IS NOT NULL THEN len(records) END AS record_count
    FROM {_FILES}
"""


def read_entity_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid order files in the landing zone into a typed DataFrame."""
    return cast_decimals_to_double(
        parse_landed_records(
            parquet_shop(spark, data_dir).export_files, "transactions"
        ).select(
            "file_path",
            "transaction_id",
            "session_id",
            "user_id",
            "timestamp",
            count_elements("items").alias("item_count"),
            sum_elements("items.quantity").alias("units"),
            "subtotal",
            "discount",
            "total",
            "payment_method",
            "status",
        )
    )


READ_ENTITY_JSON_SQL = f"""
    SELECT file_path, r ->> 'transaction_id' AS transaction_id, r ->> 'session_id' AS session_id,
           r ->> 'user_id' AS user_id, r ->> 'timestamp' AS timestamp,
           coalesce(json_array_length(r, 'items'), 0)::int AS item_count,
           {_json_sum_sql("$.items[*].quantity")} AS units,
           {_amount_sql("subtotal")}, {_amount_sql("discount")}, {_amount_sql("total")},
           r ->> 'payment_method' AS payment_method, r ->> 'status' AS status
    FROM {_records_sql("transactions")}
"""


def read_session_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid session chunk files in the landing zone into a typed DataFrame."""
    return parse_landed_records(
        parquet_shop(spark, data_dir).export_files, "sessions"
    ).select(
        "file_path",
        "session_id",
        "user_id",
        "start_time",
        "duration_seconds",
        "geo_data.city",
        device_type(),
        count_elements("page_views").alias("page_count"),
        concat_ws(",", sort_array(map_keys("cart_contents"))).alias("cart_products"),
        cart_units().alias("cart_units"),
        "conversion_status",
    )


READ_SESSION_CHUNKS_SQL = f"""
    SELECT file_path, r ->> 'session_id' AS session_id, r ->> 'user_id' AS user_id,
           r ->> 'start_time' AS start_time, try_cast(r ->> 'duration_seconds' AS bigint) AS duration_seconds,
           r ->> '$.geo_data.city' AS city, r ->> '$.device_profile.type' AS device_type,
           coalesce(json_array_length(r, 'page_views'), 0)::int AS page_count,
           coalesce(array_to_string(list_sort(json_keys(r, 'cart_contents')), ','), '') AS cart_products,
           {_json_sum_sql("$.cart_contents.*.quantity")} AS cart_units, r ->> 'conversion_status' AS conversion_status
    FROM {_records_sql("sessions")}
"""


def merge_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed user profiles into the users table and return the result."""
    shop = parquet_shop(spark, data_dir)
    merged_df = merge_profiles(
        shop.users, shop.export_files, create_scratch_folder(spark, "profiles")
    )
    return merged_df.select(
        "user_id", "geo_data.*", "registration_date", "last_active", "origin"
    )


MERGE_USER_PROFILES_SQL = f"""
    WITH updates AS (
        SELECT r ->> 'user_id' AS user_id, r ->> '$.geo_data.city' AS city, r ->> '$.geo_data.state' AS state,
               r ->> '$.geo_data.country' AS country, r ->> 'registration_date' AS registration_date,
               r ->> 'last_active' AS last_active
        FROM {_records_sql("users")} WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY landed_at DESC, file_path DESC, position DESC) = 1
    )
    SELECT *, if(user_id IN (SELECT user_id FROM shop_users), 'updated', 'inserted') AS origin FROM updates
    UNION ALL
    SELECT user_id, geo_data.*, registration_date, last_active, 'kept'
    FROM shop_users ANTI JOIN updates USING (user_id)
"""
