"""Schemas and batch and streaming readers for the raw marketplace tables.

The export enforces no constraints: any column may be null, rows and keys may be duplicated, and foreign keys may be
orphaned.
"""

from pyspark.sql import DataFrame, SparkSession

_ORDER_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": "string",
    "order_approved_at": "timestamp_ntz",
    "order_delivered_carrier_date": "timestamp_ntz",
    "order_delivered_customer_date": "string",
    "order_estimated_delivery_date": "string",
}

# Column names and types for each table, in schema order.
COLUMNS = {
    "raw_orders": _ORDER_COLUMNS,
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "string",
        "freight_value": "string",
    },
    "raw_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "string",
    },
    "raw_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "string",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "raw_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "raw_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_photos_qty": "int",
        "product_weight_g": "string",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "raw_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "raw_geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "raw_category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "raw_order_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **_ORDER_COLUMNS,
    },
    "landing_files": {
        "file_name": "string",
        "source_name": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
}

# The nine sources in a full export. Each maps to a ``raw_<source>`` table, e.g. ``orders`` to ``raw_orders``.
EXPORT_SOURCES = (
    "orders",
    "order_items",
    "payments",
    "reviews",
    "customers",
    "products",
    "sellers",
    "geolocation",
    "category_translation",
)

# Column names for each source that can be delivered as a CSV file.
SOURCE_COLUMNS = {
    table.removeprefix("raw_"): list(columns)
    for table, columns in COLUMNS.items()
    if "raw_" in table
}

# String columns that the silver layer parses, with their target types.
PARSED_COLUMNS = {
    "orders": {
        "order_purchase_timestamp": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "order_items": {"price": "double", "freight_value": "double"},
    "payments": {"payment_value": "double"},
    "reviews": {"review_score": "int"},
    "products": {"product_weight_g": "double"},
}

# Limits the input size of each micro-batch when a stream is catching up on a backlog.
MAX_BYTES_PER_BATCH = 64 * 1024**3


def get_schema_ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, either a single file or a directory of part files."""
    return spark.read.schema(get_schema_ddl(table)).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_raw(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``<input_dir>/<table>``."""
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(f"{input_dir}/{table}")
