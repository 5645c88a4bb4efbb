"""Schemas and allowed column values for the store's data."""

from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Page event schema. Field order matches the event files.
EVENT_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("user_id", StringType())
    .add("sequence_number", IntegerType())
    .add("session_id", StringType())
    .add("created_at", TimestampType())
    .add("ip_address", StringType())
    .add("city", StringType())
    .add("state", StringType())
    .add("postal_code", StringType())
    .add("browser", StringType())
    .add("traffic_source", StringType())
    .add("uri", StringType())
    .add("event_type", StringType())
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# Deduplication key: rows that match on these columns are the same event.
EVENT_KEY = ("id", "user_id")

# Event schema plus the date of the daily batch that the event arrived in.
DELIVERED_EVENT_SCHEMA = StructType(list(EVENT_SCHEMA)).add("batch_date", DateType())

# Order item schema, one row per unit sold. Field order matches the order-item extracts.
ORDER_ITEM_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("order_id", LongType())
    .add("user_id", LongType())
    .add("product_id", LongType())
    .add("inventory_item_id", LongType())
    .add("status", StringType())
    .add("created_at", TimestampType())
    .add("shipped_at", TimestampType())
    .add("delivered_at", TimestampType())
    .add("returned_at", TimestampType())
    .add("sale_price", FloatType())
)

# Order schema. A null timestamp means that the stage has not been reached.
ORDER = (
    StructType()
    .add("order_id", LongType())
    .add("user_id", LongType())
    .add("status", StringType())
    .add("gender", StringType())
    .add("created_at", TimestampType())
    .add("returned_at", TimestampType())
    .add("shipped_at", TimestampType())
    .add("delivered_at", TimestampType())
    .add("num_of_item", IntegerType())
)

# Order change log schema: the order's state after the change, plus the change id and timestamp.
ORDER_CHANGE_SCHEMA = (
    StructType(list(ORDER))
    .add("change_id", LongType())
    .add("changed_at", TimestampType())
)

# Allowed categorical values for cleaned events. Matching is case- and whitespace-sensitive.
TRAFFIC_SOURCES = ("Organic", "YouTube", "Email", "Adwords", "Facebook")
EVENT_TYPES = ("cancel", "purchase", "cart", "department", "home", "product")
ALLOWED_EVENT_VALUES = {"traffic_source": TRAFFIC_SOURCES, "event_type": EVENT_TYPES}

# Order lifecycle stages, earliest first. Each has a timestamp column named <stage>_at.
ORDER_STAGES = ("created", "shipped", "delivered", "returned")
ORDER_STATUSES = ("Placed", "Shipped", "Delivered", "Returned", "Cancelled")
GENDERS = ("F", "M")

# The house brand, used to fill missing text values in the product catalogue.
FALLBACK_BRAND = "Suli"
