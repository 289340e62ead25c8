"""Declared schemas of the shop's raw tables and of the tables the jobs write.

Reading with a declared schema keeps every job independent of whatever a writer
happened to infer, and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOP_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_path", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_rating", T.DoubleType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]
)

SESSION_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("offered_discount", T.IntegerType()),
        T.StructField("purchase_id", T.LongType()),
    ]
)

REC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("category_path", T.StringType()),
        T.StructField("model", T.StringType()),
    ]
)

SERVED_LISTS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("served_at", T.TimestampNTZType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("recommendations", T.ArrayType(T.LongType())),
    ]
)

EVENT_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])

POPULARITY_MODEL = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("recommendations", T.ArrayType(T.LongType())),
    ]
)

EVENT_COLUMNS = [f.name for f in SESSION_EVENTS.fields]
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

TABLE_SCHEMAS = {
    "shop_users": SHOP_USERS,
    "catalog": CATALOG,
    "session_events": SESSION_EVENTS,
    "rec_requests": REC_REQUESTS,
    "served_lists": SERVED_LISTS,
    "event_lines": EVENT_LINES,
}
