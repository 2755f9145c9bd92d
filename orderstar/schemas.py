"""Declared schemas of the message log and the star tables.

Schemas are declared, never inferred: a message whose JSON does not fit is
classified by the decoder instead of changing a table's shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column length limits of the star tables (characters).
ID_MAX_CHARS = 50
NAME_MAX_CHARS = 100
REGION_MAX_CHARS = 50
CATEGORY_MAX_CHARS = 50

# The ten keys of an order message, in the order a producer writes them.
MESSAGE_KEYS = (
    "order_id",
    "order_timestamp",
    "customer_id",
    "customer_name",
    "customer_region",
    "product_id",
    "product_name",
    "category",
    "price",
    "quantity",
)

# Load stages a message can fail, in the order they are applied.
STAGE_DECODE = "decode"
STAGE_CUSTOMER = "customer"
STAGE_PRODUCT = "product"
STAGE_FACT = "fact"
STAGES = (STAGE_DECODE, STAGE_CUSTOMER, STAGE_PRODUCT, STAGE_FACT)

MESSAGE_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("arrival_ts", T.TimestampType(), False),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# A record of a topic with several partitions, as a Kafka source gives it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Arrival position (``seq``) in such a topic; positions compare field by field.
RECORD_POSITION = T.StructType(TOPIC_RECORD.fields[:3])

DECODED_ORDER = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_timestamp", T.TimestampNTZType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(18, 6)),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.DecimalType(10, 2)),
        T.StructField("failed_stage", T.StringType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_region", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_holiday", T.BooleanType()),
    ]
)

FACT_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_timestamp", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.DecimalType(10, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ORDER_LINE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.DecimalType(10, 2)),
    ]
)

# An order with all its lines, which arrive as separate messages.
ASSEMBLED_ORDER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ordered_at", T.TimestampNTZType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("repeated_lines", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("order_value", T.DecimalType(20, 2)),
        T.StructField("lines", T.ArrayType(ORDER_LINE)),
    ]
)

HOLIDAYS = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)

SALES_REPORT = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("customer_region", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("total_sales", T.DecimalType(20, 2)),
        T.StructField("average_order_value", T.DoubleType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_ORDERS.fields]
DIM_CUSTOMER_COLUMNS = [f.name for f in DIM_CUSTOMER.fields]
DIM_PRODUCT_COLUMNS = [f.name for f in DIM_PRODUCT.fields]
DIM_DATE_COLUMNS = [f.name for f in DIM_DATE.fields]
DECODED_COLUMNS = [f.name for f in DECODED_ORDER.fields]
