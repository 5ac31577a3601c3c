"""Canonical schemas of every table and stream the engine touches.

One transaction event is one product line (there is no basket id). Its eleven
fields are declared once here and reused by every reader, so no schema is ever
inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
ROLLUP_MONEY = T.DecimalType(20, 2)
SUM_MONEY = T.DecimalType(38, 2)

# Enum domains of a valid transaction, in their declared order.
CATEGORIES = ("dairy", "yogurt", "drinking_yogurt", "juice", "condensed_milk")
REGIONS = ("HN", "HCM", "DN", "CT", "HP", "BD")
STORE_TYPES = ("supermarket", "convenience", "wet_market", "mini_mart")

ENUM_DOMAINS = {
    "category": CATEGORIES,
    "region": REGIONS,
    "store_type": STORE_TYPES,
}

TEXT_FIELDS = (
    "transaction_id",
    "pos_id",
    "product_id",
    "product_name",
    "category",
    "region",
    "store_type",
)
MONEY_FIELDS = ("unit_price", "total_amount")

# The eleven transaction fields in wire order.
TX_COLUMNS = (
    "transaction_id",
    "pos_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "region",
    "store_type",
    "timestamp",
)


def _tx_fields(money: T.DataType) -> list[T.StructField]:
    types = {
        "quantity": T.IntegerType(),
        "unit_price": money,
        "total_amount": money,
        "timestamp": T.TimestampType(),
    }
    return [T.StructField(name, types.get(name, T.StringType())) for name in TX_COLUMNS]


# Transactions with money as exact decimals (hot tier, conformed cold tier).
TX = T.StructType(_tx_fields(MONEY))
# Transactions with money as doubles (archive, cold tier as stored).
TX_DOUBLE = T.StructType(_tx_fields(T.DoubleType()))

HOT = T.StructType(TX.fields + [T.StructField("insert_time", T.TimestampType())])

HISTORY = T.StructType(
    TX_DOUBLE.fields
    + [
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY.fields)

MESSAGES = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("raw", T.StringType()),
    ]
)

HOURLY_PARTIALS = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("revenue", ROLLUP_MONEY),
        T.StructField("units_sold", T.LongType()),
        T.StructField("tx_count", T.LongType()),
    ]
)

PRODUCT_PARTIALS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("revenue", ROLLUP_MONEY),
        T.StructField("units_sold", T.LongType()),
        T.StructField("tx_count", T.LongType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("min_price", T.LongType()),
        T.StructField("max_price", T.LongType()),
    ]
)

SALE_REQUESTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("pos_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

CONSUMER_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "pos_messages": MESSAGES,
    "pos_hot": HOT,
    "pos_history": HISTORY,
    "hourly_partials": HOURLY_PARTIALS,
    "product_partials": PRODUCT_PARTIALS,
    "product_catalog": CATALOG,
    "sale_requests": SALE_REQUESTS,
    "consumer_commits": CONSUMER_COMMITS,
}

# The wire envelope's constant "schema" member, as the producer sends it:
# a struct named pos_transaction listing the eleven fields in order, none
# optional, with the timestamp carried as epoch milliseconds.
ENVELOPE_SCHEMA_JSON = (
    '{"type": "struct", "fields": ['
    '{"field": "transaction_id", "type": "string", "optional": false}, '
    '{"field": "pos_id", "type": "string", "optional": false}, '
    '{"field": "product_id", "type": "string", "optional": false}, '
    '{"field": "product_name", "type": "string", "optional": false}, '
    '{"field": "category", "type": "string", "optional": false}, '
    '{"field": "quantity", "type": "int32", "optional": false}, '
    '{"field": "unit_price", "type": "double", "optional": false}, '
    '{"field": "total_amount", "type": "double", "optional": false}, '
    '{"field": "region", "type": "string", "optional": false}, '
    '{"field": "store_type", "type": "string", "optional": false}, '
    '{"field": "timestamp", "type": "int64", "optional": false, '
    '"name": "org.apache.kafka.connect.data.Timestamp"}'
    '], "optional": false, "name": "pos_transaction"}'
)
