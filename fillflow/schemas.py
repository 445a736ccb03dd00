"""Column names and types shared by every stage."""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 8)
MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)

# The seven fill fields as the broker names them, and the names we give them.
RAW_FIELDS = ["timeStamp", "contractName", "action", "lots", "price", "pl", "fees"]
FILL_NAMES = ["Timestamp", "Contract", "Side", "Volume", "Price", "PnL", "Fees"]

# Fills after normalisation: one row per execution, no key.
FILLS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("Timestamp", T.TimestampNTZType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("Side", T.StringType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Price", PRICE),
        T.StructField("PnL", MONEY),
        T.StructField("Fees", MONEY),
    ]
)
FILL_COLUMNS = FILLS.fieldNames()

# Merged fills: unique on MERGE_KEY; Price comes before Volume.
MERGE_KEY = ["account_id", "Timestamp", "Contract", "Side", "Price"]
MERGED = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("Timestamp", T.TimestampNTZType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("Side", T.StringType()),
        T.StructField("Price", PRICE),
        T.StructField("Volume", T.LongType()),
        T.StructField("PnL", MONEY),
        T.StructField("Fees", MONEY),
        T.StructField("date", T.DateType()),
    ]
)
MERGED_COLUMNS = MERGED.fieldNames()

# Round trips, one row per closed flat-to-flat run of an account-day.
TRIP_FIELDS = [
    "Contract",
    "Type",
    "EnteredAt",
    "ExitedAt",
    "Size",
    "EntryPrice",
    "ExitPrice",
    "PnL",
]
ROUND_TRIP_COLUMNS = ["account_id", "date", "trip", *TRIP_FIELDS]
ROUND_TRIPS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("trip", T.LongType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("EnteredAt", T.StringType()),
        T.StructField("ExitedAt", T.StringType()),
        T.StructField("Size", T.LongType()),
        T.StructField("EntryPrice", T.DoubleType()),
        T.StructField("ExitPrice", T.DoubleType()),
        T.StructField("PnL", T.DoubleType()),
    ]
)

# One stored page answer. Fill fields are decoded as text, because a JSON
# number such as 2.0 or a quoted "3" would otherwise silently become null.
RAW_FILL = T.StructType([T.StructField(name, T.StringType()) for name in RAW_FIELDS])
PAGE_BODY = T.StructType(
    [
        T.StructField(
            "account",
            T.StructType(
                [
                    T.StructField("trades", T.ArrayType(RAW_FILL)),
                    T.StructField(
                        "tradesPagination",
                        T.StructType([T.StructField("totalPages", T.StringType())]),
                    ),
                ]
            ),
        ),
        T.StructField("_corrupt", T.StringType()),
    ]
)

# Fill records as delivered in bulk: every field raw text.
FILL_RECORD_COLUMNS = [
    "record_id",
    "account_id",
    "timeStamp",
    "contractName",
    "action",
    "lots",
    "price",
    "pl",
    "fees",
    "received_at",
    "extra",
]
