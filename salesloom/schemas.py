"""Table layouts shared by readers, models and writers."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns every CSV feed file must carry, in the order the landing
# check reports them when missing.
FEED_REQUIRED_COLUMNS = [
    "transaction_id",
    "reseller_id",
    "product_name",
    "quantity",
    "total_amount",
    "order_method",
    "customer_id",
    "city",
    "transaction_date",
]

# Optional feed columns that are loaded when a file's header has them.
FEED_OPTIONAL_COLUMNS = ["customer_first_name", "customer_last_name"]

# Feed columns stored as text and limited to 255 characters by the table.
FEED_TEXT_COLUMNS = [
    "product_name",
    "order_method",
    "city",
    "customer_first_name",
    "customer_last_name",
]
MAX_TEXT_LENGTH = 255

# Amounts must stay below this bound to fit numeric(12, 2).
AMOUNT_LIMIT = 10**10

# The 41 columns of the wide postcode file, in file order.
POSTCODE_COLUMNS = [
    "id", "postcode", "locality", "state", "long", "lat", "dc", "type",
    "status", "sa3", "sa3name", "sa4", "sa4name", "region", "Lat_precise",
    "Long_precise", "SA1_CODE_2021", "SA1_NAME_2021", "SA2_CODE_2021",
    "SA2_NAME_2021", "SA3_CODE_2021", "SA3_NAME_2021", "SA4_CODE_2021",
    "SA4_NAME_2021", "RA_2011", "RA_2016", "RA_2021", "RA_2021_NAME",
    "MMM_2015", "MMM_2019", "ced", "altitude", "chargezone", "phn_code",
    "phn_name", "lgaregion", "lgacode", "electorate", "electoraterating",
    "sed_code", "sed_name",
]

POSTCODE_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in POSTCODE_COLUMNS]
)

# A landed file: where it sits, when it arrived and its whole text.
FEED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("content", T.StringType(), False),
    ]
)

# XML feed record as read: everything as text, so typing is explicit.
XML_TRANSACTION_TEXT = T.StructType(
    [
        T.StructField("_date", T.StringType()),
        T.StructField("_resellerId", T.StringType()),
        T.StructField("transactionId", T.StringType()),
        T.StructField("productName", T.StringType()),
        T.StructField("orderMethod", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("totalAmount", T.StringType()),
        T.StructField(
            "customer", T.StructType([T.StructField("customer_id", T.StringType())])
        ),
        T.StructField("createDate", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

XML_CORRUPT_COLUMN = "_corrupt_record"

XML_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("transaction", T.ArrayType(XML_TRANSACTION_TEXT)),
        T.StructField(XML_CORRUPT_COLUMN, T.StringType()),
    ]
)

# Operational tables as the loaders store them.
TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("order_method_id", T.IntegerType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("load_timestamp", T.TimestampType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)

RESELLERS_SCHEMA = T.StructType(
    [
        T.StructField("reseller_id", T.LongType()),
        T.StructField("reseller_name", T.StringType()),
        T.StructField("commission_pct", T.DecimalType(5, 4)),
    ]
)

ORDER_METHODS_SCHEMA = T.StructType(
    [
        T.StructField("order_method_id", T.IntegerType()),
        T.StructField("order_method_name", T.StringType()),
    ]
)

OPERATIONAL_SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "resellers": RESELLERS_SCHEMA,
    "order_methods": ORDER_METHODS_SCHEMA,
}

# Typed CSV feed rows as the CSV sales table stores them.
RESELLERSCSV_COLUMNS = [
    "reseller_id",
    "transaction_id",
    "product_name",
    "quantity",
    "total_amount",
    "order_method",
    "customer_id",
    "customer_first_name",
    "customer_last_name",
    "city",
    "transaction_date",
    "imported_file",
    "load_timestamp",
]

XML_EXTRACT_COLUMNS = [
    "reseller_id",
    "transaction_id",
    "customer_id",
    "product_name",
    "order_method_id",
    "quantity",
    "total_amount",
    "city",
    "transaction_date",
    "create_date",
    "imported_file",
]
