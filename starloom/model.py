"""Schemas of the marketplace's source extracts and warehouse tables.

Customers buy handmade products from craftsmen. An order is one purchase of one product; it has no
quantity, so its value is the product's price.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from starloom.table import Partitioning, Table, column

BIGINT = LongType()
DATE = DateType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
# Scale 3 is needed to hold 10% of a two-decimal amount exactly.
MONEY_SHARE = DecimalType(26, 3)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

CRAFTSMAN_ID = column("craftsman_id", BIGINT)
PRODUCT_ID = column("product_id", BIGINT)
CUSTOMER_ID = column("customer_id", BIGINT)

ORDER = (
    column("order_id", BIGINT),
    column("order_created_date", DATE),
    column("order_completion_date", DATE),
    column("order_status", TEXT),
)
CRAFTSMAN = (
    CRAFTSMAN_ID,
    column("craftsman_name", TEXT),
    column("craftsman_address", TEXT),
    column("craftsman_birthday", DATE),
    column("craftsman_email", TEXT),
)
PRODUCT = (
    PRODUCT_ID,
    column("product_name", TEXT),
    column("product_description", TEXT),
    column("product_type", TEXT),
    column("product_price", MONEY),
)
CUSTOMER = (
    CUSTOMER_ID,
    column("customer_name", TEXT),
    column("customer_address", TEXT),
    column("customer_birthday", DATE),
    column("customer_email", TEXT),
)

# Source extracts have no constraints: every column is nullable and rows may be duplicated.
SRC1_ORDERS = Table("src1_orders_wide", (*ORDER, *CRAFTSMAN, *PRODUCT, *CUSTOMER))
SRC2_ORDERS = Table(
    "src2_orders_customers", (*ORDER, CRAFTSMAN_ID, PRODUCT_ID, *CUSTOMER)
)
SRC2_LISTINGS = Table("src2_masters_products", (*CRAFTSMAN, *PRODUCT))
SRC3_ORDERS = Table("src3_orders", (*ORDER, CRAFTSMAN_ID, *PRODUCT, CUSTOMER_ID))
SRC3_CRAFTSMEN = Table("src3_craftsmen", CRAFTSMAN)
SRC3_CUSTOMERS = Table("src3_customers", CUSTOMER)
EXT_ORDERS = Table("ext_products_orders", (*ORDER, *CRAFTSMAN, *PRODUCT, CUSTOMER_ID))
EXT_CUSTOMERS = Table("ext_customers", CUSTOMER)

# The canonical schema that every source is conformed to.
ORDER_RECORDS = Table("order_records", (*ORDER, *CRAFTSMAN, *PRODUCT, *CUSTOMER))

# Change feed from all sources. Each message is a point-in-time version of an order record, and a
# delivery is a batch of rows that arrived together.
UPDATED_AT = column(
    "updated_at", TIMESTAMP, "When the source wrote this version, in UTC"
)
ORDER_FEED = Table(
    "order_feed",
    (
        *ORDER_RECORDS.fields,
        column("source", TEXT),
        UPDATED_AT,
        column("delivered_at", TIMESTAMP),
    ),
)

_AUDIT_FIELDS = (
    column(
        "load_dttm", TIMESTAMP, "When the row was last written, in UTC", required=True
    ),
    column(
        "load_id", BIGINT, "The load that last wrote the row; null for adopted rows"
    ),
)


def _surrogate_key(name: str) -> StructField:
    return column(
        name, BIGINT, "Generated by the warehouse; not a source id", required=True
    )


D_CRAFTSMAN = Table(
    "d_craftsman",
    (_surrogate_key("craftsman_id"), *CRAFTSMAN[1:], *_AUDIT_FIELDS),
    id_column="craftsman_id",
    natural_key=("craftsman_name", "craftsman_email"),
    attributes=("craftsman_address", "craftsman_birthday"),
)
D_PRODUCT = Table(
    "d_product",
    (_surrogate_key("product_id"), *PRODUCT[1:], *_AUDIT_FIELDS),
    id_column="product_id",
    natural_key=("product_name", "product_description", "product_price"),
    attributes=("product_type",),
)
D_CUSTOMER = Table(
    "d_customer",
    (_surrogate_key("customer_id"), *CUSTOMER[1:], *_AUDIT_FIELDS),
    id_column="customer_id",
    natural_key=("customer_name", "customer_email"),
    attributes=("customer_address", "customer_birthday"),
)
F_ORDER = Table(
    "f_order",
    (
        *map(_surrogate_key, ("order_id", "product_id", "craftsman_id", "customer_id")),
        *ORDER[1:],
        *_AUDIT_FIELDS,
    ),
    id_column="order_id",
    natural_key=("product_id", "craftsman_id", "customer_id", "order_created_date"),
    attributes=("order_completion_date", "order_status"),
    # The created date is part of the key, so an update never moves a fact to another partition.
    partitioning=Partitioning(
        "month", "coalesce(date_format(order_created_date, 'yyyy-MM'), 'undated')"
    ),
)

# Change log for repairs, which reassign and delete facts. Regular loads are tracked by the audit
# columns of the rows they write.
REVISIONS = Table(
    "revisions",
    (
        column(
            "craftsman_id", BIGINT, "The seller of an order that was moved or removed"
        ),
        column("customer_id", BIGINT, "Its buyer"),
        column("order_created_date", DATE, "The day it was created"),
        column("load_dttm", TIMESTAMP, "When that was done, in UTC"),
    ),
)

DIMENSIONS = {"craftsman": D_CRAFTSMAN, "product": D_PRODUCT, "customer": D_CUSTOMER}
WAREHOUSE_TABLES = (*DIMENSIONS.values(), F_ORDER)
MEMBER_IDS = tuple(dimension.id_column for dimension in DIMENSIONS.values())

# Natural key columns that identify an order before surrogate keys are assigned.
MEMBER_KEYS = (
    *D_CRAFTSMAN.natural_key,
    *D_CUSTOMER.natural_key,
    *D_PRODUCT.natural_key,
)
ORDER_KEY = (*MEMBER_KEYS, "order_created_date")
