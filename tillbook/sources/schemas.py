"""Declared schemas of the input tables. Primary keys are unique and non-null; all other columns are nullable."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID_TYPE = LongType()
TEXT_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()
MONEY_TYPE = DecimalType(19, 4)
PERCENT_TYPE = DecimalType(10, 4)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and optional primary key."""

    schema: StructType
    key: str | None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _table(key: str | None = None, **columns: DataType) -> TableSpec:
    return TableSpec(
        StructType(
            [StructField(name, data_type) for name, data_type in columns.items()]
        ),
        key,
    )


_ORDER_COLUMN_TYPES = dict(
    order_id=ID_TYPE,
    customer_id=ID_TYPE,
    salesperson_id=ID_TYPE,
    territory_id=ID_TYPE,
    order_ts=TIMESTAMP_TYPE,
    total_due=MONEY_TYPE,
)

SNAPSHOT_TABLES = {
    "individuals": _table("customer_id", customer_id=ID_TYPE, contact_id=ID_TYPE),
    "contacts": _table(
        "contact_id",
        contact_id=ID_TYPE,
        title=TEXT_TYPE,
        first_name=TEXT_TYPE,
        last_name=TEXT_TYPE,
        email_address=TEXT_TYPE,
        phone=TEXT_TYPE,
    ),
    "customers": _table(
        "customer_id",
        customer_id=ID_TYPE,
        account_number=TEXT_TYPE,
        customer_type=TEXT_TYPE,
    ),
    "customer_addresses": _table(customer_id=ID_TYPE, address_id=ID_TYPE),
    "addresses": _table(
        "address_id",
        address_id=ID_TYPE,
        address_line1=TEXT_TYPE,
        address_line2=TEXT_TYPE,
        city=TEXT_TYPE,
        province_id=ID_TYPE,
    ),
    "provinces": _table(
        "province_id",
        province_id=ID_TYPE,
        province_name=TEXT_TYPE,
        country_code=TEXT_TYPE,
        territory_id=ID_TYPE,
    ),
    "territories": _table(
        "territory_id",
        territory_id=ID_TYPE,
        territory_name=TEXT_TYPE,
        country_code=TEXT_TYPE,
    ),
    "sales_orders": _table("order_id", **_ORDER_COLUMN_TYPES),
    "tax_rates": _table(province_id=ID_TYPE, tax_rate=PERCENT_TYPE),
}

FEED_TABLES = {
    "order_changes": _table(
        change_id=ID_TYPE,
        change_type=TEXT_TYPE,
        changed_ts=TIMESTAMP_TYPE,
        received_ts=TIMESTAMP_TYPE,
        **_ORDER_COLUMN_TYPES
    ),
    "order_export": _table(
        "line_id", line_id=ID_TYPE, file_name=TEXT_TYPE, raw_line=TEXT_TYPE
    ),
}

REVIEW_TABLES = {
    "match_reviews": _table(
        "review_id",
        review_id=ID_TYPE,
        customer_id_a=ID_TYPE,
        customer_id_b=ID_TYPE,
        same_person=BooleanType(),
    ),
}

TABLES = {**SNAPSHOT_TABLES, **FEED_TABLES, **REVIEW_TABLES}

# Tables that the customer reports depend on.
CUSTOMER_TABLES = [name for name in SNAPSHOT_TABLES if name != "tax_rates"]

ORDER_COLUMNS = list(_ORDER_COLUMN_TYPES)
