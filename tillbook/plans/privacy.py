"""Purge the PII of individuals whose retention period has expired."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.profiles import buyers
from tillbook.session import run_concurrently
from tillbook.sources.dataset import SalesData, SalesDataSource, load, table_path
from tillbook.sources.schemas import TABLES
from tillbook.storage.scratch import materialize, resolve_output_folder

RETENTION_DAYS = 1095

PERSONAL_FIELDS = {
    "contacts": ("title", "first_name", "last_name", "email_address", "phone"),
    "addresses": ("address_line1", "address_line2", "city"),
}
# Maps each PII table to the table that links its records to customers.
_USED_THROUGH = {"contacts": "individuals", "addresses": "customer_addresses"}


class PurgeMismatch(RuntimeError):
    """A purged copy was not published because it retained erased PII or differed from its input in other ways."""


def _get_erasable_keys(
    links: DataFrame, key: str, expired_customers: DataFrame
) -> DataFrame:
    """Return the keys of records referenced by at least one customer, and only by expired customers."""
    flagged_links = skew_aware_join(
        links.dropna(), expired_customers, "customer_id", "left", spread_by=key
    )
    return (
        flagged_links.groupBy(key)
        .agg(F.bool_and(F.col("is_expired").isNotNull()).alias("erased"))
        .filter("erased")
    )


def _with_erased_flag(
    records: DataFrame, erasable_keys: DataFrame, key: str
) -> DataFrame:
    return records.join(erasable_keys, key, "left").fillna({"erased": False})


def _count_non_null_pii_fields(table: str) -> Column:
    return F.size(F.array_compact(F.array(*PERSONAL_FIELDS[table]))).cast("long")


def validate_purged_table(
    table: str, input_df: DataFrame, purged_df: DataFrame
) -> None:
    """Check that row counts and checksums of retained values match, and that erased rows contain no PII.

    Both DataFrames must have the ``erased`` flag column.
    """
    columns = TABLES[table].columns
    is_erased = F.col("erased")
    non_pii_columns = [name for name in columns if name not in PERSONAL_FIELDS[table]]
    retained_json = F.when(is_erased, F.to_json(F.struct(*non_pii_columns))).otherwise(
        F.to_json(F.struct(*columns))
    )
    control_totals = [
        F.count("*"),
        F.sum(F.xxhash64(retained_json).cast("decimal(38,0)")),
    ]
    unpurged_count = F.count_if(is_erased & (_count_non_null_pii_fields(table) > 0))
    if tuple(purged_df.agg(*control_totals, unpurged_count).first()) != (
        *input_df.agg(*control_totals).first(),
        0,
    ):
        raise PurgeMismatch(
            f"the purged copy of {table} has lost a row, changed a value or kept an erased one"
        )


def personal_data_purge(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write purged copies of ``contacts`` and ``addresses`` to ``purged``, and return an audit row per stored record.

    An individual expires ``retention_days`` after their last dated order, as of the latest order of any individual.
    A record's PII fields are set to null if every customer referencing it has expired. The input is not modified, and
    the two copies are validated and then published together. Earlier copies may still contain the erased PII, so a
    retention job must clear the ``replaced_paths`` of that folder.
    """
    data = load(spark, source)
    folder = resolve_output_folder(spark, output) / "purged"
    has_expired = days_between("last_order_ts", "as_of_ts") >= retention_days
    expired_customers = materialize(
        buyers(data)
        .filter(has_expired)
        .select("customer_id", F.lit(True).alias("is_expired"))
    )
    erasable_keys = {
        table: materialize(
            _get_erasable_keys(
                data.table(link_table), TABLES[table].key, expired_customers
            )
        )
        for table, link_table in _USED_THROUGH.items()
    }

    def get_flagged_table(dataset: SalesData, table: str) -> DataFrame:
        return _with_erased_flag(
            dataset.table(table), erasable_keys[table], TABLES[table].key
        )

    def write_purged_table(path: str, table: str) -> None:
        input_df = get_flagged_table(data, table)
        purged_df = input_df.withColumns(
            {
                name: F.when(~F.col("erased"), F.col(name))
                for name in PERSONAL_FIELDS[table]
            }
        )
        purged_df.drop("erased").write.parquet(table_path(path, table))
        validate_purged_table(
            table,
            input_df,
            get_flagged_table(SalesData.from_parquet(spark, path), table),
        )

    def build_audit_rows(table: str) -> DataFrame:
        return get_flagged_table(
            SalesData.from_parquet(spark, folder.path), table
        ).select(
            F.lit(table).alias("table_name"),
            F.col(TABLES[table].key).alias("record_id"),
            "erased",
            _count_non_null_pii_fields(table).alias("filled_fields"),
        )

    folder.publish(
        lambda path: run_concurrently(
            spark, lambda table: write_purged_table(path, table), PERSONAL_FIELDS
        )
    )
    return reduce(DataFrame.unionByName, map(build_audit_rows, PERSONAL_FIELDS))
