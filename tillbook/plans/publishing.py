"""Jobs that publish the report suite, a view for SQL users and a CSV extract.

Without an ``output`` folder, a job writes its result to scratch space.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.customers import INACTIVE_DAYS
from tillbook.operators.profiles import individual_totals
from tillbook.plans import customer_reports, sales_reports
from tillbook.plans.sales_reports import all_months
from tillbook.session import run_concurrently
from tillbook.sources.catalog import register_dataset
from tillbook.sources.csv_files import read_csv, write_csv
from tillbook.sources.dataset import SalesDataSource, SummaryBuilder
from tillbook.sources.identity import compute_snapshot_fingerprint
from tillbook.sources.schemas import SNAPSHOT_TABLES
from tillbook.sources.validation import load_validated_snapshot
from tillbook.storage.scratch import materialize, resolve_output_folder


class Report(NamedTuple):
    """A report definition: its builder function, the order summary it depends on, and its amount column."""

    build: Callable[[SparkSession, SalesDataSource], DataFrame]
    summary: SummaryBuilder
    amount: str


SUITE = {
    "customer_overview": Report(
        customer_reports.customer_overview, individual_totals, "total_amount"
    ),
    "lapsed_customers": Report(
        customer_reports.lapsed_customers, individual_totals, "total_amount"
    ),
    "customer_activity": Report(
        customer_reports.customer_activity, individual_totals, "total_amount"
    ),
    "active_regional_customers": Report(
        customer_reports.active_regional_customers, individual_totals, "total_amount"
    ),
    "monthly_sales": Report(sales_reports.monthly_sales, all_months, "total_with_tax"),
    "monthly_sales_cumulative": Report(
        sales_reports.monthly_sales_cumulative, all_months, "total_with_tax"
    ),
    "monthly_sales_ranked": Report(
        sales_reports.monthly_sales_ranked, all_months, "total_with_tax"
    ),
    "monthly_sales_with_tax": Report(
        sales_reports.monthly_sales_with_tax, all_months, "total_with_tax"
    ),
}

# A catalog view can only be defined in SQL. A test checks that it matches the activity report with no row limit.
# The as-of timestamp uses the same expression as ``latest_order_time``, so the orders are scanned only once.
ACTIVITY_VIEW_DEFINITION = """
WITH buyers AS (
    SELECT *
    FROM {dataset}.individuals
    JOIN (
        SELECT customer_id, count(*) AS number_of_orders, sum(total_due) AS spend, max(order_ts) AS last_order_ts
        FROM {dataset}.sales_orders
        GROUP BY customer_id
    ) USING (customer_id)
), dated AS (
    SELECT *, (SELECT max(struct(last_order_ts, spend, number_of_orders)).last_order_ts FROM buyers) AS as_of_ts
    FROM buyers
), latest_links AS (
    SELECT customer_id, max(address_id) AS address_id FROM {dataset}.customer_addresses GROUP BY customer_id
)
SELECT customer_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name,
       coalesce(title || '.', 'Dear') || ' ' || last_name AS addressing_title,
       email_address, phone, account_number, customer_type, city, address_line1, address_line2,
       province_name AS state, territory_name AS country, number_of_orders,
       CAST(round(spend, 3) AS DECIMAL(38, 3)) AS total_amount, last_order_ts, as_of_ts,
       CAST(datediff(as_of_ts, last_order_ts) AS BIGINT) AS days_since_order,
       if(datediff(as_of_ts, last_order_ts) >= {inactive_days:d}, 'INACTIVE', 'ACTIVE') AS activity_status
FROM dated
JOIN latest_links USING (customer_id)
LEFT JOIN {dataset}.customers USING (customer_id)
JOIN (
    SELECT address_id, city, address_line1, address_line2, province_name, territory_name
    FROM {dataset}.addresses
    JOIN {dataset}.provinces USING (province_id)
    JOIN {dataset}.territories USING (territory_id)
) USING (address_id)
LEFT JOIN {dataset}.contacts USING (contact_id)
"""


def report_suite_publish(
    spark: SparkSession,
    source: SalesDataSource,
    output: str | None = None,
    *,
    reports: Sequence[str] = tuple(SUITE),
    snapshot_id: str | None = None,
) -> DataFrame:
    """Validate the snapshot, publish each report to ``<output>/<report>``, and return the output's control totals.

    A report becomes visible only once complete. Reports already published from this snapshot are skipped, so a rerun
    resumes the job. Reports from any other snapshot are rebuilt. Orders are aggregated once per shared summary.

    :param snapshot_id: identifies the snapshot in place of its files; see ``compute_snapshot_fingerprint``.
    """
    if not reports or not set(reports) <= set(SUITE):
        raise ValueError(f"reports must be some of {', '.join(SUITE)}")
    data = load_validated_snapshot(spark, source)
    folder = resolve_output_folder(spark, output)
    selected_reports = [name for name in SUITE if name in reports]
    fingerprint = compute_snapshot_fingerprint(
        spark, source, SNAPSHOT_TABLES, snapshot_id
    )
    pending_reports = [
        name
        for name in selected_reports
        if not (folder / name).is_published(fingerprint)
    ]

    summary_builders = {SUITE[name].summary for name in pending_reports}
    data_with_summaries = data.with_summaries(
        dict(
            run_concurrently(
                spark, lambda build: (build, materialize(build(data))), summary_builders
            )
        )
    )

    def publish_report(name: str) -> DataFrame:
        if name in pending_reports:
            (folder / name).publish(
                SUITE[name].build(spark, data_with_summaries).write.parquet, fingerprint
            )
        return spark.read.parquet((folder / name).path).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.sum(SUITE[name].amount).cast("decimal(38,3)").alias("amount_sum"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, publish_report, selected_reports)
    )


def customer_activity_view(
    spark: SparkSession,
    folder: str,
    *,
    dataset: str | None = None,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Create or replace the view ``<dataset>.customer_activity`` over the tables in ``folder``, and return it.

    The view holds every reportable individual's profile and status. It stores no rows, so it follows its
    tables; as it cannot probe them for hot keys, it leaves those to Spark's adaptive skew joins.
    """
    dataset = register_dataset(spark, folder, dataset)
    definition = ACTIVITY_VIEW_DEFINITION.format(
        dataset=dataset, inactive_days=inactive_days
    )
    spark.sql(f"CREATE OR REPLACE VIEW {dataset}.customer_activity AS {definition}")
    return spark.table(f"{dataset}.customer_activity")


def customer_extract_files(
    spark: SparkSession, source: SalesDataSource, output: str | None = None, **selection
) -> DataFrame:
    """Write the active regional customers as CSV files to ``<output>/customer_extract`` and read them back.

    A rerun replaces the extract once the new one is complete.

    :param selection: geographic filters and thresholds passed to ``active_regional_customers``.
    """
    extract = customer_reports.active_regional_customers(
        spark, source, ordered=False, **selection
    )
    folder = resolve_output_folder(spark, output) / "customer_extract"
    folder.publish(lambda path: write_csv(extract, path))
    return read_csv(spark, folder.path, extract.schema)
