"""Equivalent DuckDB queries for the results of the jobs in ``publishing``."""

from tillbook.plans import customer_reports_sql, sales_reports_sql

REPORT_SUITE_PUBLISH = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, sum({amount_column})::DECIMAL(38, 3) AS amount_sum FROM ({query})"
    for name, amount_column, query in (
        ("customer_overview", "total_amount", customer_reports_sql.CUSTOMER_OVERVIEW),
        ("lapsed_customers", "total_amount", customer_reports_sql.LAPSED_CUSTOMERS),
        ("customer_activity", "total_amount", customer_reports_sql.CUSTOMER_ACTIVITY),
        (
            "active_regional_customers",
            "total_amount",
            customer_reports_sql.ACTIVE_REGIONAL_CUSTOMERS,
        ),
        ("monthly_sales", "total_with_tax", sales_reports_sql.MONTHLY_SALES),
        (
            "monthly_sales_cumulative",
            "total_with_tax",
            sales_reports_sql.MONTHLY_SALES_CUMULATIVE,
        ),
        (
            "monthly_sales_ranked",
            "total_with_tax",
            sales_reports_sql.MONTHLY_SALES_RANKED,
        ),
        (
            "monthly_sales_with_tax",
            "total_with_tax",
            sales_reports_sql.MONTHLY_SALES_WITH_TAX,
        ),
    )
)

CUSTOMER_ACTIVITY_VIEW = customer_reports_sql.ALL_CUSTOMER_ACTIVITY

CUSTOMER_EXTRACT_FILES = customer_reports_sql.ACTIVE_REGIONAL_CUSTOMERS
