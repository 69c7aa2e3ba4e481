"""Registry of all reports and jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.models import forecast, matching, predictions, segments
from tillbook.plans import (
    account_merge,
    audits,
    campaigns,
    closing,
    corrections,
    customer_details,
    customer_drilldowns,
    customer_reports,
    customer_value,
    estimates,
    loading,
    mart,
    order_context,
    order_drilldowns,
    privacy,
    publishing,
    related_accounts,
    retention,
    sales_reports,
    sales_trends,
)
from tillbook.streaming import customers, orders, sales

_JOB_MODULES = (
    customer_reports,
    sales_reports,
    publishing,
    loading,
    corrections,
    closing,
    mart,
    account_merge,
    campaigns,
    privacy,
    audits,
    customer_value,
    retention,
    sales_trends,
    order_context,
    related_accounts,
    estimates,
    sales,
    customers,
    orders,
    segments,
    predictions,
    forecast,
    matching,
    customer_details,
    customer_drilldowns,
    order_drilldowns,
)

# A job is any public function defined in one of these modules whose first parameter is named ``spark``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(function).parameters), None) == "spark"
}
