"""Sales tax rates per province and per country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_tax_rate_per_province(tax_rates: DataFrame) -> DataFrame:
    """Return the maximum ``tax_rate`` per province, so that a province with several rates is counted once."""
    return tax_rates.groupBy("province_id").agg(F.max("tax_rate").alias("tax_rate"))


def with_max_tax_rate(provinces: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Add each province's maximum ``tax_rate``, or null if it has none. Rates for unknown provinces are dropped."""
    return provinces.join(max_tax_rate_per_province(tax_rates), "province_id", "left")


def country_tax_rates(provinces: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Return the province count, taxed province count, unweighted mean rate and coverage ratio per country."""
    province_count = F.count("*")
    taxed_count = F.count("tax_rate")
    return (
        with_max_tax_rate(provinces, tax_rates)
        .groupBy("country_code")
        .agg(
            province_count.alias("province_count"),
            taxed_count.alias("taxed_provinces"),
            F.round(F.try_divide(F.sum("tax_rate"), taxed_count), 1)
            .cast("decimal(10,1)")
            .alias("mean_tax_rate"),
            F.round(taxed_count.cast("decimal(19,0)") / province_count, 2)
            .cast("decimal(3,2)")
            .alias("tax_coverage"),
        )
    )
