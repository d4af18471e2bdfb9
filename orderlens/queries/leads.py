"""Queries for the conversion of marketing leads to sellers."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import leads
from orderlens.queries.inputs import load_orders
from orderlens.queries.warehouse import fact_marketing_funnel
from orderlens.sources.exports import read_export


def lead_conversion_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead conversion rate and mean days to convert for each traffic source."""
    return leads.conversion_by_origin(fact_marketing_funnel(spark, data_dir))


def lead_time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from first contact to closed deal by business segment and lead type."""
    return leads.time_to_convert(fact_marketing_funnel(spark, data_dir))


def lead_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative conversion by monthly lead cohort and months since first contact."""
    return leads.cohort_conversion(fact_marketing_funnel(spark, data_dir))


def top_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five landing pages by deals won for each traffic source."""
    return leads.top_landing_pages(fact_marketing_funnel(spark, data_dir))


def lead_to_repeat_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel by traffic source: lead, deal, first order, delivery and repeat buyer."""
    return leads.lead_to_repeat_funnel(
        fact_marketing_funnel(spark, data_dir),
        read_export(spark, data_dir, "raw_order_items"),
        load_orders(spark, data_dir, persons=True),
    )
