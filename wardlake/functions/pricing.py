"""Compute pricing. A warehouse is a pool of compute that is billed in credits."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at, when

from wardlake.functions.numbers import decimal_lit

CREDIT_PRICE_USD = 2
DAILY_BUDGET_USD = 100

# Hourly credit consumption by warehouse size.
CREDITS_PER_HOUR = {
    "XSMALL": 1,
    "SMALL": 2,
    "MEDIUM": 4,
    "LARGE": 8,
    "XLARGE": 16,
    "2XLARGE": 32,
    "3XLARGE": 64,
    "4XLARGE": 128,
    "5XLARGE": 256,
    "6XLARGE": 512,
}

# Warehouses for the backfill, CDC and dashboard workloads.
CORE_WAREHOUSES = ("CLINICAL_INIT_WH", "CLINICAL_CDC_WH", "CLINICAL_INTERACTIVE_WH")

_MILLISECONDS_PER_HOUR = 3_600_000


def credits_to_usd(credits: Column, credit_price: float) -> Column:
    """Convert ``credits`` to USD using exact decimal arithmetic."""
    return (credits * decimal_lit(credit_price)).cast("decimal(38,4)")


def bytes_to_gib(byte_count: Column) -> Column:
    """Convert bytes to GiB (2^30 bytes)."""
    return byte_count.cast("double") / 1024**3


def statement_cost(credit_price: float) -> Column:
    """Return the USD cost of a logged statement's run time, or 0 for an unknown warehouse size."""
    rates = map_from_arrays(
        lit(list(CREDITS_PER_HOUR)), lit(list(CREDITS_PER_HOUR.values()))
    )
    rate = try_element_at(rates, col("warehouse_size"))
    cost = (
        col("total_elapsed_time").cast("double")
        * rate
        * credit_price
        / _MILLISECONDS_PER_HOUR
    )
    return when(rate.isNull(), 0.0).otherwise(cost)
