"""Rendering of summaries for the phone: the JSON document and the display lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LINE_PREFIX = "Amount: $"


def two_decimals(amount: Column) -> Column:
    """A double printed with exactly two decimals, rounded half up from its shortest digits.

    The double is first printed in its shortest round-tripping form, then read as a decimal with
    half-up rounding, so 0.125 gives 0.13 and 2.675 gives 2.68, and no digit grouping appears.
    """
    return amount.cast("string").try_cast("decimal(38,2)").cast("string")


def money_line(amount: Column, prefix: str = DEFAULT_LINE_PREFIX) -> Column:
    """Display line of one category total."""
    return F.concat(F.lit(prefix), two_decimals(amount))


def summary_document(total_sms: Column, last_updated: Column, period: Column,
                     category_amounts: Column) -> Column:
    """The summary JSON object: totalSMS, lastUpdated and the nested aggregate."""
    total = total_sms.cast("bigint")
    return F.to_json(
        F.struct(
            total.alias("totalSMS"),
            last_updated.alias("lastUpdated"),
            F.struct(
                period.alias("period"),
                total.alias("totalSMS"),
                F.coalesce(category_amounts, F.create_map().cast("map<string,double>"))
                .alias("categoryAmounts"),
            ).alias("aggregate"),
        )
    )
