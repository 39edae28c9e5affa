"""Rupee amount extraction.

The amount of a message is the first number after a rupee marker. Both patterns run through
``regexp_extract`` (Java regex: ``\\d`` and ``\\s`` are ASCII, ``(?i)`` folds ASCII only), so the
extraction stays inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The historical pattern: one optional separator inside the number, no word boundary.
LITERAL_AMOUNT_PATTERN = r"(?i)(?:rs\.?|inr)\s*(\d+(?:[.,]\d+)?)"

# The corrected pattern: Indian and Western digit grouping, a word boundary before rs / inr
# (written as an ASCII look-behind so that the boundary does not depend on the JVM's Unicode
# rules), the rupee sign, and non-breaking spaces between marker and number.
CORRECTED_AMOUNT_PATTERN = (
    r"(?i)(?:(?<![A-Za-z0-9_])(?:rs|inr)\.?|₹)[\s\x{00A0}]*(\d+(?:,\d{2,3})*(?:\.\d+)?)"
)

# Money type: 16 integer digits and 2 decimals. A value that needs more digits reads as 0.
AMOUNT_TYPE = "decimal(18,2)"


def extract_amount(content: Column | str, corrected: bool = False) -> Column:
    """First rupee amount in ``content`` as decimal(18,2); 0.00 for null, no match or overflow.

    The matched number loses its commas and is cast with half-up rounding to two places.
    """
    text = F.col(content) if isinstance(content, str) else content
    pattern = CORRECTED_AMOUNT_PATTERN if corrected else LITERAL_AMOUNT_PATTERN
    digits = F.regexp_replace(F.regexp_extract(text, pattern, 1), ",", "")
    return F.coalesce(digits.try_cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))


def amount_sql(content_sql: str, corrected: bool = False) -> str:
    """The same expression as Spark SQL text, for SQL-only stages such as a saved model's."""
    pattern = CORRECTED_AMOUNT_PATTERN if corrected else LITERAL_AMOUNT_PATTERN
    literal = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return (
        f"coalesce(try_cast(regexp_replace(regexp_extract({content_sql}, '{literal}', 1), ',', '')"
        f" AS {AMOUNT_TYPE}), CAST(0 AS {AMOUNT_TYPE}))"
    )
