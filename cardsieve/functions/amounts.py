"""Parse free-form amounts, such as ``1 234,56 руб.``, into decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def clean_amount(column: str) -> Column:
    """Replace commas with periods and keep only ASCII digits and periods, dropping minus signs."""
    return expr(
        f"regexp_replace(replace(coalesce({column}, ''), ',', '.'), '[^0-9.]+', '')"
    )


def parse_amount(column: str) -> Column:
    """Parse cleaned text, rounding half up to two decimals; return null if invalid or too large."""
    return clean_amount(column).try_cast(MONEY_TYPE)


def amount_status(cleaned_col: str, parsed_col: str) -> Column:
    """Classify the parse result as ``ok``, ``missing``, ``malformed`` or ``overflow``."""
    return expr(f"""CASE WHEN {parsed_col} IS NOT NULL THEN 'ok'
                 WHEN replace({cleaned_col}, '.', '') = '' THEN 'missing'
                 WHEN regexp_count({cleaned_col}, '[.]') > 1 THEN 'malformed'
                 ELSE 'overflow' END""")


def sum_amounts(amount_col: str, condition: str = "true") -> Column:
    """Sum ``amount_col`` over the rows matching ``condition``, returning 0 if there are none."""
    return expr(
        f"CAST(coalesce(sum(IF({condition}, {amount_col}, NULL)), 0) AS {MONEY_TOTAL_TYPE})"
    )
