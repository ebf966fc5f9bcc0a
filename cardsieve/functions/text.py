"""String helpers. Only U+0020 counts as a space, and lengths are measured in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def full_name(*name_cols: str) -> Column:
    """Join name parts with single spaces; null parts become empty but keep their separator."""
    coalesced_parts = ", ".join(f"coalesce({column}, '')" for column in name_cols)
    return expr(f"concat_ws(' ', {coalesced_parts})")


def trim_excess_spaces(column: str, max_length: int) -> Column:
    """Trim trailing spaces beyond ``max_length``, matching SQL ``VARCHAR`` semantics."""
    return expr(f"""IF(octet_length({column}) <= {max_length}, {column},
               left({column}, greatest({max_length}, length(rtrim({column})))))""")


def extract_digits(column: str) -> Column:
    """Remove all characters except ASCII digits."""
    return expr(f"regexp_replace({column}, '[^0-9]+', '')")
