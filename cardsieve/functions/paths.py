"""Column expressions for extracting metadata from feed file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
)


def base_name(path_col: str) -> Column:
    """Return the part of a path after its last slash."""
    return expr(f"substring_index({path_col}, '/', -1)")


def extract_office(path_col: str) -> Column:
    """Extract the office name from the first path segment."""
    return expr(f"substring_index({path_col}, '/', 1)")


def is_in_drop_folder(path_col: str) -> Column:
    """Check whether a path is under ``<office>/data/``, at any depth."""
    return expr(f"{path_col} RLIKE '^[^/]*/data/'")


def backup_path(office_col: str, path_col: str) -> Column:
    """Build the archive path for a processed file: ``<office>/archive/<base name>.backup``."""
    return concat_ws(
        "/", office_col, lit("archive"), concat(base_name(path_col), lit(".backup"))
    )


def name_matches(path_col: str, pattern: str) -> Column:
    """Check whether the entire base name matches ``pattern``, so ``.bak`` copies are excluded."""
    return base_name(path_col).rlike(rf"\A(?:{pattern})\z")


def parse_filename_date(path_col: str, pattern: str) -> Column:
    """Parse the ``ddmmyyyy`` date captured from the base name by the first group of ``pattern``.

    Digits in folder names are ignored. Returns null if the name does not match or the date is
    invalid.
    """
    raw_date = regexp_extract(base_name(path_col), rf"\A(?:{pattern})\z", 1)
    iso_date = regexp_replace(
        raw_date, r"\A(?:(\d\d)(\d\d)(?!0000)(\d{4})|.*)\z", "$3-$2-$1"
    )
    return iso_date.try_cast("date")
