"""Readers for delimited text files that match columns by header name in each file.

Spark's CSV source matches columns by position, so it would misread files with different column
orders. These readers use only built-in functions. Both return *records* with ``file_path``,
``fields`` in the feed's schema order and, for a line or file that cannot be parsed, a ``reason``
(``malformed_line`` or ``unreadable_file``) and ``detail``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, expr, lit, transform

from cardsieve.functions.sql import exprs
from cardsieve.operators.skew import skew_join
from cardsieve.settings import Feed

LINES_PER_CHUNK = 1000

_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def read_text_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse records from whole files, given as ``file_path`` and ``file_bytes`` columns.

    The task that reads a file only splits it into lines, which are then repartitioned in chunks and
    parsed in parallel.
    """
    file_lines = files.selectExpr(
        "file_path",
        r"""split(regexp_replace(try_validate_utf8(string(file_bytes)), r'\A\x{FEFF}', ''),
                  r'\r?\n') AS lines""",
    )
    lines = _with_column_positions(
        file_lines.selectExpr("*", "get(lines, 0) AS header"), feed
    ).selectExpr(
        "file_path",
        "positions",
        "problem",
        "posexplode(IF(problem IS NULL, slice(lines, 2, size(lines)), array(NULL))) AS (n, line)",
    )
    return _parse_records(
        lines.repartition("file_path", expr(f"n DIV {LINES_PER_CHUNK}")), feed
    )


def read_text_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse records from files that Spark reads in splits, supporting files of any size.

    ``lines`` has ``file_path``, ``line`` and ``line_order``, which is lowest for a file's first
    line. One pass finds each file's header and a second pass reads the data lines.
    """
    lines = lines.selectExpr(
        "file_path",
        "line_order",
        r"regexp_replace(try_validate_utf8(line), r'\r\z', '') AS line",
    )
    headers = lines.groupBy("file_path").agg(
        expr("IF(count(line) = count(*), min_by(line, line_order), NULL) AS header")
    )
    layouts = _with_column_positions(headers, feed)
    readable = skew_join(
        lines.drop("line_order"), layouts.where("problem IS NULL"), ["file_path"]
    )
    # Drop only one copy of the header; later lines identical to it are treated as data rows.
    repeated_headers = (
        readable.where("line = header")
        .groupBy(*readable.columns)
        .agg(*exprs("int(count(*)) - 1 AS copies"))
        .withColumn("line", expr("explode(array_repeat(line, copies))"))
        .drop("copies")
    )
    unreadable = layouts.where("problem IS NOT NULL").selectExpr(
        "*", "string(NULL) AS line"
    )
    return _parse_records(
        readable.where("line <> header")
        .unionByName(repeated_headers)
        .unionByName(unreadable),
        feed,
    )


def _split_fields_sql(line_col: str, separator: str) -> str:
    """Build SQL to split a line into unquoted fields, with a fast path for lines without quotes."""
    sep_pattern = rf"\x{{{ord(separator):x}}}"
    sep_literal = rf"'\u{ord(separator):04x}'"
    field_pattern = (
        rf"({_QUOTED_FIELD_PATTERN}(?={sep_pattern})|[^{sep_pattern}]*+){sep_pattern}"
    )
    return rf"""IF(contains({line_col}, '"'),
        transform(regexp_extract_all(concat({line_col}, {sep_literal}), r'{field_pattern}', 1), it ->
            IF(it RLIKE r'\A{_QUOTED_FIELD_PATTERN}\z', replace(substr(it, 2, length(it) - 2), '""', '"'), it)),
        split({line_col}, r'{sep_pattern}'))"""


def _with_column_positions(files: DataFrame, feed: Feed) -> DataFrame:
    """Add the expected columns' ``positions`` in ``header``, and a ``problem`` for invalid files."""
    header_names = expr(_split_fields_sql("header", feed.separator))
    positions = transform(
        lit(feed.header), lambda name: array_position("names", name) - 1
    )
    return (
        files.withColumn("names", header_names)
        .withColumn("positions", positions.cast("array<int>"))
        .selectExpr(
            "* EXCEPT (names)",
            f"""CASE WHEN header IS NULL THEN 'not UTF-8'
                     WHEN header = '' THEN 'no header'
                     WHEN size(names) <> {len(feed.header)} OR array_min(positions) < 0
                     THEN concat('unexpected header: ', header) END AS problem""",
        )
    )


def _parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    num_columns = len(feed.header)
    fields_sql = ", ".join(
        f"nullif(parts[positions[{i}]], '')" for i in range(num_columns)
    )
    return (
        lines.where("problem IS NOT NULL OR line <> ''")
        .selectExpr("*", f"{_split_fields_sql('line', feed.separator)} AS parts")
        .selectExpr(
            "file_path",
            f"IF(size(parts) = {num_columns}, array({fields_sql}), NULL) AS fields",
            f"""CASE WHEN problem IS NOT NULL THEN 'unreadable_file'
                     WHEN size(parts) <> {num_columns} THEN 'malformed_line' END AS reason""",
            f"coalesce(problem, IF(size(parts) <> {num_columns}, line, NULL)) AS detail",
        )
    )
