"""Check SCD2 history integrity and detect drift from the bank's data that merges never capture."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.sql import exprs
from cardsieve.operators.history import max_previous_end_sql, get_current_versions
from cardsieve.session import union_all
from cardsieve.settings import Entity
from cardsieve.tables import OPEN_END, VERSION_COLUMNS


def find_integrity_violations(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per entity, key and violation. Each history's key is its first column.

    ``no_current``, ``several_current``
        the key has zero or multiple current versions
    ``inverted``
        a validity period ends before it starts
    ``flag_mismatch``
        a version is current but not open-ended, or vice versa
    ``overlap``, ``gap``
        a day within the key's lifetime is covered more than once, or not at all
    """
    versions = union_all(
        df.selectExpr(
            f"'{name}' AS entity", f"{df.columns[0]} AS key_value", *VERSION_COLUMNS
        )
        for name, df in histories.items()
    ).where("key_value IS NOT NULL")
    # Pre-aggregate by start date so that even a hot key's window has at most one row per day.
    daily_stats = versions.groupBy("entity", "key_value", "effective_from").agg(
        *exprs(
            "count(*) AS versions",
            "count_if(NOT deleted_flg) AS currents",
            "any(effective_from > effective_to) AS inverted",
            f"any(deleted_flg = (effective_to = {OPEN_END})) AS mismatched",
            "count_if(effective_from < effective_to) AS periods",
            "max(IF(effective_from < effective_to, effective_to, NULL)) AS effective_to",
        )
    )
    checks = {
        "no_current": "sum(currents) = 0",
        "several_current": "sum(currents) > 1",
        "inverted": "any(inverted)",
        "flag_mismatch": "any(mismatched)",
        "overlap": "any(periods > 1 OR periods > 0 AND covered > effective_from)",
        "gap": "any(periods > 0 AND covered < effective_from)",
    }
    violations_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return (
        daily_stats.selectExpr(
            "*", f"{max_previous_end_sql(['entity', 'key_value'])} AS covered"
        )
        .groupBy("entity", "key_value")
        .agg(
            *exprs(
                f"array({violations_sql}) AS found", "sum(versions) AS version_count"
            )
        )
        .selectExpr("entity", "key_value", "explode(found) AS problem", "version_count")
        .where("problem IS NOT NULL")
    )


def detect_drift(
    entity: Entity, source_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Find current keys missing from the source and columns that changed to or from null."""
    [key] = entity.target.key
    tracked_cols = [
        name for name in entity.target.columns if name not in (key, *VERSION_COLUMNS)
    ]

    def aggregate_null_flags(df: DataFrame, alias: str) -> DataFrame:
        flags_sql = ", ".join(
            f"any({column} IS NULL) AS {column}_null, any({column} IS NOT NULL) AS {column}_set"
            for column in tracked_cols
        )
        return df.groupBy(key).agg(expr(f"struct({flags_sql}) AS {alias}"))

    def build_check_sql(condition: str, kind: str, column: str = "") -> str:
        return f"IF({condition}, struct('{kind}' AS kind, '{column}' AS column_name), NULL)"

    checks = [build_check_sql("bank IS NULL", "vanished")]
    for column in tracked_cols:
        checks.append(
            build_check_sql(
                f"bank.{column}_null AND ours.{column}_set", "to_null", column
            )
        )
        checks.append(
            build_check_sql(
                f"bank.{column}_set AND ours.{column}_null", "from_null", column
            )
        )
    source_flags = aggregate_null_flags(
        source_df.withColumnsRenamed(dict(entity.mapping)), "bank"
    )
    return (
        aggregate_null_flags(get_current_versions(history_df), "ours")
        .join(source_flags, key, "left")
        .selectExpr(
            f"'{entity.name}' AS entity",
            f"{key} AS key_value",
            f"inline(array({', '.join(checks)}))",
        )
        .where("kind IS NOT NULL")
    )
