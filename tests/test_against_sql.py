"""Check every built-in query against its reference SQL."""

import pytest

from cardsieve.queries.catalog import all_queries
from tests.support import (
    assert_matches_sql,
    read_reference_sql,
    run_ahead,
    write_folder,
)
from tests.tangled import generate_edge_case_tables, with_extreme_dates

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if read_reference_sql(query)
]

# Always tested on the hot-key and large-lookup code paths; the rest only in exhaustive runs.
SKEW_SENSITIVE_QUERIES = [
    "daily_fraud_run",
    "stream_two_cities_alerts",
    "terminal_risk_propagation",
    "blacklist_link_distance",
    "reject_core",
    "fraud_report_backfill",
    "two_cities_evidence",
    "rule_two_cities_as_of",
    "enrich_transactions_as_of",
    "unmatched_transactions",
    "card_transaction_sequence",
    "card_velocity_features",
    "double_posted_transactions",
    "decreasing_chains",
    "amount_guessing_episodes",
]

# Always tested on empty tables; the rest only in exhaustive runs.
EMPTY_START_QUERIES = [
    "daily_fraud_run",
    "file_to_report_run",
    "fraud_report_rebuild",
    "landing_folder_intake",
    "blacklist_link_distance",
    "reject_core",
    "stream_terminals_history",
    "decline_risk_model",
]


def comparisons(request, spark, folder):
    """Run the selected queries concurrently, checking any reference SQL and counting rows."""

    def compare(name):
        result_df = QUERIES[name](spark, folder)
        sql = read_reference_sql(QUERIES[name])
        return assert_matches_sql(result_df, sql, folder) if sql else result_df.count()

    return run_ahead(request, compare)


class TestEdgeCaseData:
    @pytest.fixture(scope="class")
    @classmethod
    def on_tangled(cls, request, spark, tangled):
        with comparisons(request, spark, tangled) as row_counts:
            yield row_counts

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, on_tangled, name):
        assert on_tangled[name].result() > 0


class TestHotKeySplittingWithoutBroadcast:
    @pytest.fixture(scope="class")
    @classmethod
    def when_huge(cls, request, spark, tmp_path_factory, as_if_huge):
        folder = write_folder(
            tmp_path_factory.mktemp("huge"), **generate_edge_case_tables(seed=2)
        )
        with comparisons(request, spark, folder) as row_counts:
            yield row_counts

    @pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
    def test_matches_sql(self, when_huge, name):
        assert when_huge[name].result() > 0

    @pytest.mark.exhaustive
    @pytest.mark.parametrize(
        "name",
        [name for name in QUERIES_WITH_SQL if name not in SKEW_SENSITIVE_QUERIES],
    )
    def test_remaining_queries_match_sql(self, when_huge, name):
        when_huge[name].result()


@pytest.mark.exhaustive
class TestGeneratedData:
    @pytest.fixture(scope="class")
    @classmethod
    def on_generated(cls, request, spark, data_root):
        with comparisons(request, spark, str(data_root / "sf0.01")) as row_counts:
            yield row_counts

    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_sql(self, on_generated, name):
        assert on_generated[name].result() > 0


@pytest.mark.exhaustive
class TestExtremeDates:
    @pytest.fixture(scope="class")
    @classmethod
    def on_extremes(cls, request, spark, tmp_path_factory):
        tables = with_extreme_dates(generate_edge_case_tables(seed=3))
        folder = write_folder(tmp_path_factory.mktemp("extreme"), **tables)
        with comparisons(request, spark, folder) as row_counts:
            yield row_counts

    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_sql(self, on_extremes, name):
        on_extremes[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def on_empty(cls, request, spark, tmp_path_factory):
        folder = write_folder(tmp_path_factory.mktemp("empty"))
        with comparisons(request, spark, folder) as row_counts:
            yield row_counts

    @pytest.mark.parametrize(
        "name",
        [
            (
                n
                if n in EMPTY_START_QUERIES
                else pytest.param(n, marks=pytest.mark.exhaustive)
            )
            for n in QUERIES
        ],
    )
    def test_matches_sql_or_is_empty(self, on_empty, name):
        assert on_empty[name].result() == 0 or name in QUERIES_WITH_SQL
