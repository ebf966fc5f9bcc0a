"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cardsieve.operators import skew
from cardsieve.session import build_session
from tests.support import session_settings, write_folder
from tests.tangled import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # This time zone has a DST transition within the test data, exposing any dependence on the zone.
    conf = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the generated datasets, one per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> str:
    """The path to a small edge-case dataset with many ties, duplicates, nulls and boundary values."""
    return write_folder(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="class")
def as_if_huge(spark):
    """Force the large-data code paths: disable broadcast joins and split hot keys aggressively."""
    conf = {
        "spark.cardsieve.minPieceRows": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, conf):
        patch.setattr(skew, "SAMPLES_PER_PIECE", 3)
        patch.setattr(skew, "PIECES_PER_TASK", 64)
        yield
