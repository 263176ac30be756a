from __future__ import annotations

import os
from pathlib import Path

import pytest

from callweave.operators.sentiment import Lexicon
from callweave.session import build_session
from tests.awkward_tables import WORD_VALENCES, EdgeCaseTables, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of input tables with realistic sample calls."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of input tables with edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), EdgeCaseTables(1).tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def word_list(spark):
    return spark.createDataFrame(WORD_VALENCES.items(), "term STRING, valence INT")


@pytest.fixture(scope="session")
def lexicon(word_list) -> Lexicon:
    return Lexicon(word_list)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles stay partitioned like large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
