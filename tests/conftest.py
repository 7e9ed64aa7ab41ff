"""Shared fixtures for the Spark session and small test inputs."""

import os
import time

import pytest

from postpulse.operators.scoring import Lexicon
from postpulse.schemas import TABLE_SCHEMAS
from postpulse.session import build_session
from tests.support import LEXICON, AppendableLog, make_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to this process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("postpulse-tests", "local[*]", settings, log_level="ERROR")


@pytest.fixture(scope="session")
def lexicon_entries(spark):
    return make_dataframe(spark, LEXICON.items(), TABLE_SCHEMAS["lexicon"])


@pytest.fixture(scope="session")
def lexicon(lexicon_entries):
    return Lexicon(lexicon_entries)


@pytest.fixture
def log(spark, tmp_path):
    return AppendableLog(spark, tmp_path / "log")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
