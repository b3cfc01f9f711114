"""A small Spark session for the tests of this folder."""

import tempfile

import pytest

from draftwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("draftwise-llm-tests", master="local[4]", **{"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="draftwise-llm-"))
    return session
