import os
from pathlib import Path

import pytest

from postpulse.graphs import forests
from postpulse.learning import topics
from postpulse.operators import engagement, keywords, shuffles
from postpulse.session import build_session, unless_set
from postpulse.sources import keyed
from tests import awkward
from tests.support import write_dataset

JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g -Xmn1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.tables(seed=7)


@pytest.fixture(scope="session")
def awkward_data(awkward_tables, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower the thresholds so that small inputs exercise the hot-key and non-broadcast code paths."""
    monkeypatch.setattr(shuffles, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(forests, "BROADCAST_NODES", 3)
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(keywords, "BROADCAST_CHARACTERS", 0)
    monkeypatch.setattr(engagement, "BROADCAST_RANKING", 0)
    monkeypatch.setattr(topics, "BROADCAST_WORDS", 0)
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
