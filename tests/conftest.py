import os
import re
from contextlib import chdir, contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from rimcast.operators import sequences
from rimcast.session import build_session
from rimcast.sources.tables import VersionedStore
from tests.support import awkward
from tests.support.data import write_tables


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="awkward,sf0.001",
        help="data sets to run every job on: awkward, empty, or folders below TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("data").split(",")
        metafunc.parametrize("data_dir", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        # Checksum files would double the number of small files that the tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Use a large UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Start in a temp directory so Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request, monkeypatch):
    """Return each dataset's path. For ``awkward``, longer careers are split like skewed keys."""
    if request.param == "awkward":
        monkeypatch.setattr(sequences, "FREQUENT_ROWS", 16)
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def stopped_at(monkeypatch):
    """Inject and expect a crash just before finishing a commit whose folder matches a pattern."""

    @contextmanager
    def expect_crash(pattern):
        original_finish = VersionedStore.finish

        def finish_or_crash(store, commit):
            if re.search(pattern, commit.folder):
                raise SimulatedCrash(commit.folder)
            original_finish(store, commit)

        with monkeypatch.context() as patch:
            patch.setattr(VersionedStore, "finish", finish_or_crash)
            with pytest.raises(
                (SimulatedCrash, StreamingQueryException), match=pattern
            ):
                yield

    return expect_crash
