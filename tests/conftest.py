import pytest

from loadledger.session import build_session
from loadledger.sources.store import MeterStore
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import get_sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with DST, so every test also checks for time zone bugs."""
    session = build_session(
        "loadledger-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return MeterStore(spark, str(tmp_path / "store"))


class _SampleFolders(dict):
    def __missing__(self, name):
        return get_sample_folder({"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Provide input directories: ``odd`` (small edge cases), ``empty`` and ``sample`` (on demand)."""
    edge_case_tables = generate_edge_case_tables()
    return _SampleFolders(
        odd=write_tables(edge_case_tables, tmp_path_factory.mktemp("odd")),
        empty=write_tables(
            dict.fromkeys(edge_case_tables, []), tmp_path_factory.mktemp("empty")
        ),
    )
