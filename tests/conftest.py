import pytest

from ledgerpulse.session import build_session
from ledgerpulse.sources.files import Journal
from tests.banks import generate_dirty_tables
from tests.support import LARGE_SCALE_CONF, SimulatedCrash, settings, write_bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def untidy_bank(tmp_path_factory) -> str:
    return write_bank(tmp_path_factory.mktemp("untidy"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    return write_bank(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Inject one failure: the named table's next write stores its rows but is never committed."""
    original_add = Journal.add

    def inject_failure(table: str, skip: int = 0) -> None:
        remaining_skips = iter(range(skip))

        def failing_add(journal: Journal, entry: dict) -> None:
            if f"/{table}/" in journal.path and next(remaining_skips, None) is None:
                monkeypatch.setattr(Journal, "add", original_add)
                raise SimulatedCrash(table)
            original_add(journal, entry)

        monkeypatch.setattr(Journal, "add", failing_add)

    return inject_failure
