import os

import pytest
from pyspark.errors import StreamingQueryException

from stillwatch import build_session
from tests import fleet


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with a half-hour offset and DST to expose time zone bugs."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return fleet.write_tables(
        tmp_path_factory.mktemp("awkward"), **fleet.make_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session", params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def crash_after(monkeypatch):
    """Fail the stream after a table's next write succeeds but before Spark commits the batch."""

    def inject_failure(table_class, method_name):
        original_write = getattr(table_class, method_name)

        def write_then_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            monkeypatch.undo()
            raise ConnectionError("crashed")

        monkeypatch.setattr(table_class, method_name, write_then_crash)
        return pytest.raises(StreamingQueryException, match="crashed")

    return inject_failure
