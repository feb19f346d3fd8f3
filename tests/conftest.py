import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.rough import build_dirty_tables
from tests.support import land, get_physical_plan
from wickline.reporting import drain_reports
from wickline.session import build_session


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with DST to catch code that treats a wall-clock time as an instant.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_market() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_market() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_market() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_market(small_market, tmp_path_factory) -> str:
    return land(
        str(tmp_path_factory.mktemp("rough")), **build_dirty_tables(small_market)
    )


@pytest.fixture
def data(tmp_path) -> str:
    return str(tmp_path / "data")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def reports() -> Callable[[], list[str]]:
    """Return a callable listing the rows reported so far by the test's jobs, one line per row."""
    lines = []

    def get_report_lines() -> list[str]:
        lines.extend(
            f"{title}: {row}" for title, rows in drain_reports() for row in rows
        )
        return lines

    drain_reports()
    return get_report_lines


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every write in the test, including intermediate results."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans
