"""Shared fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from martwright import Options, Workspace
from martwright.plans.workspace import TRIAL_RUN_TIME
from martwright.session import build_session
from tests.messy_clinic import generate_messy_tables
from tests.plain_clinic import make_minimal_tables
from tests.support import get_physical_plan, write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # A time zone with daylight saving exposes accidental use of timezone-aware timestamps.
            "spark.sql.session.timeZone": "America/Chicago",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def delivery(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes the minimal source tables, with optional per-table overrides."""
    return lambda **overrides: write_source_tables(
        tmp_path_factory.mktemp("in"), make_minimal_tables() | overrides
    )


@pytest.fixture
def options(tmp_path: Path) -> Options:
    return Options(store_dir=str(tmp_path / "store"), run_time=TRIAL_RUN_TIME)


@pytest.fixture
def clinic(
    spark: SparkSession, delivery: Callable, options: Options
) -> Callable[..., Workspace]:
    """Return a workspace factory for this test's store. Each call advances the run time by a day."""
    run_days = iter(range(1, 32))

    def open_next_run(**overrides: list[dict]) -> Workspace:
        work = Workspace.open(spark, delivery(**overrides), options)
        return work.next_run(run_time=options.run_time.replace(day=next(run_days)))

    return open_next_run


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure: Callable[[dict], None]) -> None:
    """Disable AQE coalescing so that even tiny shuffles span several partitions, as on a cluster."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
