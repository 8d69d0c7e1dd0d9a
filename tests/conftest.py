import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from sealbook.operators import ordered
from sealbook.session import build_session
from sealbook.store import Store
from sealbook.store.state import TableState
from tests.awkward import MarketDataGenerator
from tests.building import MULTI_PARTITION_SETTINGS, make_data_folder
from tests.comparing import get_physical_plan


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Using only the C1 JIT compiler is faster when running many short jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_slices():
    """Lower the minimum slice size so that groups span slices even in small test tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "LEAST_ROWS_PER_SLICE", 7)
        yield


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables_root):
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(tables_root):
    return str(tables_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables():
    return MarketDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return make_data_folder(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return make_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def spread_out(configure):
    configure(MULTI_PARTITION_SETTINGS)


@pytest.fixture(scope="session")
def failing_save():
    """Yield a context manager that fails the `nth` state save of `table` (a path suffix)."""
    original_save = TableState.save
    remaining_saves = {}

    def save_or_fail(self, state):
        for table in list(remaining_saves):
            if self._folder.path.endswith(f"{table}/_state"):
                remaining_saves[table] -= 1
                if remaining_saves[table] == 0:
                    raise OSError("the disk failed")
        return original_save(self, state)

    @contextmanager
    def inject_failure(table, nth=1):
        remaining_saves[table] = nth
        try:
            yield
        finally:
            del remaining_saves[table]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableState, "save", save_or_fail)
        yield inject_failure


@pytest.fixture(scope="session")
def recording_session(spark):
    """Yield a factory that returns a new session and a list of its physical plans.

    A plan is appended to the list for every write or checkpoint in that session.
    """
    plans_by_session = {}

    def with_plan_recording(action, get_df):
        def wrapper(self, *args, **kwargs):
            df = get_df(self)
            if session_id := df.sparkSession.conf.get("tests.recording", None):
                plans_by_session[session_id].append(get_physical_plan(df))
            return action(self, *args, **kwargs)

        return wrapper

    def create_session(settings):
        session = spark.newSession()
        session_id = uuid.uuid4().hex
        overrides = {
            "tests.recording": session_id,
            "spark.sql.maxMetadataStringLength": "20000",
        }
        for setting in (settings | overrides).items():
            session.conf.set(*setting)
        return session, plans_by_session.setdefault(session_id, [])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_recording(DataFrame.checkpoint, lambda df: df),
        )
        for file_format in ("parquet", "json"):
            write = getattr(DataFrameWriter, file_format)
            patch.setattr(
                DataFrameWriter,
                file_format,
                with_plan_recording(write, lambda writer: writer._df),
            )
        yield create_session


@pytest.fixture(scope="session")
def started_cases():
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def in_parallel(request, started_cases):
    """Run `scenario(**parameters)` for the current case of a parametrized test.

    One small job leaves most cores idle, so the first case submits all selected cases to a thread
    pool. A scenario may therefore use only session-scoped fixtures.
    """
    pool, futures = started_cases

    def run(scenario):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(scenario, **case.callspec.params)
        futures[request.node].result()

    return run
