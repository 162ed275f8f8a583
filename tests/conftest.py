import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from fieldbook.runtime import build_session
from fieldbook.sources.warehouse import Warehouse
from tests import awkward, awkward_files
from tests.support import UNSCALABLE_PLAN_PATTERN, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.maxMetadataStringLength": "1000",
            # Use a zone with daylight saving time: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tables = awkward.tables(seed=1) | awkward_files.tables()
    return write_tables(tmp_path_factory.mktemp("awkward"), rows_per_group=40, **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), target_columns=awkward_files.target_columns()
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over realistic tables, edge-case tables with duplicates and nulls, and empty tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of each Parquet write, checkpoint and collect, and fail on unscalable plans."""
    captured_plans = []

    def patch_action(cls, action, get_df):
        original = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(
                get_df(self)._jdf.queryExecution().executedPlan().toString()
            )
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("checkpoint", "collect"):
        patch_action(type(spark.range(0)), action, lambda df: df)
    yield captured_plans
    for plan in captured_plans:
        assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan
