import os
from concurrent.futures import ThreadPoolExecutor
from copy import deepcopy
from random import Random

import pytest

from groundswell.operators import skew
from groundswell.session import build_session
from groundswell.sources import slices
from groundswell.streaming import state
from tests.support.compare import collect_rows
from tests.support.samples import write_edge_case_tables, write_tables

MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Far from UTC, so any job that depends on the session time zone fails.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shared_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small synthetic tables that cover many edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def rows(spark):
    """Return skewed data: one hot key has a third of the rows; `step` is unique and has gaps."""
    rng = Random(9)
    values = [
        ("hot" if i % 3 == 0 else f"k{rng.randrange(20)}", step, rng.randrange(-9, 99))
        for i, step in enumerate(rng.sample(range(-1000, 1000), 600))
    ]
    return spark.createDataFrame(values, "key string, step long, value long").cache()


@pytest.fixture
def data_dir(request, tables):
    """Return the directory of the tables selected by `parametrize_jobs`."""
    return request.getfixturevalue(f"{tables}_dir")


@pytest.fixture
def result(module_results, job, tables):
    """Return the output rows of the job selected by `parametrize_jobs`; raise if it failed."""
    return deepcopy(module_results[job, tables].result())


@pytest.fixture(scope="module")
def module_results(spark, request):
    """Run a module's jobs concurrently, since query planning dominates on small tables."""

    def run_job(job, folder):
        return collect_rows(job(spark.newSession(), folder))

    job_params = dict.fromkeys(
        (test.callspec.params["job"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            (job, tables): pool.submit(
                run_job, job, request.getfixturevalue(f"{tables}_dir")
            )
            for job, tables in job_params
        }


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Lower the size thresholds so small tables are salted, tiled and sliced like large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SALT", 8)
        patch.setattr(skew, "TILE_ROWS", 3)
        patch.setattr(skew, "BROADCAST_BYTES", -1)
        patch.setattr(state, "RECENT_KEYS", 2)
        patch.setattr(
            slices, "ROWS_PER_CORE", 340 / spark.sparkContext.defaultParallelism
        )
        yield
