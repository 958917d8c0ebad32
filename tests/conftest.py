from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import start_test_session
from tunelake import workspace
from tunelake.sources.warehouse import Warehouse

_MAX_CONCURRENT_CASES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def exports(tmp_path_factory) -> dict[str, str]:
    """Return the table directory of each dataset: realistic (two scale factors), edge-case and empty."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return {
        "small": os.path.join(data_dir, "sf0.01"),
        "large": os.path.join(data_dir, "sf0.1"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), workspace.unique_name("test"))


@pytest.fixture(scope="session")
def _started_cases():
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_CASES)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _started_cases):
    """Provide a runner that submits ``func(**params)`` for the test's selected cases and returns this case's result.

    Jobs on small inputs mostly wait for the scheduler, so running them concurrently saves most of the time.
    """
    pool, futures = _started_cases

    def run_concurrently(func):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(func, **case.callspec.params)
        return futures[request.node].result()

    return run_concurrently
