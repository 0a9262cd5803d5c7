"""Test every job against its reference SQL or a brute-force check on three datasets."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pacewright.plans.registry import get_all_jobs
from tests.brute_force import check_result
from tests.comparison import collect_rows
from tests.made_up import generate_edge_case_tables, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future of each selected job's rows, keyed by job name.

    Jobs this small leave most cores idle, so several run concurrently.
    """
    selected_tests = (
        item for item in request.session.items if item.originalname == "test_job_result"
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_job(name):
        return collect_rows(get_all_jobs()[name](spark, data_dir))

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", get_all_jobs())
def test_job_result(name, data_dir, results):
    rows = results[name].result()
    assert rows or Path(data_dir).name.startswith("empty")
    check_result(name, rows, data_dir)
