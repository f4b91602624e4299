"""Row count checks for jobs without reference SQL, on sample, edge-case and empty archives."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import tallyhouse.plans
from tests.support import connect

PLANS_DIR = Path(tallyhouse.plans.__file__).parent

# Unlike their SQL, these jobs report on each column, feed or table even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "bronze_dimensions": 27,
    "null_profile": 48,
    "fact_date_ranges": 6,
    "gold_table_clustering": 4,
}

pytestmark = pytest.mark.parametrize(
    "archive", ["sample_archive", "awkward_archive", "empty_archive"]
)


def jobs(with_sql: bool):
    for path in sorted(PLANS_DIR.glob("*/jobs.py")):
        module = importlib.import_module(f"tallyhouse.plans.{path.parent.name}.jobs")
        for name, job in inspect.getmembers(module, inspect.isfunction):
            is_job = job.__module__ == module.__name__ and not name.startswith("_")
            if is_job and path.with_name(f"{name}.sql").exists() == with_sql:
                yield job


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since query planning dominates on such small inputs."""

    def run_job(job, archive_dir):
        return job(spark, archive_dir).toArrow()

    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["archive"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["archive"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list(jobs(with_sql=False)))
def test_row_count_of_job_without_sql(job, archive, results):
    row_count = results[job, archive].result().num_rows
    if archive == "empty_archive":
        assert row_count == EMPTY_INPUT_ROW_COUNTS.get(job.__name__, 0)
    else:
        assert row_count > 0
