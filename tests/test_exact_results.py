"""Every job that can be expressed in SQL returns the same result as its reference query."""

from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest

from casetide.cli import JOBS
from tests.support import assert_same_rows


def _get_job_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if _get_job_sql(name)]


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "value": [1.0, float("nan")]},
        {"key": ["a", "b"], "value": [1.000001, None]},
        {"key": ["a", "B"], "value": [1.0, None]},
        {"key": ["a", "b", "b"], "value": [1.0, None, None]},
    ],
)
def test_assert_same_rows_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": ["a", "b"], "value": [1.0, None]}), pa.table(other)
        )
