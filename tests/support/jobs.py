"""Test parametrization over jobs and datasets."""

import pytest


def parametrize_jobs(*jobs, on=("shared", "awkward")):
    """Run a test for each job and dataset, with the corresponding `result` and `data_dir`."""
    cases = [
        pytest.param(job, name, id=f"{name}-{job.__name__}")
        for job in jobs
        for name in on
    ]
    return pytest.mark.parametrize(("job", "tables"), cases)
