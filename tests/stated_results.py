"""Jobs with exact expected results, paired with their reference SQL."""

from changescore.plans import (
    features,
)


def get_job_test_id(job) -> str:
    """Return the test case ID for a job."""
    return job.__name__
