"""Tests that jobs return the same rows when their lookup tables are too large to broadcast."""

import pytest

from quarterlake.analytics import jobs as analytics
from quarterlake.plans import jobs as plans
from quarterlake.quality import jobs as quality
from quarterlake.revisions import jobs as revisions
from tests.support import assert_matches_sql, get_reference_sql

JOBS = [
    plans.gold_star_build,
    quality.identical_histories,
    revisions.successor_chains,
    analytics.population_correlation,
    analytics.full_series_labels,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_with_salted_lookups_matches_reference_sql(unbroadcast, awkward_dir, job):
    assert_matches_sql(
        job(unbroadcast, awkward_dir), get_reference_sql(job), awkward_dir
    )
