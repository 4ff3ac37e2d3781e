"""Every job runs over the odd tables (nulls, repeats, repeated keys) without failing."""

import pytest

from listing_lake.__main__ import JOBS

# The day-by-day schedule runs one transform per crawl day; it is tested on a
# few days in test_storage.
SLOW = {"daily_crawl_and_publish"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW))
def test_job_runs_on_odd_tables(spark, data_root, name):
    df = JOBS[name](spark, f"{data_root}/odd")
    df.write.format("noop").mode("overwrite").save()
    assert len(df.columns) > 0
