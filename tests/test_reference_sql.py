"""Each job equals its reference SQL as a bag of rows, on clean and dirty tables."""

import pytest

from salesloom import jobs
from salesloom.plans import  customers, model_tests, sales
from tests.bags import bag


def test_sorted_jobs_keep_their_order(spark, odd_dir):
    dates = [r.transaction_date for r in jobs.sort_rows(spark, odd_dir).collect()]
    dated = [d for d in dates if d is not None]
    assert dated == sorted(dated)
    assert all(d is None for d in dates[len(dated):])
    codes = [r.postcode for r in jobs.postcode_dimension(spark, odd_dir).collect()]
    known = [c for c in codes if c is not None]
    assert known == sorted(known)
    assert all(c is None for c in codes[len(known):])
