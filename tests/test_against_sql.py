"""Every job that has SQL in ``barsmith/plans/sql`` gives the same rows as
that SQL run by DuckDB over the same tables."""

import os

import pytest

from barsmith.plans import jobs
from barsmith.plans.sql import available, statement
from barsmith.streaming import replay
from tests.compare import compare, duck_frame

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    got = getattr(jobs if hasattr(jobs, name) else replay, name)(spark, sf001)
    want = duck_frame(sf001, statement(name))
    problems = compare(got, want)
    assert not problems, "\n".join(problems)


# Jobs with per-series scans, on tables with nulls and repeated rows and keys.
SCANS = ["roll_adjusted_ohlc", "window_return", "neutralize_rolls", "apply_return_events", "fill_gaps", "compound_returns", "ohlc_from_offsets", "label_contracts", "price_outliers", "current_volatility", "closes_known_then", "drawdown_episodes", "unusual_volume", "value_areas"]
