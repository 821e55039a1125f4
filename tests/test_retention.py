"""Survival, usage before a cancellation and churn by section: small cases by hand, and SQL on the small tables."""

import datetime as dt
import os

import pytest
from readerpulse.plans import pipeline
from readerpulse.spec import RunSpec

from .builders import AS_OF, day
from .conftest import data_dir

SPEC = RunSpec(as_of=AS_OF)


def test_original_definitions_beside_the_present_ones(spark, scratch_dir):
    spark.conf.set("readerpulse.tables.dir", scratch_dir)
    root = os.path.join(data_dir(), "sf0.001")
    found = {(r.Product_usage_duration, r.measure): (r.corrected, r.original) for r in pipeline.legacy_parallel_run(spark, root).collect()}
    assert len(found) == 4 * 31
    for column, options in ((0, {}), (1, pipeline.ORIGINAL)):
        rows = pipeline.section_history_table(spark, root, **options).toPandas()
        totals = rows.assign(rows=1, churners=rows.outcome_churn).groupby("Product_usage_duration").sum(numeric_only=True)
        assert all(both[column] == totals[measure][duration] for (duration, measure), both in found.items())
    differ = {duration for (duration, measure), both in found.items() if measure in ("rows", "churners") and both[0] != both[1]}
    assert differ == {"Recent 1 week usage"}
    assert all(both[1] == 0 < both[0] for (_, measure), both in found.items() if measure == "Dwell_time_value")
