"""Each job against an independently written DuckDB statement, at sf0.01."""

import os

import pytest

from readerpulse.operators.checks_sql import ALL
from readerpulse.plans import jobs, pipeline

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from .conftest import data_dir

NAMES = sorted(ALL)
RENAMED = {"section_history": pipeline.section_history_table}


@pytest.fixture(scope="module")
def sf_root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="module")
def con(sf_root):
    return duck(sf_root)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_root, con, name):
    job = RENAMED.get(name) or getattr(jobs, name, None) or getattr(pipeline, name)
    df = job(spark, sf_root)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, ALL[name], cols), name)
