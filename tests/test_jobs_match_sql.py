"""Parity tests for every job that has a reference SQL statement."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from panelcast.cli import find_jobs
from panelcast.operators import panel
from tests.sql_check import assert_matches_sql


def _collect_sql_job_cases() -> list:
    cases = []
    for name, job in find_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if importlib.util.find_spec(sql_module):
            statement = getattr(importlib.import_module(sql_module), name.upper(), None)
            if statement:
                cases.append(pytest.param(job, statement, id=name))
    return cases


@pytest.mark.parametrize("chain", ["small_chain", "odd_chain"])
@pytest.mark.parametrize(("job", "statement"), _collect_sql_job_cases())
def test_job_matches_reference_sql(spark, request, chain, job, statement):
    data_dir = request.getfixturevalue(chain)
    assert_matches_sql(job(spark, data_dir), statement, data_dir)
