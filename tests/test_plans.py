"""Plan shape: the feature jobs stay in the JVM and never funnel rows into one task."""

from __future__ import annotations

import pytest
from steerage.plans import model_jobs as M
from steerage.plans import roster_tables as RT
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["features_binned", "group_label_stats", "ticket_group_size",
                                 "combined_roster", "passenger_quarantine"])
def test_no_python_and_no_single_partition(spark, job):
    plan = _plan(getattr(RT, job)(spark, sf_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "SinglePartition", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_current_versions_drop_copies_before_the_shuffle(spark):
    plan = _plan(RT.combined_roster(spark, sf_dir("sf0.01")))
    assert plan.count("WindowGroupLimit") >= 4


def test_scans_read_only_needed_columns(spark):
    plan = _plan(RT.ticket_prefix(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<passenger_id:bigint,ticket:string,recorded_at:timestamp>" in plan


@pytest.fixture(scope="module")
def data(spark):
    return M.modelling_table(spark, sf_dir("sf0.001"), "ticket")
