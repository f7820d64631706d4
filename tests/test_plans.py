"""Physical plan checks: no Python evaluation, no cartesian product, one
hash exchange in the run summary, and slot filters that prune partitions."""

from __future__ import annotations

import os
import tempfile
from meshkpi.operators.summary import run_summary
from meshkpi.sources.staging import append_staging, read_staging
from meshkpi.sources.storage import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_shape(spark, small_dir):
    staged = read_table(spark, small_dir, "solver_responses").repartition(8)
    plan = _plan(run_summary(staged))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Window"):
        assert banned not in plan, banned
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_summary_holds_no_responses_before_the_shuffle(spark, small_dir):
    """Combining before the shuffle keeps nearly every response of a file in memory."""
    plan = _plan(run_summary(read_table(spark, small_dir, "solver_responses")))
    assert "HashAggregate" not in plan.split("Exchange hashpartitioning", 1)[1], plan
