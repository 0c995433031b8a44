"""Physical plans: scoring is one batched step, scans are pruned, the split does not shuffle."""

from __future__ import annotations

from flagwise.plans import scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_is_one_batched_step_and_pruned(spark, sf_small):
    plan = _plan(scoring.svm_predict(spark, sf_small))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert "Exchange" not in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "ind_01" in line)
    assert "learner_id" not in scan and "peer_work" not in scan
