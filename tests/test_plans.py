"""Physical plan checks: pruning, one shuffle per diff, broadcast lookups, no Python."""

import pytest

from vigia.plans import budget, commitments, landing, payments


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_budget_diff_reads_two_runs_and_needed_columns(spark, sf001):
    text = plan(budget.budget_lines_modified(spark, sf001))
    assert "PushedFilters: [In(run_id" in text or "In(run_id" in text
    assert "valOrcadoInicial" not in text and "secretaria" not in text


def test_budget_diff_shuffles_once_and_hash_aggregates(spark, sf001):
    text = plan(budget.budget_lines_modified(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in text


def test_report_lookups_are_broadcast_and_no_python_runs(spark, sf001):
    for df in (budget.budget_change_history(spark, sf001),
               commitments.commitment_change_history(spark, sf001),
               payments.payables_for_commitments(spark, sf001)):
        text = plan(df)
        assert "SortMergeJoin" not in text or "BroadcastHashJoin" in text
        assert "PythonUDF" not in text and "MapInPandas" not in text and "ArrowEvalPython" not in text


def test_history_is_one_pass_over_the_table(spark, sf001):
    text = plan(budget.budget_change_history(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "budget_snapshots" in line]
    assert len(scans) == 2  # the rows and the per-run stamps


@pytest.mark.parametrize("job", [landing.commitment_page_requests, landing.unpack_commitment_records])
def test_responses_are_chosen_without_their_bodies(spark, sf001, job):
    text = plan(job(spark, sf001))
    aggregates = [line for line in text.splitlines() if "Aggregate(" in line]
    assert aggregates and all("HashAggregate(" in line and "Object" not in line for line in aggregates)
    assert not any("body" in line or "_elements" in line for line in aggregates)
