"""The daily cycle: outputs, rerun safety and baselines."""

from vigia.plans import daily
from vigia.sources.store import SnapshotStore


def test_cycle_outputs_and_rerun(spark, sf001, scratch):
    first = daily.monitoring_cycle(spark, sf001, store_root=scratch)
    assert set(first) == set(daily.OUTPUTS)
    assert first["execucao"] > 0 and first["empenhos"] > 0
    store = SnapshotStore(spark, scratch)
    run = store.runs("execucao")[-1]
    # A rerun of the same run after a stop diffs against the run before it.
    again = daily.monitoring_cycle(spark, sf001, run_id=run, store_root=scratch)
    assert again == first
    assert store.runs("mudancas_execucao") == [run]


def test_run_without_budget_rows_keeps_the_baseline(spark, sf001, scratch):
    counts = daily.monitoring_cycle(spark, sf001, run_id="20991231T0605", store_root=scratch)
    assert counts == {"execucao": 0, "empenhos": 0, "mudancas_execucao": 0,
                      "mudancas_empenhos": 0}
    assert SnapshotStore(spark, scratch).runs("execucao") == []
