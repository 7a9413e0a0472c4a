"""Payable changes against a plain version; periods and positions on hand-built runs."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from builders import budget_row, watch_line, write_tables
from vigia.plans import history
from vigia.sources.store import SnapshotStore

RUNS = [f"2026110{d}T0605" for d in range(1, 6)]
LINE = "30.1.1.1.1.4315.1.00.1.005.0001"


def code(text):
    if text is None:
        return ""
    text = text.strip()
    if re.fullmatch(r"[0-9]*\.?[0-9]*", text) and re.search("[0-9]", text):
        return text.split(".")[0].lstrip("0") or "0"
    return text


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_payable_changes(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    held = {}
    for run, nlp, commitment, process, creditor, _, due, amount, status in brute.payables_by_run(root):
        key = (re.sub(r"\D", "", creditor), code(nlp), code(commitment), re.sub(r"[./-]", "", process or ""), due, amount)
        held.setdefault(run, {}).setdefault(key, set()).add((status or "").strip())
    answered = {}
    commitments = spark.read.parquet(f"{root}/commitment_snapshots.parquet")
    responses = spark.read.parquet(f"{root}/payment_responses.parquet")
    for r in history.answered_creditors(commitments, responses, 2026).collect():
        answered.setdefault(r["creditor"], []).append(r["run_id"])
    want = set()
    for run, payables in held.items():
        for key, status in payables.items():
            last = max((r for r in answered[key[0]] if r < run), default=None)
            before = held.get(last, {}).get(key)
            if before != status:
                want.add((run, "ADICIONADA" if before is None else "MODIFICADA", *key, tuple(sorted(before or ())), tuple(sorted(status))))
    rows = history.payable_change_history(spark, root).collect()
    got = {(*r[:8], tuple(r[8]), tuple(r[9])) for r in rows}
    assert len(rows) == len(got) and got == want and {w[1] for w in want} == {"ADICIONADA", "MODIFICADA"}


def test_periods_end_with_changes_and_bridge_missing_runs(spark, scratch):
    values = [(0, 5), (2, 5), (3, None), (4, 5)]
    rows = [budget_row(RUNS[i], i, LINE, valDisponivel=v) for i, v in values] + [budget_row(RUNS[1], 9, "other", exclusive=None)]
    rows.append(budget_row(RUNS[0], -1, LINE, valDisponivel=77))  # replaced by a later row of the same run
    got = history.budget_line_periods(spark, write_tables(spark, scratch, budget=rows)).where(F.col("dotacao") == LINE).orderBy("valid_from").collect()
    assert [(r["valid_from"], r["valid_to"], r["runs"], r["missed"], r["valDisponivel"]) for r in got] == [
        (RUNS[0], RUNS[2], 2, [RUNS[1]], Decimal(5)), (RUNS[3], RUNS[3], 1, [], Decimal(0)), (RUNS[4], RUNS[4], 1, [], Decimal(5))]


def test_position_sheet_shows_money_as_text(spark, scratch):
    rows = [budget_row(RUNS[0], 1, LINE, valDisponivel=1), budget_row(RUNS[1], 2, LINE, valDisponivel=1234.5, valReservadoLiquido=None),
            budget_row(RUNS[1], 3, LINE + "2", valDisponivel=-1000, valPagoExercicio=2), budget_row(RUNS[1], 4, "99.9", exclusive=None, valDisponivel=7)]
    folder = write_tables(spark, f"{scratch}/in", budget=rows, watch=[watch_line(1, "30", "4315", "cg-a")])
    got = {(r["run_id"], r["sigla_orgao"], r["dotacao_exclusiva"]): (r["linhas"], r["valor_disponivel"], r["saldo_dotacao"])
           for r in history.contract_position_report(spark, folder, out_root=f"{scratch}/out").collect()}
    assert got == {(RUNS[0], "CG-A", True): (1, Decimal(1), Decimal(1)), (RUNS[1], "CG-A", True): (2, Decimal("234.5"), Decimal(-1000)),
                   (RUNS[1], "", False): (1, Decimal(7), Decimal(7))}
    sheet = SnapshotStore(spark, f"{scratch}/out", key="run").read("posicao_contratos")
    assert {(r["run_id"], r["sigla_orgao"], r["linhas"], r["valor_disponivel"], r["saldo_dotacao"], r["valor_pago"]) for r in sheet.collect()} == {
        (RUNS[1], "CG-A", 2, "R$ 234,50", "R$ -1.000,00", "R$ 2,00"), (RUNS[1], "", 1, "R$ 7,00", "R$ 7,00", "R$ 0,00")}
