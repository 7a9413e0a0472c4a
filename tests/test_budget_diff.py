"""Budget change report on hand-built snapshots."""

from builders import budget_row, watch_line, write_tables
from vigia.plans import budget

P, C = "20261101T0605", "20261102T0605"


def report(spark, folder):
    rows = budget.budget_change_report(spark, folder).collect()
    return {r["dotacao"]: r for r in rows}


def test_budget_diff_cases(spark, scratch):
    rows = [
        # new exclusive line -> added
        budget_row(C, 1, "30.1.1.1.1.4315.1.00.1.005.0001", valDisponivel=100),
        # new non-exclusive line -> nothing
        budget_row(C, 2, "30.1.1.1.1.4316.1.00.1.005.0001", exclusive=False, valDisponivel=5),
        # removed line -> nothing
        budget_row(P, 3, "30.9.9.9.9.9999.1.00.1.005.0001", valDisponivel=100),
        # float noise below a cent -> nothing (stored values are already 2 places)
        budget_row(P, 4, "30.2.2.2.2.2222.1.00.1.005.0001", valDisponivel=100),
        budget_row(C, 5, "30.2.2.2.2.2222.1.00.1.005.0001", valDisponivel=100.00),
        # null then 0 -> nothing
        budget_row(P, 6, "30.3.3.3.3.3333.1.00.1.005.0001", valDisponivel=None),
        budget_row(C, 7, "30.3.3.3.3.3333.1.00.1.005.0001", valDisponivel=0),
        # available only
        budget_row(P, 8, "30.4.4.4.4.4444.1.00.1.005.0001", valDisponivel=100),
        budget_row(C, 9, "30.4.4.4.4.4444.1.00.1.005.0001", valDisponivel=90),
        # drivers only, one row with both explanations
        budget_row(P, 10, "30.5.5.5.5.5555.1.00.1.005.0001", valSuplementado=50, valCongelado=10),
        budget_row(C, 11, "30.5.5.5.5.5555.1.00.1.005.0001", valSuplementado=20, valCongelado=15),
        # previously not exclusive, now exclusive -> modified, not added
        budget_row(P, 12, "30.6.6.6.6.6666.1.00.1.005.0001", exclusive=False, valDisponivel=100),
        budget_row(C, 13, "30.6.6.6.6.6666.1.00.1.005.0001", valDisponivel=90),
        # repeated line in C: the last row (100) wins -> nothing
        budget_row(P, 14, "30.7.7.7.7.7777.1.00.1.005.0001", valDisponivel=100),
        budget_row(C, 15, "30.7.7.7.7.7777.1.00.1.005.0001", valDisponivel=90),
        budget_row(C, 16, "30.7.7.7.7.7777.1.00.1.005.0001", valDisponivel=100),
        # other measures never give rows
        budget_row(P, 17, "30.8.8.8.8.8888.1.00.1.005.0001", valLiquidado=1),
        budget_row(C, 18, "30.8.8.8.8.8888.1.00.1.005.0001", valLiquidado=2),
    ]
    folder = write_tables(spark, scratch, budget=rows,
                          watch=[watch_line(1, "30", "4315", "A"), watch_line(2, "30", "2100", "B")])
    got = report(spark, folder)
    assert set(got) == {"30.1.1.1.1.4315.1.00.1.005.0001", "30.4.4.4.4.4444.1.00.1.005.0001",
                        "30.5.5.5.5.5555.1.00.1.005.0001", "30.6.6.6.6.6666.1.00.1.005.0001"}
    added = got["30.1.1.1.1.4315.1.00.1.005.0001"]
    assert (added["tipo_mudanca"], added["valor_anterior"], added["valor_atualizado"],
            added["sigla_orgao"]) == ("ADICIONADA", "R$ 0,00", "R$ 100,00", "A")
    only_available = got["30.4.4.4.4.4444.1.00.1.005.0001"]
    assert only_available["detalhes"] == "Apenas Disponível alterado"
    assert only_available["sigla_orgao"] == "B"
    drivers = got["30.5.5.5.5.5555.1.00.1.005.0001"]
    assert drivers["detalhes"] == "Suplementado (R$ 30,00); Congelado (R$ 5,00)"
    assert drivers["valor_anterior"] == drivers["valor_atualizado"] == "R$ 0,00"
    assert got["30.6.6.6.6.6666.1.00.1.005.0001"]["tipo_mudanca"] == "MODIFICADA"


def test_no_previous_run_means_every_exclusive_line_is_added(spark, scratch):
    rows = [budget_row(C, 1, "30.1.1.1.1.4315.1.00.1.005.0001", valDisponivel=1),
            budget_row(C, 2, "30.1.1.1.1.4316.1.00.1.005.0001", exclusive=None, valDisponivel=1)]
    folder = write_tables(spark, scratch, budget=rows)
    got = report(spark, folder)
    assert list(got) == ["30.1.1.1.1.4315.1.00.1.005.0001"]
    assert got["30.1.1.1.1.4315.1.00.1.005.0001"]["tipo_mudanca"] == "ADICIONADA"


def test_diff_of_a_run_with_itself_is_empty(spark, scratch):
    base = [budget_row(P, i, f"30.1.1.1.1.{4000 + i}.1.00.1.005.0001", valDisponivel=i)
            for i in range(1, 30)]
    same = [dict(r, run_id=C, row_seq=r["row_seq"] + 100) for r in base]
    folder = write_tables(spark, scratch, budget=base + same)
    assert budget.budget_change_report(spark, folder).count() == 0


def test_report_stamp_is_the_current_run_stamp_day_first(spark, scratch):
    rows = [budget_row(P, 1, "30.1.1.1.1.1.1.00.1.005.0001", stamp="01/11/2026 06:05:07"),
            budget_row(C, 2, "30.1.1.1.1.4315.1.00.1.005.0001", stamp=None, valDisponivel=1),
            budget_row(C, 3, "30.1.1.1.1.4316.1.00.1.005.0001", stamp="2026-11-02 06:05:08",
                       valDisponivel=1)]
    folder = write_tables(spark, scratch, budget=rows)
    stamps = {r["data_hora_extracao"] for r in budget.budget_change_report(spark, folder).collect()}
    assert stamps == {"02/11/2026 06:05:08"}


def test_history_reports_a_returning_line_as_added_again(spark, scratch):
    r1, r2, r3 = "20261101T0605", "20261102T0605", "20261103T0605"
    k = "30.1.1.1.1.4315.1.00.1.005.0001"
    rows = [budget_row(r1, 1, k, valDisponivel=1), budget_row(r1, 2, "30.2.2.2.2.2.2.00.2.005.0001"),
            budget_row(r2, 3, "30.2.2.2.2.2.2.00.2.005.0001"),
            budget_row(r3, 4, k, valDisponivel=1), budget_row(r3, 5, "30.2.2.2.2.2.2.00.2.005.0001")]
    folder = write_tables(spark, scratch, budget=rows)
    got = [(r["run_id"], r["tipo_mudanca"]) for r in
           budget.budget_change_history(spark, folder).where(f"dotacao = '{k}'").collect()]
    assert got == [(r3, "ADICIONADA")]


def test_lookups_pad_both_sides_and_skip_blank_acronyms(spark, scratch):
    rows = [budget_row(C, 1, "06.1.1.1.1.0315.1.00.1.005.0001", valDisponivel=1),
            budget_row(C, 2, "6.1.1.1.1.315.1.00.1.005.0001", valDisponivel=1),
            budget_row(C, 3, "07.1.1.1.1.0001.1.00.1.005.0001", valDisponivel=1)]
    watch = [watch_line(1, "6", "315", "A"), watch_line(2, "06 ", "0999", " B "),
             watch_line(3, "07", "0001", "  "), watch_line(4, "07", "0002", "C")]
    folder = write_tables(spark, scratch, budget=rows, watch=watch)
    got = {r["dotacao"]: r["sigla_orgao"] for r in budget.budget_change_report(spark, folder).collect()}
    assert got == {"06.1.1.1.1.0315.1.00.1.005.0001": "A", "6.1.1.1.1.315.1.00.1.005.0001": "A",
                   "07.1.1.1.1.0001.1.00.1.005.0001": "C"}


def test_report_lists_additions_first_then_by_line(spark, scratch):
    rows = [budget_row(P, 1, "30.9.9.9.9.9.1.00.1.005.0001", valDisponivel=1),
            budget_row(P, 2, "30.1.1.1.1.1.1.00.1.005.0001", valDisponivel=1),
            budget_row(C, 3, "30.9.9.9.9.9.1.00.1.005.0001", valDisponivel=2),
            budget_row(C, 4, "30.1.1.1.1.1.1.00.1.005.0001", valDisponivel=2),
            budget_row(C, 5, "30.5.5.5.5.5.1.00.1.005.0001", valDisponivel=2),
            budget_row(C, 6, "30.2.2.2.2.2.1.00.1.005.0001", valDisponivel=2)]
    folder = write_tables(spark, scratch, budget=rows)
    got = [(r["tipo_mudanca"], r["dotacao"][:4]) for r in budget.budget_change_report(spark, folder).collect()]
    assert got == [("ADICIONADA", "30.2"), ("ADICIONADA", "30.5"),
                   ("MODIFICADA", "30.1"), ("MODIFICADA", "30.9")]
