"""Commitment change report on hand-built snapshots."""

from builders import commit_row, write_tables
from vigia.plans import commitments

P, C = "20261101T0605", "20261102T0605"
K = "30.10.11.334.3019.4315.33508500.0"


def test_commitment_diff_cases(spark, scratch):
    rows = [
        # new item: reported under valEmpenhadoLiquido carrying the total
        commit_row(C, 1, "100", K, valTotalEmpenhado=100, valEmpenhadoLiquido=80),
        # two measures change: two rows
        commit_row(P, 2, "200", K, valLiquidado=1, valPagoExercicio=1),
        commit_row(C, 3, "200", K, valLiquidado=2, valPagoExercicio=3),
        # only the contract and an attachment change: nothing
        commit_row(P, 4, "300", K, contract="A", attachment="1"),
        commit_row(C, 5, "300", K, contract="B", attachment="2"),
        # code 400.0 becomes 400: same item, nothing
        commit_row(P, 6, "400.0", K),
        commit_row(C, 7, " 400 ", K),
        # same code under another budget key: an addition
        commit_row(P, 8, "500", K),
        commit_row(C, 9, "500", K + "9", valTotalEmpenhado=7),
        # null measure on one side and 0 on the other: nothing
        commit_row(P, 10, "600", K, valLiquidado=None),
        commit_row(C, 11, "600", K, valLiquidado=0),
    ]
    folder = write_tables(spark, scratch, commitments=rows)
    got = sorted((r["cod_empenho"], r["dotacao"], r["campo_alterado"], r["valor_anterior"],
                  r["valor_atualizado"])
                 for r in commitments.commitment_change_report(spark, folder).collect())
    assert got == [
        ("100", K, "valEmpenhadoLiquido", "R$ 0,00", "R$ 100,00"),
        ("200", K, "valLiquidado", "R$ 1,00", "R$ 2,00"),
        ("200", K, "valPagoExercicio", "R$ 1,00", "R$ 3,00"),
        ("500", K + "9", "valEmpenhadoLiquido", "R$ 0,00", "R$ 7,00"),
    ]


def test_measure_on_one_side_only_is_not_a_change(spark, scratch):
    rows = [commit_row(P, 1, "1", K, valLiquidado=1), commit_row(C, 2, "1", K, valLiquidado=1)]
    folder = write_tables(spark, scratch, commitments=rows)
    prev = spark.read.parquet(f"{folder}/commitment_snapshots.parquet").drop("valPagoExercicio")
    cur = spark.read.parquet(f"{folder}/commitment_snapshots.parquet")
    assert "valPagoExercicio" not in commitments.comparable_measures(prev, cur)
