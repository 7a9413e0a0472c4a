"""Small input tables written to a folder, for job tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

MEASURES = ["valOrcadoInicial", "valSuplementado", "valReduzido", "valOrcadoAtualizado",
            "valCongelado", "valDescongelado", "valDisponivel", "valReservado",
            "valCanceladoReserva", "valReservadoLiquido", "valTotalEmpenhado",
            "valAnuladoEmpenho", "valEmpenhadoLiquido", "valLiquidado",
            "valPagoExercicio", "valPagoRestos"]

BUDGET_DDL = ("run_id string, row_seq long, contrato_gestao string, secretaria string, "
              "dotacao string, dotacao_exclusiva boolean, "
              + ", ".join(f"{m} decimal(18,2)" for m in MEASURES)
              + ", data_hora_extracao string")

WATCH_COLS = ["line_seq", "contrato_gestao", "secretaria", "orgao", "uo", "funcao", "subfuncao",
              "programa", "proj_ativ", "despesa", "fonte", "referencia", "destinacao",
              "vinculacao", "categoria", "grupo", "modalidade", "elemento", "dotacao_exclusiva"]
WATCH_DDL = ", ".join(f"{c} {'long' if c == 'line_seq' else 'int' if c == 'dotacao_exclusiva' else 'string'}"
                      for c in WATCH_COLS)

COMMIT_MEASURES = ["valTotalEmpenhado", "valAnuladoEmpenho", "valEmpenhadoLiquido",
                   "valLiquidado", "valPagoExercicio"]
COMMIT_DDL = ("run_id string, row_seq long, codEmpenho string, numCpfCnpj string, "
              "codProcesso string, numeroOriginalContrato string, dotacao_completa string, "
              + ", ".join(f"{m} decimal(18,2)" for m in COMMIT_MEASURES)
              + ", anexo_numDocumento string, data_hora_extracao string")


def budget_row(run_id, seq, dotacao, exclusive=True, stamp=None, **values):
    row = {"run_id": run_id, "row_seq": seq, "contrato_gestao": None, "secretaria": None,
           "dotacao": dotacao, "dotacao_exclusiva": exclusive, "data_hora_extracao": stamp}
    for m in MEASURES:
        v = values.get(m, 0)
        row[m] = None if v is None else Decimal(str(v))
    return row


def commit_row(run_id, seq, code, dotacao, stamp=None, **values):
    row = {"run_id": run_id, "row_seq": seq, "codEmpenho": code, "numCpfCnpj": "1",
           "codProcesso": "0000.0000/0000001-0", "numeroOriginalContrato": values.pop("contract", None),
           "dotacao_completa": dotacao, "anexo_numDocumento": values.pop("attachment", None),
           "data_hora_extracao": stamp}
    for m in COMMIT_MEASURES:
        v = values.get(m, 0)
        row[m] = None if v is None else Decimal(str(v))
    return row


def watch_line(seq, orgao, proj_ativ, sigla, exclusive=1):
    base = dict.fromkeys(WATCH_COLS)
    base.update(line_seq=seq, contrato_gestao=sigla, orgao=orgao, proj_ativ=proj_ativ,
                dotacao_exclusiva=exclusive)
    return base


def write_tables(spark: SparkSession, folder: str, budget=None, commitments=None, watch=None):
    """Write the given rows as the monitor's tables in ``folder``."""
    if budget is not None:
        cols = [c.split()[0] for c in BUDGET_DDL.split(", ")]
        spark.createDataFrame([[r[c] for c in cols] for r in budget], BUDGET_DDL) \
            .write.parquet(f"{folder}/budget_snapshots.parquet")
    if commitments is not None:
        cols = [c.split()[0] for c in COMMIT_DDL.split(", ")]
        spark.createDataFrame([[r[c] for c in cols] for r in commitments], COMMIT_DDL) \
            .write.parquet(f"{folder}/commitment_snapshots.parquet")
    watch = watch if watch is not None else [watch_line(1, "30", "4315", "A")]
    spark.createDataFrame([[r[c] for c in WATCH_COLS] for r in watch], WATCH_DDL) \
        .write.parquet(f"{folder}/watchlist.parquet")
    return folder
