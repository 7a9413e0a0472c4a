"""Freshness, the delivery gate, digest escaping and the outbox."""

import os

from pyspark.sql import functions as F

from builders import budget_row, commit_row, write_tables
from vigia.plans import notify

P, C = "20261116T0605", "20261117T0605"
K = "30.10.11.334.3019.4315.33508500.0"


def recipients(spark, folder):
    # Addresses and names below are made up for the test.
    rows = [(1, " Ana@Example.org ", " Ana ", " f "), (2, "sem-arroba", "X", "M"),
            (3, None, "Y", "F"), (4, "b@example.org", None, None), (5, "b@example.org", "  ", "x")]
    spark.createDataFrame(rows, "row_no long, email string, nome string, genero string") \
        .write.parquet(os.path.join(folder, "recipients.parquet"))


def monitor(spark, folder, budget_stamp, commit_stamp):
    write_tables(
        spark, folder,
        budget=[budget_row(P, 1, "30.1.1.1.1.4315.1.00.1.005.0001", stamp="16/11/2026 06:05:00"),
                budget_row(C, 2, "30.1.1.1.1.4315.1.00.1.005.0001", stamp=budget_stamp,
                           valDisponivel=5),
                budget_row(C, 3, "30.1.1.1.1.4316.1.00.1.005.0001", stamp=budget_stamp,
                           valDisponivel=7)],
        commitments=[commit_row(P, 1, "1", K, stamp="16/11/2026 06:05:00"),
                     commit_row(C, 2, "1", K, stamp=commit_stamp, valLiquidado=3)])
    recipients(spark, folder)
    return folder


def bodies(spark, outbox):
    """The whole text of each message."""
    sections = spark.read.parquet(outbox.first()["digest_path"])
    out = {}
    for r in notify.message_bodies(outbox, sections).orderBy("row_no", "place").collect():
        out[r["row_no"]] = out.get(r["row_no"], "") + r["html"]
    return out


def test_valid_recipients_and_greetings(spark, scratch):
    folder = monitor(spark, scratch, "17/11/2026 06:05:00", "17/11/2026 06:05:00")
    got = {r["row_no"]: (r["email"], r["nome"], r["genero"]) for r in
           notify.valid_recipients(spark, folder).collect()}
    assert got == {1: ("Ana@Example.org", "Ana", "F"), 4: ("b@example.org", "Destinatário", "M"),
                   5: ("b@example.org", "Destinatário", "X")}
    greet = {r["row_no"]: r["salutation"] for r in notify.recipient_salutations(spark, folder).collect()}
    assert greet == {1: "Prezada", 4: "Prezado", 5: "Prezado"}


def test_freshness_states(spark, scratch):
    folder = monitor(spark, scratch, "2026-11-17 06:05:00", None)
    got = {r["report"]: r["freshness"] for r in
           notify.report_freshness(spark, folder, today="17/11/2026").collect()}
    assert got == {"execucao": "fresh", "empenhos": "undated"}
    stale = {r["report"]: r["freshness"] for r in
             notify.report_freshness(spark, folder, today="18/11/2026").collect()}
    assert stale == {"execucao": "stale", "empenhos": "undated"}


def test_stale_reports_give_an_empty_outbox(spark, scratch):
    folder = monitor(spark, scratch, "16/11/2026 06:05:00", "16/11/2026 06:05:00")
    assert notify.notification_outbox(spark, folder, today="17/11/2026").count() == 0
    gate = notify.delivery_gate(spark, folder, today="17/11/2026").first()
    assert (gate["recipients"], gate["attachments"], gate["proceed"]) == (3, [], False)


def test_outbox_carries_the_digest_of_fresh_reports(spark, scratch):
    folder = monitor(spark, scratch, "17/11/2026 06:05:00", "16/11/2026 06:05:00")
    outbox = notify.notification_outbox(spark, folder, today="17/11/2026")
    out, digests = outbox.collect(), bodies(spark, outbox)
    assert sorted(r["row_no"] for r in out) == [1, 4, 5]
    first = out[0].asDict() | {"digest_html": digests[out[0]["row_no"]]}
    assert set(digests) == {1, 4, 5} and len(set(digests.values())) == 1
    assert first["attachments"] == ["execucao"]
    assert first["subject"] == "Relatório Atualizado - 17/11/2026"
    assert "Mudanças na Execução Orçamentária" in first["digest_html"]
    assert "Mudanças nos Empenhos" not in first["digest_html"]
    assert "R$ 7,00" in first["digest_html"]


def test_digest_escapes_cells(spark):
    rows = spark.createDataFrame(
        [("execucao", "<b>&</b>", "", "30.1", "valDisponivel", "R$ 1,00", "R$ 2,00", "x > y")],
        "report string, sigla_orgao string, processo_sei string, dotacao string, "
        "campo_alterado string, valor_anterior string, valor_atualizado string, detalhes string")
    fresh = spark.createDataFrame([("execucao", "fresh")], "report string, freshness string")
    html = notify.render_digest(rows, fresh).first()["html"]
    assert "<td>&lt;b&gt;&amp;&lt;/b&gt;</td>" in html and "x &gt; y" in html


def test_digest_holds_every_row(spark):
    rows = spark.range(5000).select(
        F.lit("empenhos").alias("report"), F.lit("S").alias("sigla_orgao"),
        F.lit("p").alias("processo_sei"), F.format_string("%04d", "id").alias("dotacao"),
        F.lit("valLiquidado").alias("campo_alterado"), F.lit("a").alias("valor_anterior"),
        F.lit("b").alias("valor_atualizado"), F.lit("").alias("detalhes"))
    fresh = rows.sparkSession.createDataFrame([("empenhos", "fresh")], "report string, freshness string")
    section = notify.render_digest(rows, fresh).first()
    assert section["rows_total"] == 5000
    assert section["html"].count("<tr><td>") == 5000 and "<td>4999</td>" in section["html"]


def test_long_digest_is_stored_once_in_numbered_parts(spark, scratch, monkeypatch):
    folder = monitor(spark, scratch, "17/11/2026 06:05:00", "17/11/2026 06:05:00")
    rows = spark.range(3000).select(
        F.when(F.col("id") < 2900, "execucao").otherwise("empenhos").alias("report"),
        F.when(F.col("id") % 3 == 0, "A").otherwise("B").alias("sigla_orgao"),
        F.lit("p").alias("processo_sei"), F.format_string("n%04d", "id").alias("dotacao"),
        F.lit("valLiquidado").alias("campo_alterado"), F.lit("a").alias("valor_anterior"),
        F.lit("b").alias("valor_atualizado"), F.lit("").alias("detalhes"))
    monkeypatch.setattr(notify, "SECTION_ROWS", 500)
    monkeypatch.setattr(notify, "_materialized_reports", lambda *_: rows)
    outbox = notify.notification_outbox(spark, folder, today="17/11/2026", out_root=f"{scratch}/out")
    out = outbox.collect()
    assert sorted(r["row_no"] for r in out) == [1, 4, 5] and {len(r["digest_sections"]) for r in out} == {7}
    sections = spark.read.parquet(f"{scratch}/out/digest_sections").collect()
    assert len(sections) == 7 and max(r["html"].count("<tr><td>") for r in sections) < 750
    for html in bodies(spark, outbox).values():
        assert html.count("<tr><td>") == 3000 and all(f"<td>n{i:04d}</td>" in html for i in range(3000))
        assert html.index("(1/6)") < html.index("(6/6)") < html.index("Mudanças nos Empenhos")


def test_outbox_rows_carry_the_run(spark, scratch):
    folder = monitor(spark, scratch, "17/11/2026 06:05:00", "17/11/2026 06:05:00")
    runs = {r["run_id"] for r in notify.notification_outbox(spark, folder, today="17/11/2026").collect()}
    assert runs == {C}
