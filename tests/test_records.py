"""Triage, record unpacking and attachments on made-up response bodies."""

from decimal import Decimal

from pyspark.sql import functions as F

from vigia.operators.records import (BUDGET_RECORD, classify_responses, collapse_attachments,
                                     explode_elements, parse_records)

# Response bodies below are made up for the tests.
BODIES = [
    (1, "despesas", 200, '{"lstDespesas": [{"codOrgao": 6, "valDisponivel": "1.234,56", '
                         '"valReduzido": 100.005, "valCongelado": null, "codFonteRecurso": "01", '
                         '"anoDotacao": 2026, "novo": "x", "modifiedMode": "S"}]}'),
    (2, "despesas", 200, '{"lstDespesas": []}'),
    (3, "despesas", 200, '{"lstDespesas": null}'),
    (4, "despesas", 200, '{"outra": 1}'),
    (5, "despesas", 500, None),
    (6, "despesas", None, None),
    (7, "despesas", 200, '{"lstDespesas": [{"codOrgao": 1'),
    (8, "despesas", 200, '[1, 2]'),
    (10, "despesas", 200, '{"lstDespesas": [{"codOrgao": 1}]} junk'),
    (11, "despesas", 200, '{"lstDespesas": [{"codOrgao": 1}]} {}'),
    (9, "empenhos", 200, '{"metaDados": {"qtdPaginas": 2}, "lstEmpenhos": [{"codEmpenho": 123.0}, 7]}'),
]


def frame(spark):
    return spark.createDataFrame(
        [(s, "r", e, {}, st, b, None) for s, e, st, b in BODIES],
        "request_seq long, run_id string, endpoint string, params map<string,string>, "
        "status int, body string, error string")


def test_triage_classes_and_counts(spark):
    got = {r["request_seq"]: (r["triage"], r["records"]) for r in
           classify_responses(frame(spark)).select("request_seq", "triage", "records").collect()}
    assert got == {1: ("ok", 1), 2: ("empty", 0), 3: ("empty", 0), 4: ("missing_list", 0),
                   5: ("failed", 0), 6: ("failed", 0), 7: ("failed", 0), 8: ("failed", 0),
                   9: ("ok", 2), 10: ("failed", 0), 11: ("failed", 0)}


def test_unpack_keeps_codes_as_written_and_reads_money(spark):
    el = explode_elements(classify_responses(frame(spark)).where("endpoint = 'despesas'"),
                          ["request_seq"])
    rec = parse_records(el, BUDGET_RECORD, extras=["novo", "modifiedMode"]).first()
    assert rec["codOrgao"] == "6" and rec["codFonteRecurso"] == "01" and rec["pos"] == 1
    assert rec["valDisponivel"] == Decimal("1234.56")
    assert rec["valReduzido"] == Decimal("100.00")
    assert rec["valCongelado"] is None
    assert rec["anoDotacao"] == 2026
    assert rec["novo"] == "x"
    assert "modifiedMode" not in rec.asDict()


def test_non_object_elements_do_not_void_their_neighbours(spark):
    el = explode_elements(classify_responses(frame(spark)).where("endpoint = 'empenhos'"),
                          ["request_seq"])
    rows = el.select("pos", F.get_json_object("_element", "$.codEmpenho").alias("c")).collect()
    assert [(r["pos"], r["c"]) for r in rows] == [(1, "123.0"), (2, None)]


def test_collapse_attachments(spark):
    values = [
        '[{"a": 1, "b": null}, 7, {"a": 2, "b": "x"}]',
        '[{"t": "Parecer", "f": true}, null, "s", {"t": "Ofício", "f": false}]',
        "[]", None, '"abc"', '{"a": 1}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r["m"] for r in df.select("i", collapse_attachments(F.col("v")).alias("m"))
           .orderBy("i").collect()]
    assert got == [{"a": "1 | 2", "b": "x"}, {"t": "Parecer | Ofício", "f": "true | false"},
                   {}, {}, {}, {}]


def test_fields_that_differ_only_in_case_and_new_money_fields(spark, scratch):
    # A made-up record.
    text = '{"valDisponivel": 1, "VALDISPONIVEL": "2,50", "valNovo": "1.000,00", "valnovo": 3, "Pos": "p"}'
    el = spark.createDataFrame([(1, text)], "pos int, _element string")
    extras = ["VALDISPONIVEL", "valNovo", "valnovo", "Pos"]
    rec = parse_records(el, BUDGET_RECORD, extras, money_prefix="val")
    rec.write.parquet(f"{scratch}/out")
    row = spark.read.parquet(f"{scratch}/out").first()
    assert (row["valDisponivel"], row["VALDISPONIVEL_2"]) == (Decimal("1.00"), "2,50")
    assert (row["valNovo"], row["valnovo_2"], row["Pos_2"]) == (Decimal("1000.00"), Decimal("3.00"), "p")


def test_each_record_is_parsed_once(spark):
    el = explode_elements(classify_responses(frame(spark)), ["request_seq"])
    plan = parse_records(el, BUDGET_RECORD)._jdf.queryExecution().optimizedPlan().toString()
    assert "StructField(valDisponivel" in plan or "valDisponivel" in plan
    assert len({part.split("),")[0] for part in plan.split("from_json(")[1:] if "StructField(codOrgao" in part}) <= 1
