"""The payment chain against a service reached through a transport."""

import json
import sys

import pytest
from pyspark import cloudpickle

from vigia.plans import payments

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CREDITOR = "47210385000170"


class FakeFinanceService:
    """Settlements and payables made up for the test."""

    settlements = {"10": [{"codLiquidacao": "900.0", "codEmpenho": "10", "anoEmpenho": 2026,
                           "codEmpresa": "01", "valLiquidacao": "1.000,00"}]}
    payables = [
        {"nrNLP": "900", "numeroEmpenho": "99", "nrProcesso": None, "cnpjCpfCredor": CREDITOR,
         "anoEmpenho": 2026, "valCompromisso": 10.0},
        {"nrNLP": None, "numeroEmpenho": "10", "nrProcesso": None, "cnpjCpfCredor": CREDITOR,
         "anoEmpenho": 2026, "valCompromisso": 20.0},
    ]

    def __init__(self, creditor_fails=False):
        self.creditor_fails = creditor_fails

    def __call__(self, endpoint, params):
        if endpoint == "liquidacoes":
            return 200, json.dumps({"lstLiquidacoes": self.settlements.get(params["codEmpenho"], [])}), None
        nlp, emp, proc = params["nrNLP"], params["numeroEmpenho"], params["nrProcesso"]
        if not (nlp or emp or proc):
            if self.creditor_fails:
                return 500, None, "error"
            return 200, json.dumps({"lstCompromisso": []}), None
        hits = [p for p in self.payables
                if (nlp and p["nrNLP"] == nlp) or (emp and p["numeroEmpenho"] == emp)]
        return 200, json.dumps({"lstCompromisso": hits}), None


def commitments(spark):
    return spark.createDataFrame(
        [("10.0", CREDITOR, "0000.0000/0000001-0"), ("10", CREDITOR, None)],
        "codEmpenho string, numCpfCnpj string, codProcesso string")


def test_chain_through_the_service(spark, scratch):
    got = payments.payment_chain_from_service(commitments(spark), FakeFinanceService(), CREDITOR,
                                              2026, scratch)
    assert sorted((r["nrNLP"] or "", r["numeroEmpenho"]) for r in got.collect()) == [
        ("", "10"), ("900", "99")]
    settlements = spark.read.parquet(f"{scratch}/liquidacoes").collect()
    assert [str(s["valLiquidacao"]) for s in settlements] == ["1000.00"]


def test_a_failed_creditor_request_fails_the_chain(spark, scratch):
    with pytest.raises(RuntimeError):
        payments.payment_chain_from_service(commitments(spark), FakeFinanceService(True), CREDITOR,
                                            2026, scratch)


def test_settlements_once_per_feed_row_or_per_commitment_row(spark):
    commitments_df = spark.createDataFrame(
        [("7", "1", None), ("7.0", "1", None), ("8", "1", None)],
        "codEmpenho string, numCpfCnpj string, codProcesso string")
    feed = spark.createDataFrame(
        [("s1", "007", 2026, "01 "), ("s2", "8", 2026, "1"), ("s3", "8", 2025, "01")],
        "codLiquidacao string, codEmpenho string, anoEmpenho int, codEmpresa string")
    once = payments.settlements_for(commitments_df, feed, 2026)
    per_row = payments.settlements_for(commitments_df, feed, 2026, distinct_keys=False)
    assert [r["codLiquidacao"] for r in once.collect()] == ["s1"]
    assert sorted(r["codLiquidacao"] for r in per_row.collect()) == ["s1", "s1"]
