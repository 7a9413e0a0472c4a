"""Plain-Python versions of the landing rules, for checking the Spark jobs."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

import pandas as pd

LIST_FIELDS = {"despesas": "lstDespesas", "empenhos": "lstEmpenhos", "liquidacoes": "lstLiquidacoes",
               "CompromissosPagar": "lstCompromisso"}


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def triage(row) -> tuple[str, list]:
    lf = LIST_FIELDS.get(row["endpoint"])
    status = row["status"]
    if status is None or pd.isna(status) or int(status) != 200 or row["body"] is None:
        return "failed", []
    try:
        obj = json.loads(row["body"], parse_float=Decimal)
    except ValueError:
        return "failed", []
    if not isinstance(obj, dict):
        return "failed", []
    if lf is None or lf not in obj:
        return "missing_list", []
    items = obj[lf]
    if not isinstance(items, list) or not items:
        return "empty", []
    return "ok", items


def money(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        text = value.strip().replace(".", "").replace(",", ".")
        try:
            value = Decimal(text)
        except InvalidOperation:
            return None
    try:
        out = Decimal(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    except (InvalidOperation, TypeError):
        return None
    return out if abs(out) < Decimal("1e16") else None


def elements(root: str, endpoint: str) -> list[tuple[int, int, object]]:
    df = load(root, "api_responses")
    out = []
    for _, row in df[df["endpoint"] == endpoint].iterrows():
        state, items = triage(row)
        if state == "ok":
            out += [(int(row["request_seq"]), i + 1, item) for i, item in enumerate(items)]
    return out


def payables_by_run(root: str, year: int = 2026) -> set[tuple]:
    """Distinct payables of every stored run, from the newest usable answer to each request."""
    answers: dict[tuple, tuple] = {}
    for _, row in load(root, "payment_responses").sort_values("request_seq").iterrows():
        state, items = triage(row)
        if row["endpoint"] == "CompromissosPagar" and state in ("ok", "empty"):
            answers[row["run_id"], tuple(sorted(row["params"]))] = items
    general = {(run, re.sub(r"\D", "", dict(asked)["cnpjCpfCredor"])) for run, asked in answers
               if not any(dict(asked)[k] for k in ("nrNLP", "numeroEmpenho", "nrProcesso"))}
    known = load(root, "commitment_snapshots")[["run_id", "numCpfCnpj"]].dropna().drop_duplicates()
    scope = general & {(run, re.sub(r"\D", "", creditor)) for run, creditor in known.itertuples(index=False)}
    text = lambda v: v if v is None or isinstance(v, str) else str(v)
    return {(run, *(text(r.get(c)) for c in ("nrNLP", "numeroEmpenho", "nrProcesso", "cnpjCpfCredor")), int(r["anoEmpenho"]),
             r.get("datVencimento"), money(r.get("valCompromisso")), r.get("txtSituacao"))
            for (run, _), items in answers.items() for r in items
            if isinstance(r, dict) and str(r.get("anoEmpenho")) == str(year)
            and (run, re.sub(r"\D", "", text(r.get("cnpjCpfCredor")) or "")) in scope}


def collapse(anexos) -> dict:
    if not isinstance(anexos, list):
        return {}
    out: dict[str, list[str]] = {}
    for item in anexos:
        if isinstance(item, dict):
            for k, v in item.items():
                if v is None:
                    continue
                text = v if isinstance(v, str) else json.dumps(v)
                out.setdefault(k, []).append(text)
    return {k: " | ".join(v) for k, v in out.items()}


PLAIN = re.compile(r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
