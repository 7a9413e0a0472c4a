"""Landing jobs against plain-Python versions of the same rules."""

import json
from decimal import Decimal

import pytest

import brute
from vigia.plans import landing


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_budget_records(spark, root):
    expected = {}
    for seq, pos, item in brute.elements(root, "despesas"):
        if isinstance(item, dict):
            expected[(seq, pos)] = (brute.money(item.get("valDisponivel")),
                                    None if item.get("codOrgao") is None else str(item.get("codOrgao")))
    got = {(r["request_seq"], r["pos"]): (r["valDisponivel"], r["codOrgao"]) for r in
           landing.unpack_budget_records(spark, root).collect()}
    got = {k: v for k, v in got.items() if k in expected or v != (None, None)}
    assert got == expected


def test_brazilian_amounts(spark, root):
    expected = {}
    for endpoint in ("despesas", "empenhos"):
        for seq, pos, item in brute.elements(root, endpoint):
            if isinstance(item, dict):
                for k, v in item.items():
                    if k.startswith("val") and isinstance(v, str):
                        expected[(seq, pos, k)] = (v, brute.money(v))
    got = {(r["request_seq"], r["pos"], r["field"]): (r["text"], r["amount"]) for r in
           landing.parse_br_amounts(spark, root).collect()}
    assert got == expected


def test_numeric_profile(spark, root):
    values, numeric = {}, {}
    for _, _, item in brute.elements(root, "despesas"):
        if not isinstance(item, dict):
            continue
        for k, v in item.items():
            values.setdefault(k, 0)
            numeric.setdefault(k, False)
            if v is None:
                continue
            values[k] += 1
            if (isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)) or (
                    isinstance(v, str) and brute.PLAIN.match(v.strip())):
                numeric[k] = True
    got = {r["field"]: (r["values"], r["numeric"]) for r in
           landing.numeric_column_profile(spark, root).collect()}
    assert got == {k: (values[k], numeric[k]) for k in values}


def test_page_requests(spark, root):
    df = brute.load(root, "api_responses")
    emp = df[df["endpoint"] == "empenhos"].copy()
    emp["creditor"] = emp["params"].map(lambda p: dict(p).get("numCpfCnpj"))
    emp["page"] = emp["params"].map(lambda p: dict(p).get("numPagina"))
    expected = set()
    for (run, creditor), g in emp[emp["page"] == "1"].groupby(["run_id", "creditor"]):
        first = g.sort_values("request_seq").iloc[0]
        if first["status"] != 200 or first["body"] is None:
            continue
        try:
            meta = json.loads(first["body"]).get("metaDados")
        except (ValueError, AttributeError):
            continue
        n = meta.get("qtdPaginas") if isinstance(meta, dict) else None
        if isinstance(n, int) and not isinstance(n, bool) and n >= 1:
            expected |= {(run, creditor, p) for p in range(1, n + 1)}
    got = {(r["run_id"], r["numCpfCnpj"], r["page"]) for r in
           landing.commitment_page_requests(spark, root).collect()}
    assert got == expected


def test_commitment_attachments_and_census(spark, root):
    recs = {(r["request_seq"], r["pos"]): r for r in landing.unpack_commitment_records(spark, root)
            .select("request_seq", "pos", "run_id", "anexos").collect()}
    got = {(r["request_seq"], r["pos"]): r["attachments"] for r in
           landing.commitment_attachments(spark, root).collect()}
    assert set(got) == set(recs)
    census = {}
    for key, rec in recs.items():
        parsed = json.loads(rec["anexos"]) if rec["anexos"] else None
        expected = brute.collapse(parsed)
        assert got[key] == expected, key
        for k in expected:
            census[(rec["run_id"], "anexo_" + k)] = census.get((rec["run_id"], "anexo_" + k), 0) + 1
    got_census = {(r["run_id"], r["anexo_column"]): r["records"] for r in
                  landing.attachment_key_census(spark, root).collect()}
    assert got_census == census


def test_commitment_keys_masks_and_acronyms(spark, root):
    keys = {(r["request_seq"], r["pos"]): r["dotacao_completa"]
            for r in landing.commitment_budget_keys(spark, root).collect()}
    masks = {(r["request_seq"], r["pos"]): r["codProcesso"]
             for r in landing.masked_process_numbers(spark, root).collect()}
    siglas = {(r["request_seq"], r["pos"]): r["sigla_orgao"]
              for r in landing.commitment_acronyms(spark, root).collect()}
    w = brute.load(root, "watchlist").sort_values("line_seq")
    by_project, by_agency = {}, {}
    for _, line in w.iterrows():
        sigla = (line["contrato_gestao"] or "").strip()
        if not sigla:
            continue
        agency = (line["orgao"] or "").strip().zfill(2)
        project = (line["proj_ativ"] or "").strip().zfill(4)
        by_project[(agency, project)] = sigla
        by_agency[agency] = sigla
    recs = landing.unpack_commitment_records(spark, root).collect()
    assert len(recs) == len(keys) == len(masks) == len(siglas)
    for r in recs:
        k = (r["request_seq"], r["pos"])
        c = {f: ("" if r[f] is None else r[f]) for f in (
            "codOrgao", "codUnidade", "codFuncao", "codSubFuncao", "codPrograma",
            "codProjetoAtividade", "codCategoria", "codGrupo", "codModalidade", "codElemento",
            "codFonteRecurso")}
        assert keys[k] == ".".join([c["codOrgao"].zfill(2), c["codUnidade"], c["codFuncao"],
                                    c["codSubFuncao"], c["codPrograma"], c["codProjetoAtividade"],
                                    c["codCategoria"] + c["codGrupo"] + c["codModalidade"]
                                    + c["codElemento"] + "00", c["codFonteRecurso"]])
        digits = "".join(ch for ch in (r["codProcesso"] or "") if ch in "0123456789").zfill(16)
        expected_mask = (f"{digits[:4]}.{digits[4:8]}/{digits[8:15]}-{digits[15]}"
                         if len(digits) == 16 else r["codProcesso"])
        assert masks[k] == expected_mask
        agency = c["codOrgao"].strip().zfill(2)
        project = None if r["codProjetoAtividade"] is None else r["codProjetoAtividade"].strip().zfill(4)
        assert siglas[k] == (by_project.get((agency, project)) or by_agency.get(agency) or "")


def test_budget_snapshot_run(spark, root, scratch):
    api = brute.load(root, "api_responses")
    run = api[api["endpoint"] == "despesas"]["run_id"].max()
    w = brute.load(root, "watchlist")
    ok = {}
    for _, row in api[(api["run_id"] == run) & (api["endpoint"] == "despesas")].iterrows():
        state, items = brute.triage(row)
        if state == "ok":
            pk = tuple(sorted(dict(row["params"]).items()))
            if pk not in ok or ok[pk][0] < row["request_seq"]:
                ok[pk] = (row["request_seq"], items)
    started = api[api["run_id"] == run]["fetched_at"].min().tz_convert("America/Sao_Paulo")
    expected = []
    for _, line in w.iterrows():
        def raw(c):
            return "" if line[c] is None else line[c]

        def pad(c, n):
            return ("" if line[c] is None else line[c].strip()).zfill(n)
        params = {"anoDotacao": started.strftime("%Y"), "mesDotacao": started.strftime("%m"),
                  "codOrgao": raw("orgao"), "codUnidade": raw("uo"), "codFuncao": raw("funcao"),
                  "codSubFuncao": raw("subfuncao"), "codPrograma": raw("programa"),
                  "codProjetoAtividade": raw("proj_ativ"), "codCategoria": raw("categoria"),
                  "codGrupo": raw("grupo"), "codModalidade": raw("modalidade"),
                  "codElemento": raw("elemento"), "codFonteRecurso": pad("fonte", 2),
                  "codVinculacaoRecurso": pad("vinculacao", 4)}
        hit = ok.get(tuple(sorted(params.items())))
        if not hit:
            continue
        def seg(c):
            return "" if line[c] is None else line[c].strip()
        dotacao = ".".join([seg("orgao"), seg("uo"), seg("funcao"), seg("subfuncao"), seg("programa"),
                            seg("proj_ativ"), seg("despesa"), seg("fonte").zfill(2), seg("referencia"),
                            seg("destinacao").zfill(3), seg("vinculacao").zfill(4)])
        flag = line["dotacao_exclusiva"]
        for item in hit[1]:
            disp = brute.money(item.get("valDisponivel")) if isinstance(item, dict) else None
            res = brute.money(item.get("valReservadoLiquido")) if isinstance(item, dict) else None
            expected.append((dotacao, bool(flag) if flag == flag and flag is not None else False,
                             disp, None if disp is None or res is None else disp - res))
    got = [(r["dotacao"], r["dotacao_exclusiva"], r["valDisponivel"], r["saldo_dotacao"]) for r in
           landing.budget_snapshot_run(spark, root, store_root=scratch).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
