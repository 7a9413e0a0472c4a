"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result over the input tables registered as
views under their table names; tests run it next to the Spark job and
compare the two.  Shared fragments keep the rules (trimming, padding, money
display, run choice, acronym lookup) written once.
"""

from __future__ import annotations

from vigia.functions.text import WHITESPACE


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def _clean(x: str) -> str:
    return _strip(f"CASE WHEN {x} IS NULL OR {x} IN ('nan', 'None', '<NA>') THEN '' ELSE {x} END")


def _pad(x: str, width: int) -> str:
    return f"CASE WHEN length({x}) >= {width} THEN {x} ELSE lpad({x}, {width}, '0') END"


def _brl(x: str) -> str:
    a = f"CAST(abs(CAST({x} AS DECIMAL(38,2))) AS VARCHAR)"
    grouped = f"reverse(rtrim(regexp_replace(reverse(split_part({a}, '.', 1)), '([0-9]{{3}})', '\\1.', 'g'), '.'))"
    return (f"CASE WHEN {x} IS NULL THEN '-' ELSE 'R$ ' || CASE WHEN {x} < 0 THEN '-' ELSE '' END"
            f" || {grouped} || ',' || split_part({a}, '.', 2) END")


def _money0(x: str) -> str:
    return f"CAST(coalesce({x}, 0) AS DECIMAL(18,2))"


def _normalize_code(x: str) -> str:
    t = _strip(x)
    whole = f"regexp_extract({t}, '^0*([0-9]*)', 1)"
    return (f"CASE WHEN {x} IS NULL THEN '' "
            f"WHEN regexp_matches({t}, '^[0-9]*\\.?[0-9]*$') AND regexp_matches({t}, '[0-9]') "
            f"THEN CASE WHEN {whole} = '' THEN '0' ELSE {whole} END ELSE {t} END")


def _item_key(code: str, dot: str) -> str:
    c = f"regexp_replace(coalesce({_strip(code)}, ''), '\\.0$', '')"
    return f"({c} || '_' || coalesce({_strip(dot)}, ''))"


WATCHED = ["valDisponivel", "valSuplementado", "valReduzido", "valCongelado", "valDescongelado"]
DRIVERS = [("Suplementado", "valSuplementado"), ("Reduzido", "valReduzido"),
           ("Congelado", "valCongelado"), ("Descongelado", "valDescongelado")]
COMMITMENT_MEASURES = ["valTotalEmpenhado", "valAnuladoEmpenho", "valEmpenhadoLiquido",
                       "valLiquidado", "valPagoExercicio"]


def _runs(table: str) -> str:
    return (f"runs AS (SELECT (SELECT max(run_id) FROM {table}) AS c, "
            f"(SELECT max(run_id) FROM {table} WHERE run_id < (SELECT max(run_id) FROM {table})) AS p)")


_BUDGET_LAST = (
    "blast AS (SELECT run_id, row_seq, " + _clean("dotacao") + " AS dotacao, "
    "coalesce(dotacao_exclusiva, false) AS exclusive, "
    + ", ".join(f"{_money0(m)} AS {m}" for m in WATCHED) +
    " FROM budget_snapshots QUALIFY row_number() OVER (PARTITION BY run_id, "
    + _clean("dotacao") + " ORDER BY row_seq DESC) = 1)"
)

_BUDGET_PAIRS = (
    "WITH " + _runs("budget_snapshots") + ", " + _BUDGET_LAST + ", "
    "cur AS (SELECT * FROM blast WHERE run_id = (SELECT c FROM runs)), "
    "prev AS (SELECT * FROM blast WHERE run_id = (SELECT p FROM runs)), "
    "pairs AS (SELECT cur.dotacao, cur.exclusive, "
    + ", ".join(f"prev.{m} AS prev_{m}, cur.{m} AS cur_{m}" for m in WATCHED) +
    " FROM cur JOIN prev ON cur.dotacao = prev.dotacao)"
)

_ANY_CHANGE = " OR ".join(f"prev_{m} <> cur_{m}" for m in WATCHED)

_DETAILS = (
    "coalesce(nullif(concat_ws('; ', "
    + ", ".join(f"CASE WHEN prev_{m} <> cur_{m} THEN '{label} (' || "
                + _brl(f"abs(cur_{m} - prev_{m})") + " || ')' END" for label, m in DRIVERS)
    + "), ''), 'Apenas Disponível alterado')"
)

_LOOKUPS = (
    "lk AS (SELECT " + _pad(f"coalesce({_strip('orgao')}, '')", 2) + " AS agency, "
    + _pad(f"coalesce({_strip('proj_ativ')}, '')", 4) + " AS project, "
    + _strip("contrato_gestao") + " AS sigla, line_seq FROM watchlist "
    "WHERE " + _strip("contrato_gestao") + " IS NOT NULL AND " + _strip("contrato_gestao") + " <> ''), "
    "lp AS (SELECT agency, project, max_by(sigla, line_seq) AS sigla FROM lk GROUP BY agency, project), "
    "la AS (SELECT agency, max_by(sigla, line_seq) AS sigla FROM lk GROUP BY agency)"
)


def _acronym(key: str, alias: str) -> str:
    """SELECT-able acronym of a dotted key (uses lookups lp and la)."""
    agency = _pad(f"coalesce({_strip(f'split_part({key}, {chr(39)}.{chr(39)}, 1)')}, '')", 2)
    project = (f"CASE WHEN len(string_split({key}, '.')) >= 6 THEN "
               + _pad(f"coalesce({_strip(f'split_part({key}, {chr(39)}.{chr(39)}, 6)')}, '')", 4)
               + " END")
    return (f"CASE WHEN {key} IS NULL OR {key} = '' THEN '' ELSE coalesce("
            f"(SELECT nullif(lp.sigla, '') FROM lp WHERE lp.agency = {agency} AND lp.project = {project}), "
            f"(SELECT nullif(la.sigla, '') FROM la WHERE la.agency = {agency}), '') END AS {alias}")


def _stamp(table: str, run: str) -> str:
    first = (f"(SELECT {_strip('min_by(data_hora_extracao, row_seq)')} FROM {table} s "
             f"WHERE s.run_id = {run} AND s.data_hora_extracao IS NOT NULL)")
    iso = f"try_strptime({first}, '%Y-%m-%d %H:%M:%S')"
    by_id = f"strftime(try_strptime({run}, '%Y%m%dT%H%M'), '%d/%m/%Y %H:%M:%S')"
    return (f"coalesce(CASE WHEN {iso} IS NOT NULL THEN strftime({iso}, '%d/%m/%Y %H:%M:%S') "
            f"ELSE {first} END, {by_id})")


LATEST_BUDGET_ROWS_SQL = """
SELECT run_id, dotacao, row_seq, valDisponivel, dotacao_exclusiva FROM budget_snapshots
QUALIFY row_number() OVER (PARTITION BY run_id, dotacao ORDER BY row_seq DESC) = 1
"""

NORMALIZED_BUDGET_SNAPSHOT_SQL = (
    "SELECT row_seq, run_id, " + _clean("dotacao") + " AS dotacao, "
    + ", ".join(f"nullif({_clean(c)}, '') AS {c}" for c in ("contrato_gestao", "secretaria",
                                                             "data_hora_extracao"))
    + ", coalesce(dotacao_exclusiva, false) AS dotacao_exclusiva, "
    + _money0("valDisponivel") + " AS valDisponivel, " + _money0("valReservadoLiquido")
    + " AS valReservadoLiquido FROM budget_snapshots"
)

ALIGNED_BUDGET_LINES_SQL = _BUDGET_PAIRS + " SELECT * FROM pairs"

BUDGET_MEASURE_CHANGES_SQL = (
    _BUDGET_PAIRS + " SELECT dotacao, "
    + ", ".join(f"prev_{m} <> cur_{m} AS changed_{m}" for m in WATCHED)
    + f" FROM pairs WHERE {_ANY_CHANGE}"
)

CHANGE_DETAILS_SQL = _BUDGET_PAIRS + f" SELECT dotacao, {_DETAILS} AS detalhes FROM pairs WHERE {_ANY_CHANGE}"

BUDGET_LINES_MODIFIED_SQL = (
    _BUDGET_PAIRS + " SELECT dotacao, prev_valDisponivel AS prev_disponivel, "
    f"cur_valDisponivel AS cur_disponivel, {_DETAILS} AS detalhes FROM pairs "
    f"WHERE exclusive AND ({_ANY_CHANGE})"
)

BUDGET_LINES_ADDED_SQL = (
    "WITH " + _runs("budget_snapshots") + ", " + _BUDGET_LAST + ", "
    "cur AS (SELECT * FROM blast WHERE run_id = (SELECT c FROM runs)), "
    "prev AS (SELECT * FROM blast WHERE run_id = (SELECT p FROM runs)) "
    "SELECT dotacao, valDisponivel AS val_disponivel FROM cur WHERE exclusive "
    "AND dotacao NOT IN (SELECT dotacao FROM prev)"
)

BUDGET_KEY_CHURN_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM budget_snapshots),
pairs AS (SELECT c.run_id AS c, (SELECT max(r.run_id) FROM runs r WHERE r.run_id < c.run_id) AS p FROM runs c),
keys AS (SELECT run_id, dotacao, max_by(coalesce(dotacao_exclusiva, false), row_seq) AS excl
         FROM budget_snapshots GROUP BY run_id, dotacao)
SELECT pairs.c AS run_id, pairs.p AS previous_run_id,
  (SELECT count(*) FROM keys k WHERE k.run_id = pairs.c AND k.dotacao NOT IN (SELECT dotacao FROM keys q WHERE q.run_id = pairs.p))::BIGINT AS added,
  (SELECT count(*) FROM keys k WHERE k.run_id = pairs.c AND k.excl AND k.dotacao NOT IN (SELECT dotacao FROM keys q WHERE q.run_id = pairs.p))::BIGINT AS exclusive_added,
  (SELECT count(*) FROM keys k WHERE k.run_id = pairs.c AND k.dotacao IN (SELECT dotacao FROM keys q WHERE q.run_id = pairs.p))::BIGINT AS common,
  (SELECT count(*) FROM keys k WHERE k.run_id = pairs.p AND k.dotacao NOT IN (SELECT dotacao FROM keys q WHERE q.run_id = pairs.c))::BIGINT AS removed
FROM pairs WHERE pairs.p IS NOT NULL
"""

BUDGET_BALANCE_SQL = """
SELECT row_seq, run_id, dotacao, CAST(valDisponivel - valReservadoLiquido AS DECIMAL(19,2)) AS saldo_dotacao
FROM budget_snapshots
"""

ACRONYM_LOOKUPS_SQL = (
    "WITH " + _LOOKUPS + " SELECT 'project' AS level, agency, project, sigla FROM lp "
    "UNION ALL SELECT 'agency' AS level, agency, NULL AS project, sigla FROM la"
)

BUDGET_LINE_ACRONYMS_SQL = (
    "WITH " + _LOOKUPS + ", keys AS (SELECT DISTINCT dotacao FROM budget_snapshots) "
    "SELECT dotacao, " + _acronym("dotacao", "sigla_orgao") + " FROM keys"
)

MONEY_DISPLAY_SQL = "SELECT row_seq, " + _brl("valDisponivel") + " AS disponivel_text FROM budget_snapshots"

BUDGET_LINE_KEYS_SQL = (
    "SELECT line_seq, concat_ws('.', "
    + ", ".join(
        _pad(f"coalesce({_strip(c)}, '')", w) if w else f"coalesce({_strip(c)}, '')"
        for c, w in [("orgao", 0), ("uo", 0), ("funcao", 0), ("subfuncao", 0), ("programa", 0),
                     ("proj_ativ", 0), ("despesa", 0), ("fonte", 2), ("referencia", 0),
                     ("destinacao", 3), ("vinculacao", 4)])
    + ") AS dotacao FROM watchlist"
)

LATEST_BUDGET_BASELINE_SQL = """
SELECT run_id, row_seq, dotacao, valDisponivel FROM budget_snapshots
WHERE run_id = (SELECT max(run_id) FROM budget_snapshots)
"""


def _budget_report(history: bool) -> str:
    if history:
        pairs = ("rs AS (SELECT DISTINCT run_id FROM budget_snapshots), "
                 "pairs AS (SELECT c.run_id AS c, (SELECT max(r.run_id) FROM rs r WHERE r.run_id < c.run_id) AS p "
                 "FROM rs c WHERE c.run_id > (SELECT min(run_id) FROM rs))")
    else:
        pairs = ("pairs AS (SELECT (SELECT max(run_id) FROM budget_snapshots) AS c, "
                 "(SELECT max(run_id) FROM budget_snapshots WHERE run_id < (SELECT max(run_id) FROM budget_snapshots)) AS p)")
    body = (
        "WITH " + pairs + ", " + _BUDGET_LAST + ", " + _LOOKUPS + ", "
        "j AS (SELECT pairs.c AS run_id, cur.dotacao, cur.exclusive, (prev.dotacao IS NULL) AS is_new, "
        + ", ".join(f"prev.{m} AS prev_{m}, cur.{m} AS cur_{m}" for m in WATCHED) +
        " FROM pairs JOIN blast cur ON cur.run_id = pairs.c "
        "LEFT JOIN blast prev ON prev.run_id = pairs.p AND prev.dotacao = cur.dotacao), "
        "r AS (SELECT run_id, CASE WHEN is_new THEN 'ADICIONADA' ELSE 'MODIFICADA' END AS tipo_mudanca, "
        "dotacao, exclusive AS dotacao_exclusiva, 'valDisponivel' AS campo_alterado, "
        "CASE WHEN is_new THEN 'R$ 0,00' ELSE " + _brl("prev_valDisponivel") + " END AS valor_anterior, "
        + _brl("cur_valDisponivel") + " AS valor_atualizado, "
        "CASE WHEN is_new THEN 'Nova dotação adicionada à base' ELSE " + _DETAILS + " END AS detalhes "
        f"FROM j WHERE exclusive AND (is_new OR {_ANY_CHANGE})) "
        "SELECT " + ("run_id, " if history else "") + _acronym("dotacao", "sigla_orgao")
        + ", tipo_mudanca, dotacao, dotacao_exclusiva, campo_alterado, valor_anterior, "
        "valor_atualizado, detalhes, " + _stamp("budget_snapshots", "r.run_id") + " AS data_hora_extracao FROM r"
    )
    return body


BUDGET_CHANGE_REPORT_SQL = _budget_report(history=False)
BUDGET_CHANGE_HISTORY_SQL = _budget_report(history=True)


_COMMIT_LAST = (
    "clast AS (SELECT run_id, row_seq, " + _item_key("codEmpenho", "dotacao_completa") + " AS item_key, "
    "codEmpenho, dotacao_completa, codProcesso, numeroOriginalContrato, "
    + ", ".join(f"{_money0(m)} AS {m}" for m in COMMITMENT_MEASURES) +
    " FROM commitment_snapshots QUALIFY row_number() OVER (PARTITION BY run_id, "
    + _item_key("codEmpenho", "dotacao_completa") + " ORDER BY row_seq DESC) = 1)"
)

_COMMIT_PAIRS = (
    "WITH " + _runs("commitment_snapshots") + ", " + _COMMIT_LAST + ", "
    "cur AS (SELECT * FROM clast WHERE run_id = (SELECT c FROM runs)), "
    "prev AS (SELECT * FROM clast WHERE run_id = (SELECT p FROM runs))"
)

_CELLS = " UNION ALL ".join(
    f"SELECT cur.item_key, '{m}' AS field, prev.{m} AS prev, cur.{m} AS cur FROM cur JOIN prev "
    f"ON cur.item_key = prev.item_key WHERE prev.{m} <> cur.{m}" for m in COMMITMENT_MEASURES)

COMMITMENT_CELL_CHANGES_SQL = _COMMIT_PAIRS + " " + _CELLS

COMMITMENT_ITEMS_ADDED_SQL = (
    _COMMIT_PAIRS + " SELECT item_key, codEmpenho AS cod_empenho, dotacao_completa AS dotacao, "
    "valTotalEmpenhado AS val_total_empenhado FROM cur WHERE item_key NOT IN (SELECT item_key FROM prev)"
)

COMMITMENT_DIFF_KEYS_SQL = (
    "SELECT row_seq, regexp_replace(coalesce(" + _strip("codEmpenho") + ", ''), '\\.0$', '') AS code, "
    + _item_key("codEmpenho", "dotacao_completa") + " AS item_key FROM commitment_snapshots"
)

LATEST_COMMITMENT_ITEMS_SQL = (
    "SELECT run_id, " + _item_key("codEmpenho", "dotacao_completa") + " AS item_key, row_seq, "
    "codEmpenho, valTotalEmpenhado FROM commitment_snapshots QUALIFY row_number() OVER "
    "(PARTITION BY run_id, " + _item_key("codEmpenho", "dotacao_completa") + " ORDER BY row_seq DESC) = 1"
)

COMMITMENT_KEY_CHURN_SQL = (
    "WITH rs AS (SELECT DISTINCT run_id FROM commitment_snapshots), "
    "pairs AS (SELECT c.run_id AS c, (SELECT max(r.run_id) FROM rs r WHERE r.run_id < c.run_id) AS p FROM rs c), "
    "keys AS (SELECT DISTINCT run_id, " + _item_key("codEmpenho", "dotacao_completa")
    + " AS k FROM commitment_snapshots) "
    "SELECT pairs.c AS run_id, pairs.p AS previous_run_id, "
    "(SELECT count(*) FROM keys a WHERE a.run_id = pairs.c AND a.k NOT IN (SELECT k FROM keys b WHERE b.run_id = pairs.p))::BIGINT AS added, "
    "(SELECT count(*) FROM keys a WHERE a.run_id = pairs.c AND a.k IN (SELECT k FROM keys b WHERE b.run_id = pairs.p))::BIGINT AS common, "
    "(SELECT count(*) FROM keys a WHERE a.run_id = pairs.p AND a.k NOT IN (SELECT k FROM keys b WHERE b.run_id = pairs.c))::BIGINT AS removed "
    "FROM pairs WHERE pairs.p IS NOT NULL"
)


def _commitment_report(history: bool) -> str:
    if history:
        pairs = ("rs AS (SELECT DISTINCT run_id FROM commitment_snapshots), "
                 "pairs AS (SELECT c.run_id AS c, (SELECT max(r.run_id) FROM rs r WHERE r.run_id < c.run_id) AS p "
                 "FROM rs c WHERE c.run_id > (SELECT min(run_id) FROM rs))")
    else:
        pairs = ("pairs AS (SELECT (SELECT max(run_id) FROM commitment_snapshots) AS c, "
                 "(SELECT max(run_id) FROM commitment_snapshots WHERE run_id < (SELECT max(run_id) FROM commitment_snapshots)) AS p)")
    cells = " UNION ALL ".join(
        f"SELECT pairs.c AS run_id, cur.*, '{m}' AS field, prev.{m} AS v_prev, cur.{m} AS v_cur "
        f"FROM pairs JOIN clast cur ON cur.run_id = pairs.c JOIN clast prev ON prev.run_id = pairs.p "
        f"AND prev.item_key = cur.item_key WHERE prev.{m} <> cur.{m}" for m in COMMITMENT_MEASURES)
    added = ("SELECT pairs.c AS run_id, cur.*, 'valEmpenhadoLiquido' AS field, CAST(0 AS DECIMAL(18,2)) AS v_prev, "
             "cur.valTotalEmpenhado AS v_cur FROM pairs JOIN clast cur ON cur.run_id = pairs.c "
             "WHERE cur.item_key NOT IN (SELECT item_key FROM clast p2 WHERE p2.run_id = pairs.p "
             "AND pairs.p IS NOT NULL)")
    return (
        "WITH " + pairs + ", " + _COMMIT_LAST + ", " + _LOOKUPS + ", "
        "r AS (" + added + " UNION ALL " + cells + "), "
        "d AS (SELECT r.run_id AS report_run, " + _clean("codProcesso") + " AS processo_sei, "
        + _clean("dotacao_completa") + " AS dotacao, " + _clean("codEmpenho") + " AS cod_empenho, "
        + _clean("numeroOriginalContrato") + " AS numero_contrato, field AS campo_alterado, "
        + _brl("v_prev") + " AS valor_anterior, " + _brl("v_cur") + " AS valor_atualizado FROM r) "
        "SELECT " + ("report_run AS run_id, " if history else "") + _acronym("dotacao", "sigla_orgao")
        + ", processo_sei, dotacao, cod_empenho, numero_contrato, campo_alterado, valor_anterior, "
        "valor_atualizado, " + _stamp("commitment_snapshots", "d.report_run") + " AS data_hora_extracao FROM d"
    )


COMMITMENT_CHANGE_REPORT_SQL = _commitment_report(history=False)
COMMITMENT_CHANGE_HISTORY_SQL = _commitment_report(history=True)

UNMASKED_PROCESS_NUMBERS_SQL = """
SELECT row_seq, replace(replace(replace(codProcesso, '.', ''), '/', ''), '-', '') AS nr_processo
FROM commitment_snapshots
"""

VALID_RECIPIENTS_SQL = (
    "SELECT row_no, " + _strip("email") + " AS email, coalesce(nullif(" + _strip("nome")
    + ", ''), 'Destinatário') AS nome, coalesce(nullif(upper(" + _strip("genero")
    + "), ''), 'M') AS genero FROM recipients WHERE contains(" + _strip("email") + ", '@')"
)

RECIPIENT_SALUTATIONS_SQL = (
    "SELECT row_no, CASE WHEN genero = 'F' THEN 'Prezada' ELSE 'Prezado' END AS salutation FROM ("
    + VALID_RECIPIENTS_SQL + ")"
)


def _report_date(x: str) -> str:
    t = _strip(x)
    day_first = (f"CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?$') "
                 f"THEN try_strptime(split_part({t}, ' ', 1), '%d/%m/%Y') END")
    iso = (f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?$') "
           f"THEN try_strptime(substr({t}, 1, 10), '%Y-%m-%d') END")
    parsed = f"coalesce({day_first}, {iso})"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {parsed} IS NOT NULL THEN strftime({parsed}, '%d/%m/%Y') "
            f"ELSE split_part({t}, ' ', 1) END")


def _dates(table: str, report: str) -> str:
    return (f"SELECT '{report}' AS report, run_id, stamp, {_report_date('stamp')} AS report_date FROM "
            f"(SELECT run_id, data_hora_extracao AS stamp FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY row_seq) = 1)")


RUN_REPORT_DATES_SQL = _dates("budget_snapshots", "execucao") + " UNION ALL " + _dates(
    "commitment_snapshots", "empenhos")


def _freshness(today: str) -> str:
    parts = []
    for report, table in (("execucao", "budget_snapshots"), ("empenhos", "commitment_snapshots")):
        parts.append(
            f"SELECT '{report}' AS report, l.latest_run, d.report_date FROM (SELECT max(run_id) AS latest_run FROM {table}) l "
            f"LEFT JOIN ({_dates(table, report)}) d ON d.run_id = l.latest_run")
    body = " UNION ALL ".join(parts)
    return (f"SELECT report, latest_run, report_date, CASE WHEN latest_run IS NULL THEN 'missing' "
            f"WHEN report_date IS NULL THEN 'undated' WHEN report_date = '{today}' THEN 'fresh' "
            f"ELSE 'stale' END AS freshness FROM ({body})")


REPORT_FRESHNESS_SQL = _freshness("17/11/2026")

DELIVERY_GATE_SQL = (
    "WITH f AS (" + REPORT_FRESHNESS_SQL + "), v AS (" + VALID_RECIPIENTS_SQL + ") "
    "SELECT (SELECT count(*) FROM v)::BIGINT AS recipients, "
    "coalesce((SELECT list_sort(list(report)) FROM f WHERE freshness = 'fresh'), []::VARCHAR[]) AS attachments, "
    "((SELECT count(*) FROM v) > 0 AND (SELECT count(*) FROM f WHERE freshness = 'fresh') > 0) AS proceed"
)

ADDRESSED_MESSAGES_SQL = (
    "WITH g AS (" + DELIVERY_GATE_SQL + "), v AS (" + VALID_RECIPIENTS_SQL + ") "
    "SELECT row_no, '17/11/2026' AS run_date, email, CASE WHEN genero = 'F' THEN 'Prezada' ELSE 'Prezado' END "
    "AS salutation, nome, 'Relatório Atualizado - 17/11/2026' AS subject, g.attachments "
    "FROM v, g WHERE g.proceed"
)

RESPONSE_TRIAGE_SQL = """
WITH b AS (
  SELECT request_seq, run_id, endpoint, status, body,
         CASE endpoint WHEN 'despesas' THEN 'lstDespesas' WHEN 'empenhos' THEN 'lstEmpenhos'
              WHEN 'liquidacoes' THEN 'lstLiquidacoes' WHEN 'CompromissosPagar' THEN 'lstCompromisso' END AS lf,
         CASE WHEN json_valid(body) THEN json_type(body) END AS jt
  FROM api_responses),
c AS (
  SELECT *, CASE WHEN jt = 'OBJECT' THEN list_contains(json_keys(body), lf) END AS has_list,
         CASE WHEN jt = 'OBJECT' THEN json_type(json_extract(body, '$."' || lf || '"')) END AS lt
  FROM b)
SELECT request_seq, run_id, endpoint,
  CASE WHEN status IS NULL OR status <> 200 OR body IS NULL OR jt IS DISTINCT FROM 'OBJECT' THEN 'failed'
       WHEN lf IS NULL OR NOT has_list THEN 'missing_list'
       WHEN lt IS DISTINCT FROM 'ARRAY' OR json_array_length(json_extract(body, '$."' || lf || '"')) = 0 THEN 'empty'
       ELSE 'ok' END AS triage,
  CAST(CASE WHEN status = 200 AND jt = 'OBJECT' AND has_list AND lt = 'ARRAY'
       THEN json_array_length(json_extract(body, '$."' || lf || '"')) ELSE 0 END AS INTEGER) AS records
FROM c
"""

RUN_COUNTS_SQL = (
    "SELECT run_id, endpoint, count(*)::BIGINT AS requests, "
    "count(*) FILTER (WHERE triage = 'ok')::BIGINT AS ok, count(*) FILTER (WHERE triage = 'empty')::BIGINT AS empty, "
    "count(*) FILTER (WHERE triage = 'missing_list')::BIGINT AS missing_list, "
    "count(*) FILTER (WHERE triage = 'failed')::BIGINT AS failed, sum(records)::BIGINT AS records "
    "FROM (" + RESPONSE_TRIAGE_SQL + ") GROUP BY run_id, endpoint"
)

RUN_PERIODS_SQL = """
SELECT run_id, started,
  strftime(timezone('America/Sao_Paulo', started), '%Y') AS ano,
  strftime(timezone('America/Sao_Paulo', started), '%m') AS mes,
  strftime(timezone('America/Sao_Paulo', started), '%d/%m/%Y') AS data,
  strftime(timezone('America/Sao_Paulo', started), '%d/%m/%Y %H:%M:%S') AS stamp
FROM (SELECT run_id, min(fetched_at) AS started FROM api_responses GROUP BY run_id)
"""

_PAY_COLS = ("nrNLP, numeroEmpenho, nrProcesso, cnpjCpfCredor, anoEmpenho, datVencimento, "
             "valCompromisso, txtSituacao")

_CHAIN = (
    "WITH cur AS (SELECT * FROM commitment_snapshots WHERE run_id = (SELECT max(run_id) FROM commitment_snapshots)), "
    "k AS (SELECT DISTINCT " + _normalize_code("codEmpenho") + " AS code FROM cur WHERE codEmpenho IS NOT NULL), "
    "cr AS (SELECT DISTINCT regexp_replace(numCpfCnpj, '[^0-9]', '', 'g') AS creditor FROM cur WHERE numCpfCnpj IS NOT NULL), "
    "pr AS (SELECT DISTINCT replace(replace(replace(codProcesso, '.', ''), '/', ''), '-', '') AS process FROM cur WHERE codProcesso IS NOT NULL), "
    "st AS (SELECT * FROM settlement_feed WHERE anoEmpenho = 2026 AND " + _strip("codEmpresa") + " = '01' "
    "AND " + _normalize_code("codEmpenho") + " IN (SELECT code FROM k)), "
    "q AS (SELECT * FROM payable_feed WHERE anoEmpenho = 2026 AND regexp_replace(cnpjCpfCredor, '[^0-9]', '', 'g') IN (SELECT creditor FROM cr))"
)

SETTLEMENTS_FOR_COMMITMENTS_SQL = _CHAIN + " SELECT * FROM st"
PAYABLES_BY_CREDITOR_SQL = _CHAIN + f" SELECT {_PAY_COLS} FROM q"
PAYABLES_BY_SETTLEMENT_SQL = (
    _CHAIN + f" SELECT {_PAY_COLS} FROM q WHERE nrNLP IS NOT NULL AND " + _normalize_code("nrNLP")
    + " IN (SELECT " + _normalize_code("codLiquidacao") + " FROM st WHERE codLiquidacao IS NOT NULL)")
PAYABLES_BY_COMMITMENT_SQL = (
    _CHAIN + f" SELECT {_PAY_COLS} FROM q WHERE numeroEmpenho IS NOT NULL AND "
    + _normalize_code("numeroEmpenho") + " IN (SELECT code FROM k)")
PAYABLES_BY_PROCESS_SQL = (
    _CHAIN + f" SELECT {_PAY_COLS} FROM q WHERE nrProcesso IS NOT NULL AND "
    "replace(replace(replace(nrProcesso, '.', ''), '/', ''), '-', '') IN (SELECT process FROM pr)")
PAYABLES_FOR_COMMITMENTS_SQL = (
    "SELECT DISTINCT * FROM (" + PAYABLES_BY_CREDITOR_SQL + ") UNION SELECT * FROM ("
    + PAYABLES_BY_SETTLEMENT_SQL + ") UNION SELECT * FROM (" + PAYABLES_BY_COMMITMENT_SQL
    + ") UNION SELECT * FROM (" + PAYABLES_BY_PROCESS_SQL + ")")
DISTINCT_PAYABLES_SQL = f"SELECT DISTINCT {_PAY_COLS} FROM payable_feed"
PAYMENT_CHAIN_SQL = PAYABLES_FOR_COMMITMENTS_SQL

NORMALIZED_CODES_SQL = (
    "SELECT raw, " + _normalize_code("raw") + " AS code FROM (SELECT codEmpenho AS raw FROM settlement_feed "
    "UNION SELECT codLiquidacao AS raw FROM settlement_feed)")

COMMITMENT_CODE_KEYS_SQL = (
    "WITH cur AS (SELECT * FROM commitment_snapshots WHERE run_id = (SELECT max(run_id) FROM commitment_snapshots)) "
    "SELECT DISTINCT 'commitment' AS kind, " + _normalize_code("codEmpenho") + " AS value FROM cur "
    "WHERE codEmpenho IS NOT NULL UNION SELECT DISTINCT 'process' AS kind, codProcesso AS value FROM cur "
    "WHERE codProcesso IS NOT NULL")

CHANGE_DIGEST_ROWS_SQL = (
    "SELECT 'execucao' AS report, coalesce(sigla_orgao, '') AS sigla_orgao, '' AS processo_sei, "
    "coalesce(dotacao, '') AS dotacao, coalesce(campo_alterado, '') AS campo_alterado, "
    "coalesce(valor_anterior, '') AS valor_anterior, coalesce(valor_atualizado, '') AS valor_atualizado, "
    "coalesce(detalhes, '') AS detalhes FROM (" + BUDGET_CHANGE_REPORT_SQL + ") "
    "UNION ALL SELECT 'empenhos', coalesce(sigla_orgao, ''), coalesce(processo_sei, ''), "
    "coalesce(dotacao, ''), coalesce(campo_alterado, ''), coalesce(valor_anterior, ''), "
    "coalesce(valor_atualizado, ''), '' FROM (" + COMMITMENT_CHANGE_REPORT_SQL + ")"
)


def _raw(c: str) -> str:
    return f"coalesce({c}, '')"


BUDGET_REQUEST_TABLE_SQL = (
    "SELECT line_seq, 'despesas' AS endpoint, MAP {'anoDotacao': '2026', 'mesDotacao': '11', "
    f"'codOrgao': {_raw('orgao')}, 'codUnidade': {_raw('uo')}, 'codFuncao': {_raw('funcao')}, "
    f"'codSubFuncao': {_raw('subfuncao')}, 'codPrograma': {_raw('programa')}, "
    f"'codProjetoAtividade': {_raw('proj_ativ')}, 'codCategoria': {_raw('categoria')}, "
    f"'codGrupo': {_raw('grupo')}, 'codModalidade': {_raw('modalidade')}, "
    f"'codElemento': {_raw('elemento')}, "
    f"'codFonteRecurso': {_pad(_raw(_strip('fonte')), 2)}, "
    f"'codVinculacaoRecurso': {_pad(_raw(_strip('vinculacao')), 4)}}} AS params FROM watchlist"
)

# Reference SQL by job name.
BUDGET_MEASURES = ["valOrcadoInicial", "valSuplementado", "valReduzido", "valOrcadoAtualizado", "valCongelado", "valDescongelado",
                   "valDisponivel", "valReservado", "valCanceladoReserva", "valReservadoLiquido", "valTotalEmpenhado",
                   "valAnuladoEmpenho", "valEmpenhadoLiquido", "valLiquidado", "valPagoExercicio", "valPagoRestos"]

_LAST_BUDGET_ROWS = ("last AS (SELECT * FROM budget_snapshots QUALIFY "
                     "row_number() OVER (PARTITION BY run_id, dotacao ORDER BY row_seq DESC) = 1)")

BUDGET_LINE_PERIODS_SQL = (
    "WITH " + _LAST_BUDGET_ROWS + ", flat AS (SELECT dotacao, run_id, coalesce(dotacao_exclusiva, false) AS dotacao_exclusiva, "
    + ", ".join(f"{_money0(m)} AS {m}" for m in BUDGET_MEASURES) + " FROM last), "
    "marked AS (SELECT *, CASE WHEN row(dotacao_exclusiva, " + ", ".join(BUDGET_MEASURES) + ") IS DISTINCT FROM "
    "lag(row(dotacao_exclusiva, " + ", ".join(BUDGET_MEASURES) + ")) OVER (PARTITION BY dotacao ORDER BY run_id) THEN 1 ELSE 0 END AS new FROM flat), "
    "numbered AS (SELECT *, sum(new) OVER (PARTITION BY dotacao ORDER BY run_id) AS period FROM marked), "
    "periods AS (SELECT dotacao, period, min(run_id) AS valid_from, max(run_id) AS valid_to, count(*) AS runs, list(run_id) AS held, "
    + ", ".join(f"any_value({c}) AS {c}" for c in ["dotacao_exclusiva", *BUDGET_MEASURES]) + " FROM numbered GROUP BY dotacao, period) "
    "SELECT dotacao, valid_from, valid_to, runs, coalesce((SELECT list(run_id ORDER BY run_id) FROM (SELECT DISTINCT run_id FROM budget_snapshots) r "
    "WHERE r.run_id > valid_from AND r.run_id < valid_to AND NOT list_contains(held, r.run_id)), []) AS missed, dotacao_exclusiva, "
    + ", ".join(BUDGET_MEASURES) + " FROM periods")

_POSITION = [("valor_orcado", "valOrcadoAtualizado"), ("valor_disponivel", "valDisponivel"), ("valor_empenhado", "valEmpenhadoLiquido"),
             ("valor_liquidado", "valLiquidado"), ("valor_pago", "valPagoExercicio"), ("saldo_dotacao", "valDisponivel - valReservadoLiquido")]

CONTRACT_POSITION_REPORT_SQL = (
    "WITH " + _LOOKUPS + ", " + _LAST_BUDGET_ROWS + ", keys AS (SELECT *, " + _acronym("dotacao", "sigla") + " FROM last) "
    "SELECT run_id, upper(sigla) AS sigla_orgao, coalesce(dotacao_exclusiva, false) AS dotacao_exclusiva, count(*) AS linhas, "
    + ", ".join(f"CAST(sum(coalesce({m}, 0)) AS DECIMAL(28,2)) AS {name}" for name, m in _POSITION)
    + " FROM keys GROUP BY ALL")

REFERENCE_SQL = {
    "budget_line_periods": BUDGET_LINE_PERIODS_SQL,
    "contract_position_report": CONTRACT_POSITION_REPORT_SQL,
    "latest_budget_rows": LATEST_BUDGET_ROWS_SQL,
    "normalized_budget_snapshot": NORMALIZED_BUDGET_SNAPSHOT_SQL,
    "aligned_budget_lines": ALIGNED_BUDGET_LINES_SQL,
    "budget_lines_added": BUDGET_LINES_ADDED_SQL,
    "budget_lines_modified": BUDGET_LINES_MODIFIED_SQL,
    "change_details": CHANGE_DETAILS_SQL,
    "budget_measure_changes": BUDGET_MEASURE_CHANGES_SQL,
    "budget_key_churn": BUDGET_KEY_CHURN_SQL,
    "budget_balance": BUDGET_BALANCE_SQL,
    "acronym_lookups": ACRONYM_LOOKUPS_SQL,
    "budget_line_acronyms": BUDGET_LINE_ACRONYMS_SQL,
    "money_display": MONEY_DISPLAY_SQL,
    "budget_line_keys": BUDGET_LINE_KEYS_SQL,
    "latest_budget_baseline": LATEST_BUDGET_BASELINE_SQL,
    "budget_change_report": BUDGET_CHANGE_REPORT_SQL,
    "budget_change_history": BUDGET_CHANGE_HISTORY_SQL,
    "commitment_diff_keys": COMMITMENT_DIFF_KEYS_SQL,
    "latest_commitment_items": LATEST_COMMITMENT_ITEMS_SQL,
    "commitment_items_added": COMMITMENT_ITEMS_ADDED_SQL,
    "commitment_cell_changes": COMMITMENT_CELL_CHANGES_SQL,
    "commitment_key_churn": COMMITMENT_KEY_CHURN_SQL,
    "commitment_change_report": COMMITMENT_CHANGE_REPORT_SQL,
    "commitment_change_history": COMMITMENT_CHANGE_HISTORY_SQL,
    "unmasked_process_numbers": UNMASKED_PROCESS_NUMBERS_SQL,
    "valid_recipients": VALID_RECIPIENTS_SQL,
    "recipient_salutations": RECIPIENT_SALUTATIONS_SQL,
    "run_report_dates": RUN_REPORT_DATES_SQL,
    "report_freshness": REPORT_FRESHNESS_SQL,
    "delivery_gate": DELIVERY_GATE_SQL,
    "addressed_messages": ADDRESSED_MESSAGES_SQL,
    "response_triage": RESPONSE_TRIAGE_SQL,
    "run_counts": RUN_COUNTS_SQL,
    "run_periods": RUN_PERIODS_SQL,
    "settlements_for_commitments": SETTLEMENTS_FOR_COMMITMENTS_SQL,
    "payables_by_creditor": PAYABLES_BY_CREDITOR_SQL,
    "payables_by_settlement": PAYABLES_BY_SETTLEMENT_SQL,
    "payables_by_commitment": PAYABLES_BY_COMMITMENT_SQL,
    "payables_by_process": PAYABLES_BY_PROCESS_SQL,
    "payables_for_commitments": PAYABLES_FOR_COMMITMENTS_SQL,
    "payment_chain": PAYMENT_CHAIN_SQL,
    "distinct_payables": DISTINCT_PAYABLES_SQL,
    "normalized_codes": NORMALIZED_CODES_SQL,
    "commitment_code_keys": COMMITMENT_CODE_KEYS_SQL,
    "change_digest_rows": CHANGE_DIGEST_ROWS_SQL,
    "budget_request_table": BUDGET_REQUEST_TABLE_SQL,
}
