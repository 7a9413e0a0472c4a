"""Request tables: the GET requests a run makes, as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.codes import zero_pad
from vigia.functions.text import strip_ws
from vigia.operators.records import page_count


def params_key(params: Column) -> Column:
    """Canonical text of a parameter map (entries sorted), usable as a join key."""
    return F.to_json(F.array_sort(F.map_entries(params)))


# Even shares that requests are dealt into.
SLICES = 200


def request_slice(endpoint: Column, key: Column) -> Column:
    """The share of a request, from 0; ``key`` is its `params_key`."""
    return F.pmod(F.xxhash64(endpoint, key), F.lit(SLICES)).cast("int")


def budget_request_params(year: str, month: str) -> Column:
    """Parameters of a watch line's ``despesas`` request: year, month and twelve filters.

    The source code is trimmed and padded to 2 and the link code to 4; the
    other codes go as written, a null code as ``''``.
    """
    def raw(c):
        return F.coalesce(F.col(c), F.lit(""))

    def padded(c, width):
        return zero_pad(F.coalesce(strip_ws(F.col(c)), F.lit("")), width)

    entries = [
        ("anoDotacao", F.lit(year)), ("mesDotacao", F.lit(month)),
        ("codOrgao", raw("orgao")), ("codUnidade", raw("uo")), ("codFuncao", raw("funcao")),
        ("codSubFuncao", raw("subfuncao")), ("codPrograma", raw("programa")),
        ("codProjetoAtividade", raw("proj_ativ")), ("codCategoria", raw("categoria")),
        ("codGrupo", raw("grupo")), ("codModalidade", raw("modalidade")),
        ("codElemento", raw("elemento")), ("codFonteRecurso", padded("fonte", 2)),
        ("codVinculacaoRecurso", padded("vinculacao", 4)),
    ]
    return F.create_map(*[x for k, v in entries for x in (F.lit(k), v)])


def budget_request_table(watchlist: DataFrame, year: str = "2026", month: str = "11") -> DataFrame:
    """One ``despesas`` request per watch line (repeats kept)."""
    return watchlist.select("line_seq", F.lit("despesas").alias("endpoint"),
                            budget_request_params(year, month).alias("params"))


def commitment_page_requests(responses: DataFrame) -> DataFrame:
    """Page requests per run and creditor from the first landed page-1 response.

    The first response is the smallest ``request_seq`` with ``numPagina = 1``;
    when it succeeded with an integer ``metaDados.qtdPaginas`` N >= 1, pages
    1..N are requested with its year, month and creditor.
    """
    from vigia.operators.records import classify_responses

    pages = (responses.where((F.col("endpoint") == "empenhos") & (F.col("params")["numPagina"] == "1"))
             .withColumn("numCpfCnpj", F.col("params")["numCpfCnpj"]))
    # Chosen by number first, so that bodies are neither sorted nor aggregated.
    chosen = pages.groupBy("run_id", "numCpfCnpj").agg(F.min("request_seq").alias("request_seq")).drop("numCpfCnpj")
    firsts = pages.join(chosen, ["run_id", "request_seq"], "left_semi")
    classified = classify_responses(firsts)
    ok_json = (F.col("status") == 200) & F.expr("json_object_keys(body)").isNotNull()
    n = F.when(ok_json, page_count(F.col("_meta")))
    with_n = classified.withColumn("_pages", n).where(F.col("_pages") >= 1)
    return with_n.select(
        "run_id", "numCpfCnpj",
        F.explode(F.sequence(F.lit(1), F.col("_pages"))).alias("page"),
        F.col("params"),
    ).select(
        "run_id", "numCpfCnpj", "page",
        F.create_map(
            F.lit("anoEmpenho"), F.col("params")["anoEmpenho"],
            F.lit("mesEmpenho"), F.col("params")["mesEmpenho"],
            F.lit("numCpfCnpj"), F.col("params")["numCpfCnpj"],
            F.lit("numPagina"), F.col("page").cast("string"),
        ).alias("params"),
    )
