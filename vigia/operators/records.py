"""Landed JSON responses: triage, record lists, typed records, attachments.

Bodies are parsed with declared schemas.  The record list is first read as
an array of JSON texts, so one odd element cannot void its neighbours; each
element is then parsed with the declared record schema, in which codes and
text are strings (numbers keep the text they were written with) and money
values are variants (so a JSON string can be read in Brazilian style while
a JSON number is read as a number).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.money import amount_from_json
from vigia.operators.sizing import spread

# Record-list field of each endpoint's response envelope.
LIST_FIELDS = {
    "despesas": "lstDespesas",
    "empenhos": "lstEmpenhos",
    "liquidacoes": "lstLiquidacoes",
    "CompromissosPagar": "lstCompromisso",
}

# Fields of a record that are never kept.
DROPPED_FIELDS = ["modifiedMode", "usuarioOperacao"]

# Budget execution measures, in report order.
BUDGET_MEASURES = [
    "valOrcadoInicial", "valSuplementado", "valReduzido", "valOrcadoAtualizado",
    "valCongelado", "valDescongelado", "valDisponivel", "valReservado",
    "valCanceladoReserva", "valReservadoLiquido", "valTotalEmpenhado",
    "valAnuladoEmpenho", "valEmpenhadoLiquido", "valLiquidado",
    "valPagoExercicio", "valPagoRestos",
]

# Declared budget record: field name and kind (code, text, int or money).
BUDGET_RECORD = [
    ("anoDotacao", "int"), ("mesDotacao", "int"),
    ("codOrgao", "code"), ("codUnidade", "code"), ("codFuncao", "code"),
    ("codSubFuncao", "code"), ("codPrograma", "code"), ("codProjetoAtividade", "code"),
    ("codCategoria", "code"), ("codGrupo", "code"), ("codModalidade", "code"),
    ("codElemento", "code"), ("codFonteRecurso", "code"), ("codVinculacaoRecurso", "code"),
    ("txtDescricaoProjetoAtividade", "text"),
] + [(m, "money") for m in BUDGET_MEASURES]

# Commitment money fields.
COMMITMENT_MEASURES = ["valTotalEmpenhado", "valAnuladoEmpenho", "valEmpenhadoLiquido",
                       "valLiquidado", "valPagoExercicio"]

# Declared commitment record.
COMMITMENT_RECORD = [
    ("codEmpenho", "code"), ("anoEmpenho", "int"), ("mesEmpenho", "int"),
    ("numCpfCnpj", "code"), ("txtRazaoSocial", "text"), ("codProcesso", "code"),
    ("numeroOriginalContrato", "code"), ("codOrgao", "code"), ("codUnidade", "code"),
    ("codFuncao", "code"), ("codSubFuncao", "code"), ("codPrograma", "code"),
    ("codProjetoAtividade", "code"), ("codCategoria", "code"), ("codGrupo", "code"),
    ("codModalidade", "code"), ("codElemento", "code"), ("codFonteRecurso", "code"),
    ("txtHistoricoEmpenho", "text"),
] + [(m, "money") for m in COMMITMENT_MEASURES] + [("anexos", "json")]

# Given to `from_json`, an explicit option keeps the optimizer from splitting one
# parse of a record into one parse per field.
PARSE_ONCE = {"mode": "PERMISSIVE"}


def _envelope_schema(list_fields: Mapping[str, str]) -> str:
    lists = sorted(set(list_fields.values()))
    return "struct<" + ", ".join(f"`{f}`: array<string>" for f in lists) + ", metaDados: string>"


def classify_responses(responses: DataFrame,
                       list_fields: Mapping[str, str] = LIST_FIELDS) -> DataFrame:
    """Add ``triage``, ``records`` and the raw ``_elements`` of each response.

    ``failed``: status null or not 200, or body null or not a JSON object;
    ``missing_list``: the object has no list field; ``empty``: the list is
    null, empty or not an array; ``ok`` otherwise.  ``records`` is the list
    length for ``ok`` rows, else 0.  Already classified input is returned
    as it is, so a classified landing can be shared by several steps.
    """
    if "triage" in responses.columns and "_elements" in responses.columns:
        return responses
    fields = sorted(set(list_fields.values()))
    keys = F.expr("json_object_keys(body)")
    envelope = F.from_json(F.col("body"), _envelope_schema(list_fields), PARSE_ONCE)
    # As the only element of an array, so that text after the object shows.
    alone = F.size(F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<string>")) == 1
    list_name = F.element_at(
        F.create_map(*[x for e, f in sorted(list_fields.items()) for x in (F.lit(e), F.lit(f))]),
        F.col("endpoint"))
    elements = F.lit(None).cast("array<string>")
    for f in fields:
        elements = F.when(list_name == f, envelope[f]).otherwise(elements)
    failed = (F.col("status").isNull() | (F.col("status") != 200)
              | F.col("body").isNull() | keys.isNull() | ~F.coalesce(alone, F.lit(False)))
    triage = (
        F.when(failed, F.lit("failed"))
        .when(list_name.isNull() | ~F.array_contains(keys, list_name), F.lit("missing_list"))
        .when(F.coalesce(F.size(elements), F.lit(-1)) <= 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return (responses
            .withColumn("_elements", elements)
            .withColumn("_meta", envelope["metaDados"])
            .withColumn("triage", triage)
            .withColumn("records", F.when(F.col("triage") == "ok", F.size("_elements"))
                        .otherwise(F.lit(0)).cast("int")))


def explode_elements(classified: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per list element of ``ok`` responses: ``keep`` columns, ``pos``, ``_element``."""
    ok = classified.where(F.col("triage") == "ok")
    return ok.select(*keep, F.posexplode("_elements").alias("pos", "_element")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int"))


def discover_fields(elements: DataFrame, element: str = "_element") -> list[str]:
    """Sorted field names present in at least one object element."""
    names = elements.select(F.explode(F.expr(f"json_object_keys({element})")).alias("k")).distinct().collect()
    return sorted(r[0] for r in names)


def column_names(fields: Sequence[str], taken: Sequence[str] = ()) -> dict[str, str]:
    """A column name for each field; names that differ only in case get a number.

    Spark and Parquet readers take such columns for the same one.
    """
    used = {t.lower() for t in taken}
    names = {}
    for field in fields:
        name, n = field, 1
        while name.lower() in used:
            n += 1
            name = f"{field}_{n}"
        used.add(name.lower())
        names[field] = name
    return names


def _record_schema(fields: Sequence[tuple[str, str]]) -> str:
    spec = []
    for name, kind in fields:
        quoted = name.replace("`", "``")
        spec.append(f"`{quoted}`: {'variant' if kind in ('money', 'int') else 'string'}")
    return "struct<" + ", ".join(spec) + ">"


def parse_records(elements: DataFrame, declared: Sequence[tuple[str, str]],
                  extras: Sequence[str] = (), element: str = "_element",
                  dropped: Sequence[str] = DROPPED_FIELDS, money_prefix: str | None = None) -> DataFrame:
    """Typed record columns from element JSON texts.

    Codes and text keep their JSON text (``123.0`` stays ``123.0``); ints are
    read when the JSON value is a number; money is ``decimal(18,2)`` rounded
    half-even, JSON strings read in Brazilian style, anything else null;
    ``json`` fields keep their value as JSON text (a JSON string keeps its
    quotes).  ``extras`` are further fields, kept as text, or as money if they
    begin with ``money_prefix``; see `column_names` for names that clash.
    """
    declared_names = {n for n, _ in declared}
    extras = [e for e in extras if e not in declared_names and e not in dropped]
    elements = spread(elements)
    base = [c for c in elements.columns if c != element]
    names = column_names(extras, [*base, *declared_names])
    fields = [*declared, *((e, "money" if money_prefix and e.startswith(money_prefix) else "text") for e in extras)]
    alike = {e for e in extras if names[e] != e}
    rec = F.from_json(F.col(element), _record_schema([f for f in fields if f[0] not in alike]), PARSE_ONCE)
    cols: list[Column] = []
    for name, kind in fields:
        if name in alike:
            kinds = "variant" if kind == "money" else "string"
            v = F.try_element_at(F.from_json(F.col(element), f"map<string,{kinds}>"), F.lit(name))
            cols.append((amount_from_json(v) if kind == "money" else v).alias(names[name]))
            continue
        v = rec[name]
        if kind == "money":
            cols.append(amount_from_json(v).alias(name))
        elif kind == "int":
            cols.append(v.try_cast("int").alias(name))
        elif kind == "json":
            is_string = F.col(element).rlike(f'"{name}"\\s*:\\s*"')
            quoted = F.regexp_extract(F.to_json(F.struct(v.alias("v"))), r'^\{"v":(.*)\}$', 1)
            cols.append(F.when(v.isNotNull() & is_string, quoted).otherwise(v).alias(name))
        else:
            cols.append(v.alias(name))
    return elements.select(*base, *cols)


def page_count(meta: Column) -> Column:
    """Integer ``qtdPaginas`` of a ``metaDados`` JSON text, else null."""
    v = F.from_json(meta, "struct<qtdPaginas: variant>")["qtdPaginas"]
    kind = F.call_function("schema_of_variant", v)
    integral = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(integral, v.try_cast("int"))


def collapse_attachments(c: Column) -> Column:
    """Map from attachment field to its non-null values joined by `` | ``.

    ``c`` is the JSON text of an attachment array.  Values are kept in array
    order with repeats; strings appear without quotes, other values as JSON
    text.  Elements that are not objects are skipped; a field whose values
    are all null is absent; a missing, null, non-array or empty value gives
    an empty map.  Runs as higher-order functions on each row, no shuffle.
    """
    items = F.from_json(c, "array<string>")
    maps = F.transform(F.coalesce(items, F.array().cast("array<string>")),
                       lambda x: F.from_json(x, "map<string,string>"))
    entries = F.flatten(F.transform(
        F.filter(maps, lambda m: m.isNotNull()), lambda m: F.map_entries(m)))
    present = F.filter(entries, lambda e: e["value"].isNotNull())
    keys = F.array_distinct(F.transform(present, lambda e: e["key"]))
    values = F.transform(keys, lambda k: F.array_join(
        F.transform(F.filter(present, lambda e: e["key"] == k), lambda e: e["value"]), " | "))
    return F.map_from_arrays(keys, values).cast("map<string,string>")


def attachment_keys(df: DataFrame, col: str = "attachments") -> list[str]:
    """Sorted distinct keys of an attachment map column."""
    return sorted(r[0] for r in df.select(F.explode(F.map_keys(col)).alias("k")).distinct().collect())


def widen_attachments(df: DataFrame, col: str = "attachments",
                      keys: Sequence[str] | None = None, prefix: str = "anexo_") -> DataFrame:
    """One ``anexo_<key>`` column per attachment key; the map column is dropped.

    Keys are discovered with one aggregation unless given.  Does nothing
    when the column is absent.
    """
    if col not in df.columns:
        return df
    if keys is None:
        keys = attachment_keys(df, col)
    names = column_names([f"{prefix}{k}" for k in keys], df.columns)
    return df.withColumns({names[f"{prefix}{k}"]: F.try_element_at(F.col(col), F.lit(k)) for k in keys}) \
        .drop(col)
