"""Whole-table helpers: keep-last, column order, unions and dedup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.money import format_brl
from vigia.functions.text import clean_text


def keep_last(df: DataFrame, keys: Sequence[str], order: str = "row_seq") -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    Written as an aggregation (one ``max_by`` per column) so that repeated
    keys collapse map-side before the shuffle, a hot key cannot send all its
    copies to one task, and fixed-width columns keep a sort-free hash
    aggregation.  Rows tied on ``order`` must be copies.
    """
    ordering = F.col(order)
    aggs = [(F.max(ordering) if c == order else F.max_by(F.col(c), ordering)).alias(c)
            for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def order_columns(df: DataFrame, preferred: Sequence[str]) -> DataFrame:
    """Preferred columns that exist come first; the rest keep their order."""
    first = [c for c in preferred if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def label_columns(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Rename columns to display labels; absent names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing on one side becomes null."""
    if not frames:
        raise ValueError("union_by_name needs at least one DataFrame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def distinct_rows(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Whole-row dedup over all columns except ``exclude``; nulls compare equal."""
    cols = [c for c in df.columns if c not in exclude]
    return df.dropDuplicates(cols)


def money_columns(df: DataFrame) -> list[str]:
    """Columns shown as money in reports: names containing valor or saldo."""
    return [c for c in df.columns if "valor" in c.lower() or "saldo" in c.lower()]


def format_money_columns(df: DataFrame) -> DataFrame:
    """Display every numeric money column in Brazilian form."""
    numeric = {f.name for f in df.schema.fields
               if f.dataType.typeName() in ("decimal", "double", "float", "integer", "long")}
    return df.withColumns({c: format_brl(F.col(c)) for c in money_columns(df) if c in numeric})


def display_table(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """A table as people read it: money in Brazilian form, display labels."""
    return label_columns(format_money_columns(df), labels)


# Identifier columns compared as text even when they look numeric.
ID_COLUMNS = ["dotacao", "codEmpenho", "codProcesso", "dotacao_completa",
              "numeroOriginalContrato", "Processo SEI"]

_NUMERIC_TYPES = ("decimal", "double", "float", "integer", "long", "short", "byte")


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, bool]:
    """Whether each column has at least one value that reads as a number.

    Numeric columns are numeric when any value is present; text columns when
    any trimmed value casts to a number.  One aggregation for all columns.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    checks = []
    for c in columns:
        if types[c] in _NUMERIC_TYPES:
            checks.append(F.count(F.col(c)).alias(c))
        elif types[c] == "string":
            checks.append(F.count(F.trim(F.col(c)).try_cast("decimal(38,10)")).alias(c))
        else:
            checks.append(F.lit(0).alias(c))
    row = df.agg(*checks).first()
    return {c: bool(row[c]) for c in columns}


def normalize_for_diff(df: DataFrame, text_columns: Sequence[str] = ID_COLUMNS,
                       numeric: Mapping[str, bool] | None = None) -> DataFrame:
    """Normalise any table for comparison between runs.

    Identifier columns become cleaned text (never null); columns with a
    numeric value become numbers rounded half-even to 2 places with missing
    values as 0; the rest become cleaned text with empty as null.  ``numeric``
    (see `profile_numeric`) is computed when not given.
    """
    numeric = dict(numeric) if numeric is not None else profile_numeric(
        df, [c for c in df.columns if c not in text_columns])
    cols = {}
    for c in df.columns:
        if c in text_columns:
            cols[c] = clean_text(F.col(c).cast("string"))
        elif numeric.get(c):
            cols[c] = F.coalesce(F.bround(F.trim(F.col(c).cast("string")).try_cast("decimal(38,10)"), 2)
                                 .cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
        else:
            cols[c] = clean_text(F.col(c).cast("string"), empty_as_null=True)
    return df.withColumns(cols)
