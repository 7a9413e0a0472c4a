"""Nested JSON objects as typed columns, by the fields and types that the data hold."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from vigia.operators.records import column_names

# Types of a discovered schema that columns cannot have: nothing but nulls, and values of several kinds.
_AS_TEXT = {"VOID": "STRING", "VARIANT": "STRING", "OBJECT": "STRUCT"}


def discover_schema(objects: DataFrame, column: str) -> StructType:
    """Fields and types of a variant column that holds objects, nested ones included.

    Types are widened until they fit every row; where kinds differ, as numbers and
    texts do, and for objects that never have a field, the type is text.
    """
    text = objects.agg(F.schema_of_variant_agg(column)).first()[0].replace("OBJECT<>", "STRING")
    # Names are quoted or stand before a colon; all other words are types.
    ddl = re.sub(r"(`(?:[^`]|``)*`|\w+)(:?)", lambda m: m[0] if m[1][0] == "`" else f"`{m[1]}`:" if m[2] else _AS_TEXT.get(m[1], m[1]), text)
    kind = StructType.fromDDL(f"value {ddl}")["value"].dataType
    return kind if isinstance(kind, StructType) else StructType()


def _leaves(schema: StructType, above: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, (*above, field.name))
        else:
            yield (*above, field.name), field.dataType


def flatten_objects(rows: DataFrame, element: str, separator: str = ".") -> DataFrame:
    """One column for each field of the JSON objects in ``element``; rows that hold none are left out.

    A field of a nested object is named by its path (``credor.nome``), and arrays
    stay arrays, of typed objects if they hold objects.  A field that a row lacks is null.  Names that clash with other columns,
    or differ from another only in case, get a number.
    """
    parsed = rows.where(F.expr(f"json_object_keys(`{element}`)").isNotNull()).withColumn(element, F.try_parse_json(element))
    leaves = list(_leaves(discover_schema(parsed, element)))
    kept = [c for c in rows.columns if c != element]
    names = column_names([separator.join(path) for path, _ in leaves], kept)

    def step(name: str) -> str:
        return f'["{name}"]' if "'" in name else f"['{name}']"

    return parsed.select(*kept, *[F.try_variant_get(element, "$" + "".join(map(step, path)), kind.simpleString()).alias(names[separator.join(path)])
                                  for path, kind in leaves])
