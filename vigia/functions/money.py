"""Money values: decimal arithmetic, Brazilian text and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vigia.functions.text import _col, strip_ws

# Money is exact: two decimal places, 16 integer digits.
MONEY = DecimalType(18, 2)

# Wide decimal used before rounding, so that a value is rounded only once.
_WIDE = "decimal(38,18)"

# Text values that display as a dash.
DASH_MARKERS = ["", "nan", "-", "None"]


def to_money(c) -> Column:
    """Round half-even to 2 places and narrow to ``decimal(18,2)``."""
    return F.bround(_col(c).try_cast(_WIDE), 2).try_cast(MONEY)


def parse_br_number(c) -> Column:
    """Read Brazilian-formatted text: every ``.`` removed, ``,`` as decimal mark.

    ``'1.234,56'`` gives 1234.56 and ``'1234.56'`` gives 123456.00.
    Unreadable text gives null.
    """
    t = F.replace(F.replace(strip_ws(_col(c)), F.lit("."), F.lit("")),
                  F.lit(","), F.lit("."))
    return to_money(t)


def amount_from_json(v) -> Column:
    """Money from a JSON value held as a variant.

    JSON numbers are rounded half-even to 2 places; JSON strings are read in
    Brazilian style; null, booleans, objects and arrays give null.
    """
    v = _col(v)
    kind = F.call_function("schema_of_variant", v)
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT",
                                                       "TINYINT", "DOUBLE", "FLOAT")
    return (
        F.when(kind == "STRING", parse_br_number(v.cast("string")))
        .when(numeric, to_money(v.try_cast(_WIDE)))
    )


def amount_or_zero(c) -> Column:
    """Money for comparison: missing, null or unreadable counts as 0."""
    return F.coalesce(_col(c).try_cast(MONEY), F.lit(0).cast(MONEY))


def _display(number: Column) -> Column:
    # format_number groups thousands with ',' and uses '.' for decimals;
    # swapping the two gives the Brazilian form.
    return F.concat(F.lit("R$ "),
                    F.translate(F.format_number(F.bround(number, 2), 2), ",.", ".,"))


def format_brl(c) -> Column:
    """Display a number as ``R$ 1.234,56`` (``R$ -1.234,50``); null gives ``-``."""
    c = _col(c)
    return F.when(c.isNull(), F.lit("-")).otherwise(_display(c))


def format_brl_text(c) -> Column:
    """Display a text amount.

    Null, blank, ``nan``, ``None`` and ``-`` give ``-``; text starting with
    ``R$`` is returned as is; other text is read in Brazilian style and
    displayed, or returned unchanged when unreadable.  Idempotent.
    """
    c = _col(c)
    t = strip_ws(c)
    parsed = parse_br_number(c)
    return (
        F.when(c.isNull() | t.isin(*DASH_MARKERS), F.lit("-"))
        .when(c.startswith("R$"), c)
        .when(parsed.isNull(), c)
        .otherwise(_display(parsed))
    )
