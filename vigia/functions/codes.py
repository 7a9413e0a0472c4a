"""Classification codes, budget keys and case numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.text import _col, strip_ws


def zero_pad(c, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer values are never truncated."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), "0")


def digits_only(c) -> Column:
    """Keep only the ASCII digits of a text value."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def budget_key(orgao, uo, funcao, subfuncao, programa, proj_ativ, despesa,
               fonte, referencia, destinacao, vinculacao) -> Column:
    """Eleven-segment budget line key of a watched line.

    Each code is trimmed (null gives ``''``); the source code is padded to 2,
    the destination to 3 and the link code to 4 digits.
    """
    def part(c):
        return F.coalesce(strip_ws(c), F.lit(""))

    return F.concat_ws(
        ".",
        part(orgao), part(uo), part(funcao), part(subfuncao), part(programa),
        part(proj_ativ), part(despesa), zero_pad(part(fonte), 2),
        part(referencia), zero_pad(part(destinacao), 3),
        zero_pad(part(vinculacao), 4),
    )


def commitment_budget_key(orgao, unidade, funcao, subfuncao, programa,
                          proj_ativ, categoria, grupo, modalidade, elemento,
                          fonte) -> Column:
    """Eight-part budget key of a commitment item.

    Agency padded to 2 (null gives ``00``), unit, function, subfunction,
    programme, project, then category, group, modality and element run
    together followed by ``00``, then the source.  Null codes are empty.
    """
    def part(c):
        return F.coalesce(_col(c), F.lit(""))

    nature = F.concat(part(categoria), part(grupo), part(modalidade),
                      part(elemento), F.lit("00"))
    return F.concat_ws(
        ".",
        zero_pad(part(orgao), 2), part(unidade), part(funcao), part(subfuncao),
        part(programa), part(proj_ativ), nature, part(fonte),
    )


def mask_process(c) -> Column:
    """Format a case number as ``dddd.dddd/ddddddd-d``.

    Non-digits are removed and the rest is padded to 16 digits.  With more
    than 16 digits the input is returned unchanged; null or digit-free input
    gives ``0000.0000/0000000-0``.
    """
    c = _col(c)
    d = zero_pad(digits_only(F.coalesce(c, F.lit(""))), 16)
    masked = F.concat(
        F.substring(d, 1, 4), F.lit("."), F.substring(d, 5, 4), F.lit("/"),
        F.substring(d, 9, 7), F.lit("-"), F.substring(d, 16, 1),
    )
    return F.when(F.length(d) == 16, masked).otherwise(c)


def unmask_process(c) -> Column:
    """Remove ``.``, ``/`` and ``-`` from a case number; null stays null."""
    return F.translate(_col(c), "./-", "")


def normalize_code(c) -> Column:
    """Repair a code that went through a number format.

    Trimmed text made of ASCII digits with at most one dot (and at least one
    digit) gives its integer part without leading zeros (``'0'`` if nothing
    is left).  Other text is only trimmed; null gives ``''``.  Works on the
    text, so long codes keep every digit.
    """
    t = strip_ws(_col(c))
    numeric = t.rlike(r"^[0-9]*\.?[0-9]*$") & t.rlike("[0-9]")
    whole = F.regexp_extract(t, r"^0*([0-9]*)", 1)
    return (
        F.when(t.isNull(), F.lit(""))
        .when(numeric, F.when(whole == "", F.lit("0")).otherwise(whole))
        .otherwise(t)
    )


def commitment_code(c) -> Column:
    """Commitment code for item keys: trimmed, less one trailing ``.0``."""
    t = F.coalesce(strip_ws(_col(c)), F.lit(""))
    return F.when(t.endswith(".0"), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t)


def item_key(code, dotacao) -> Column:
    """Commitment item key: cleaned code, ``_``, trimmed budget key."""
    return F.concat(commitment_code(code), F.lit("_"),
                    F.coalesce(strip_ws(_col(dotacao)), F.lit("")))


def key_segment(c, n: int) -> Column:
    """The n-th (1-based) ``.``-separated segment of a key, or null."""
    return F.try_element_at(F.split(_col(c), r"\."), F.lit(n))
