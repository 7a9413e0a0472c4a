"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points treated as white space when trimming: the Unicode white-space
# set of Python's str.strip().
WHITESPACE_CODE_POINTS = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)
# The same set as a regular-expression class (Java and RE2 syntax).
WHITESPACE = "[" + "".join(f"\\x{{{c:04X}}}" for c in WHITESPACE_CODE_POINTS) + "]"

# Whole-cell values that spreadsheets and pandas write for a missing value.
MISSING_MARKERS = ["nan", "None", "<NA>"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind; null stays null.

    A character-set trim, not a regular expression, so it stays cheap on
    every row.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c, empty_as_null: bool = False) -> Column:
    """Normalise a text cell for comparison.

    The whole values ``nan``, ``None`` and ``<NA>`` (and null) become ``''``
    and then surrounding white space is removed, so ``' nan '`` stays
    ``'nan'``.  With ``empty_as_null`` an empty result becomes null.
    """
    c = _col(c)
    base = F.when(c.isNull() | c.isin(*MISSING_MARKERS), F.lit("")).otherwise(c)
    out = strip_ws(base)
    if empty_as_null:
        out = F.nullif(out, F.lit(""))
    return out


def salutation(genero) -> Column:
    """Gendered greeting: ``Prezada`` for ``F``, ``Prezado`` otherwise."""
    return F.when(_col(genero) == "F", F.lit("Prezada")).otherwise(F.lit("Prezado"))
