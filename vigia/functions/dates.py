"""Run stamps and report dates in São Paulo time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.text import _col, strip_ws

TIME_ZONE = "America/Sao_Paulo"
STAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"
DATE_FORMAT = "dd/MM/yyyy"


def local_wall_clock(ts, zone: str = TIME_ZONE) -> Column:
    """An instant as the wall-clock time of ``zone`` (timestamp without zone).

    Independent of the session time zone.
    """
    wall = _col(ts).cast("timestamp").cast("timestamp_ntz")
    return F.convert_timezone(None, F.lit(zone), wall)


def sao_paulo_parts(ts) -> dict[str, Column]:
    """Year, two-digit month, ``dd/MM/yyyy`` date and full stamp of an instant."""
    local = local_wall_clock(ts)
    return {
        "ano": F.date_format(local, "yyyy"),
        "mes": F.date_format(local, "MM"),
        "data": F.date_format(local, DATE_FORMAT),
        "stamp": F.date_format(local, STAMP_FORMAT),
    }


_DAY_FIRST = (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
              r"( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?$")
_ISO = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
        r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$")


def _day_first_date(t: Column) -> Column:
    day = F.regexp_extract(t, _DAY_FIRST, 1)
    month = F.regexp_extract(t, _DAY_FIRST, 2)
    year = F.regexp_extract(t, _DAY_FIRST, 3)
    return F.when(t.rlike(_DAY_FIRST),
                  F.try_to_date(F.concat_ws("/", day, month, year), "d/M/yyyy"))


def _iso_date(t: Column) -> Column:
    return F.when(t.rlike(_ISO),
                  F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def parse_report_date(c) -> Column:
    """Date of a report stamp as ``dd/MM/yyyy``.

    Day-first ``d/M/yyyy`` (optionally with ``H:mm`` or ``H:mm:ss``) and ISO
    ``yyyy-MM-dd`` (optionally with a time) are read; any other text gives
    the part before its first space; null gives null.
    """
    t = strip_ws(_col(c))
    parsed = F.coalesce(_day_first_date(t), _iso_date(t))
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(parsed.isNotNull(), F.date_format(parsed, DATE_FORMAT))
        .otherwise(F.split_part(t, F.lit(" "), F.lit(1)))
    )


def to_day_first_stamp(c) -> Column:
    """Normalise a run stamp to ``dd/MM/yyyy HH:mm:ss``.

    ISO stamps are rewritten day-first; day-first stamps and anything
    unreadable are kept as written.
    """
    t = strip_ws(_col(c))
    iso = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(iso.isNotNull(), F.date_format(iso, STAMP_FORMAT)).otherwise(t)


def run_id_stamp(run_id) -> Column:
    """Stamp named by a run id ``yyyyMMdd'T'HHmm``, as ``dd/MM/yyyy HH:mm:00``."""
    ts = F.try_to_timestamp(_col(run_id), F.lit("yyyyMMdd'T'HHmm"))
    return F.date_format(ts, STAMP_FORMAT)
