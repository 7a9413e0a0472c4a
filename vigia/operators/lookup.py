"""Acronym lookups from the watch list, and the fallback probe."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.codes import key_segment, zero_pad
from vigia.functions.text import strip_ws
from vigia.operators.sizing import broadcast_if_small


def agency_code(c) -> Column:
    """Agency code as looked up: trimmed, null as empty, padded to 2."""
    return zero_pad(F.coalesce(strip_ws(c), F.lit("")), 2)


def project_code(c) -> Column:
    """Project code as looked up: trimmed, null as empty, padded to 4."""
    return zero_pad(F.coalesce(strip_ws(c), F.lit("")), 4)


@dataclass(frozen=True)
class AcronymLookups:
    """The lookup table and the watch list it was built from.

    The table has at most one project row and one agency row per watch
    line, so the watch list's row count bounds it for the broadcast check.
    """

    table: DataFrame
    watchlist: DataFrame


def acronym_lookups(watchlist: DataFrame, order: str = "line_seq") -> AcronymLookups:
    """The two acronym lookups of the watch list in one table.

    Rows with ``level = 'project'`` map (agency, project) to an acronym and
    rows with ``level = 'agency'`` map an agency alone; in each group the
    watch line with the greatest ``order`` wins.  Lines without an acronym
    are ignored.  Both levels come from one ``rollup`` aggregation.
    """
    lines = watchlist.select(
        agency_code(F.col("orgao")).alias("agency"),
        project_code(F.col("proj_ativ")).alias("project"),
        strip_ws(F.col("contrato_gestao")).alias("sigla"),
        F.col(order).alias("_order"),
    ).where(F.col("sigla").isNotNull() & (F.col("sigla") != ""))
    rolled = lines.rollup("agency", "project").agg(
        F.max_by("sigla", "_order").alias("sigla"),
        F.grouping_id().alias("_gid"),
    )
    out = rolled.where(F.col("_gid") < 3).select(
        F.when(F.col("_gid") == 0, F.lit("project")).otherwise(F.lit("agency")).alias("level"),
        F.col("agency"),
        F.when(F.col("_gid") == 0, F.col("project")).alias("project"),
        F.col("sigla"),
    )
    return AcronymLookups(out, watchlist.select(order))


def keyed_lookups(lookups: DataFrame) -> DataFrame:
    """Both lookup levels as one small table keyed by level, agency and project."""
    key = F.concat_ws("|", F.col("level"), F.col("agency"), F.coalesce(F.col("project"), F.lit("")))
    return lookups.select(key.alias("_lk_key"), F.col("sigla").alias("_lk_sigla"))


def attach_acronym(df: DataFrame, agency: Column, project: Column | None,
                   lookups: AcronymLookups, out: str = "sigla_orgao") -> DataFrame:
    """Add the acronym of (agency, project), else of the agency, else ``''``.

    The lookups (one row per watch-list group, so bounded by the watch
    list) are broadcast after one size check; the project probe and the
    agency probe reuse the same broadcast, so the probed table is never
    shuffled and a hot agency costs nothing extra.
    """
    keyed = broadcast_if_small(keyed_lookups(lookups.table))
    probe = df.withColumns({
        "_lp_probe": F.when(project.isNotNull(), F.concat_ws("|", F.lit("project"), agency, project))
        if project is not None else F.lit(None).cast("string"),
        "_la_probe": F.concat_ws("|", F.lit("agency"), agency, F.lit("")),
    })
    # Both probes join the same broadcast table, so its exchange is built once.
    lp, la = keyed.alias("_lp"), keyed.alias("_la")
    joined = (probe.join(lp, F.col("_lp_probe") == F.col("_lp._lk_key"), "left")
              .join(la, F.col("_la_probe") == F.col("_la._lk_key"), "left")
              .select(*[probe[c] for c in probe.columns],
                      F.col("_lp._lk_sigla").alias("_lp_sigla"),
                      F.col("_la._lk_sigla").alias("_la_sigla")))
    sigla = F.coalesce(F.nullif(F.col("_lp_sigla"), F.lit("")),
                       F.nullif(F.col("_la_sigla"), F.lit("")), F.lit(""))
    return joined.withColumn(out, sigla).drop("_lp_probe", "_la_probe", "_lp_sigla", "_la_sigla")


def attach_acronym_from_key(df: DataFrame, key: Column, lookups: AcronymLookups,
                            out: str = "sigla_orgao") -> DataFrame:
    """Acronym of a dotted budget key: agency is segment 1, project segment 6.

    Keys with fewer than six segments try the agency alone; a null or empty
    key gives ``''``.
    """
    parts = F.size(F.split(key, r"\."))
    agency = agency_code(key_segment(key, 1))
    project = F.when(parts >= 6, project_code(key_segment(key, 6)))
    blank = key.isNull() | (key == "")
    tagged = attach_acronym(df.withColumn("_key_blank", blank), agency, project, lookups, out)
    return tagged.withColumn(out, F.when(F.col("_key_blank"), F.lit("")).otherwise(F.col(out))) \
        .drop("_key_blank")
