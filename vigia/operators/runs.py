"""Run selection and alignment of keyed rows across runs.

A snapshot table holds one block of rows per run.  A change report pairs
each run C with the run P before it.  `align_runs` brings, per report run
and key, the last row of C and the last row of P together in a single
aggregation: every input row is tagged with the report(s) it serves and the
side it plays, and one shuffle on (report run, key) does keep-last and the
pairing at once.  The run filter is a plain `IN` list, so it reaches the
Parquet scan and only the runs involved are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stored_runs(df: DataFrame, run_col: str = "run_id") -> list[str]:
    """Sorted distinct run ids of a table (one small aggregation)."""
    rows = df.select(run_col).where(F.col(run_col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def previous_run(runs: Sequence[str], current: str) -> str | None:
    """The greatest run id below ``current``, or None."""
    below = [r for r in runs if r < current]
    return max(below) if below else None


def current_pair(runs: Sequence[str], current: str | None = None) -> dict[str, str | None]:
    """``{C: P}`` for the current run (default: the newest) and the one before it."""
    if current is None:
        if not runs:
            return {}
        current = max(runs)
    return {current: previous_run(runs, current)}


def history_pairs(runs: Sequence[str]) -> dict[str, str | None]:
    """``{C: P}`` for every run except the oldest, P being the run before C."""
    ordered = sorted(runs)
    return {c: p for p, c in zip(ordered, ordered[1:])}


def first_values(df: DataFrame, value: str, present: bool = False, run_col: str = "run_id", order: str = "row_seq") -> DataFrame:
    """``value`` of each run's first row, or with ``present`` of its first row that has one.

    Rows are found by their numbers, one for each run, so that only those numbers
    are aggregated and the texts are read with a filter that reaches the scan.
    """
    number = F.when(F.col(value).isNotNull(), F.col(order)) if present else F.col(order)
    firsts = {r[0]: r[1] for r in df.groupBy(run_col).agg(F.min(number)).collect()}
    runs = df.sparkSession.createDataFrame([(r,) for r in firsts], f"{run_col} string")
    known = {r: n for r, n in firsts.items() if r is not None and n is not None}
    if not known:
        return runs.withColumn(value, F.lit(None).cast(df.schema[value].dataType))
    own = F.element_at(F.create_map(*[F.lit(x) for pair in known.items() for x in pair]), F.col(run_col))
    # Rows tied on their number are copies.
    found = (df.where(F.col(run_col).isin(sorted(known)) & F.col(order).isin(sorted(known.values())) & (F.col(order) == own))
             .select(run_col, value).dropDuplicates([run_col]))
    return runs.join(found, run_col, "left")


def _roles(pairs: Mapping[str, str | None]) -> dict[str, list[tuple[str, bool]]]:
    roles: dict[str, list[tuple[str, bool]]] = {}
    for c, p in pairs.items():
        roles.setdefault(c, []).append((c, True))
        if p is not None:
            roles.setdefault(p, []).append((c, False))
    return roles


def align_runs(df: DataFrame, keys: Mapping[str, Column], values: Sequence[str],
               pairs: Mapping[str, str | None], run_col: str = "run_id",
               order: str = "row_seq") -> DataFrame:
    """Pair the last row of C and of P per key, for every ``{C: P}`` in ``pairs``.

    Returns ``report_run``, the key columns, and two structs ``cur`` and
    ``prev`` holding ``values`` of the last row (greatest ``order``) of the
    key in C and in P; a struct is null when the key is absent from that run.
    Rows tied on ``order`` must be copies.
    """
    roles = _roles(pairs)
    role_type = "array<struct<report:string,is_cur:boolean>>"
    if roles:
        role_map = F.create_map(*[
            x for run, rs in sorted(roles.items())
            for x in (F.lit(run), F.array(*[
                F.struct(F.lit(rep).alias("report"), F.lit(cur).alias("is_cur"))
                for rep, cur in rs]))
        ])
        role = F.element_at(role_map, F.col(run_col))
    else:
        role = F.lit(None).cast(role_type)
    scoped = df.where(F.col(run_col).isin(sorted(roles)))
    tagged = scoped.select(
        *[expr.alias(name) for name, expr in keys.items()],
        *[F.col(v).alias(f"_v_{v}") for v in values],
        F.col(order).alias("_order"),
        F.explode(role).alias("_role"),
    )
    # One max_by per value column (not per row struct): with fixed-width
    # values the aggregation stays a hash aggregation, without sorting.
    aggs = []
    for side, cond in (("cur", F.col("_role.is_cur")), ("prev", ~F.col("_role.is_cur"))):
        ordering = F.when(cond, F.col("_order"))
        aggs.append(F.max(ordering).alias(f"_{side}_seq"))
        aggs += [F.max_by(F.col(f"_v_{v}"), ordering).alias(f"_{side}_{v}") for v in values]
    grouped = tagged.groupBy(F.col("_role.report").alias("report_run"), *keys.keys()).agg(*aggs)
    return grouped.select(
        "report_run", *keys.keys(),
        *[F.when(F.col(f"_{side}_seq").isNotNull(),
                 F.struct(*[F.col(f"_{side}_{v}").alias(v) for v in values])).alias(side)
          for side in ("cur", "prev")],
    )


def key_churn(aligned: DataFrame, pairs: Mapping[str, str | None],
              extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Count keys added, common and removed per report run of ``aligned``.

    ``extra`` adds more counts as boolean conditions over the aligned rows.
    Report runs without a previous run are left out.
    """
    extra = dict(extra or {})
    has_c, has_p = F.col("cur").isNotNull(), F.col("prev").isNotNull()
    aggs = [
        F.count_if(has_c & ~has_p).alias("added"),
        *[F.count_if(cond).alias(name) for name, cond in extra.items()],
        F.count_if(has_c & has_p).alias("common"),
        F.count_if(~has_c & has_p).alias("removed"),
    ]
    prev_of = F.create_map(*[x for c, p in sorted(pairs.items()) if p is not None
                             for x in (F.lit(c), F.lit(p))]) if any(
        p is not None for p in pairs.values()) else None
    counted = aligned.groupBy("report_run").agg(*aggs)
    if prev_of is None:
        return counted.where(F.lit(False)).select(
            F.col("report_run").alias("run_id"),
            F.lit(None).cast("string").alias("previous_run_id"),
            *[c for c in counted.columns if c != "report_run"])
    return counted.select(
        F.col("report_run").alias("run_id"),
        F.element_at(prev_of, F.col("report_run")).alias("previous_run_id"),
        *[F.col(c) for c in counted.columns if c != "report_run"],
    ).where(F.col("previous_run_id").isNotNull())
