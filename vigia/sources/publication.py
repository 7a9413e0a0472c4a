"""Publishing one snapshot to several stores: all of them get it, or none.

First every store receives the rows as a version that its readers do not see
yet, and all copies are compared.  Then the first store notes which versions
belong together; from here on the publication counts as decided.  Only then are
the versions shown, one after the other.

If the job stops before the note, no store shows anything.  If it stops after,
`recover` reads the note and shows the rest, so no store stays ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.sources.store import SnapshotStore, new_version

# Folder of the first store that holds the notes: a text file of version folders each, and an empty one once all are shown.
NOTES = "publications"
DONE = ".done"


def fingerprint(rows: DataFrame) -> tuple:
    """Row count and a sum of row hashes, equal for equal rows in any order."""
    whole = F.xxhash64(F.to_json(F.struct(*sorted(rows.columns)), {"ignoreNullFields": "false"}))
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(whole.cast("decimal(38,0)"))).first())


def _write_note(store: SnapshotStore, name: str, lines: list[str]) -> None:
    """Write a small text file that appears whole or not at all."""
    fs, path = store._path(f"{store.root}/{NOTES}/{name}")
    _, draft = store._path(f"{store.root}/{NOTES}/.{name}.draft")
    out = fs.create(draft)
    out.write(bytearray("\n".join(lines), "utf-8"))
    out.close()
    fs.rename(draft, path)


def _show(store: SnapshotStore, name: str, versions: list[str]) -> None:
    for version in versions:
        store.complete(version)
    _write_note(store, name + DONE, [])


def recover(spark: SparkSession, first: str) -> list[str]:
    """Finish publications that were decided in the store ``first`` but not shown everywhere; their version folders.

    Versions are ordered by when they were written, so finishing an old
    publication never hides a newer one.
    """
    store = SnapshotStore(spark, first)
    fs, folder = store._path(f"{store.root}/{NOTES}")
    if not fs.exists(folder):
        return []
    names = {f.getPath().getName() for f in fs.listStatus(folder)}
    finished = []
    for name in sorted(n for n in names if not n.startswith(".") and not n.endswith(DONE) and n + DONE not in names):
        versions = [r["value"] for r in spark.read.text(f"{store.root}/{NOTES}/{name}").collect()]
        _show(store, name, versions)
        finished += versions
    return finished


def publish(spark: SparkSession, destinations: list[str], dataset: str, run_id: str, rows: DataFrame) -> int:
    """Publish ``rows`` as run ``run_id`` in every destination or in none; returns the row count.

    ``rows`` are computed once, for the first destination; the others copy its
    files.  Unfinished earlier publications are finished first.  Empty ``rows``
    are not published.  Copies that differ raise an error and stay unseen.
    """
    stores = [SnapshotStore(spark, d) for d in dict.fromkeys(destinations)]
    recover(spark, stores[0].root)
    version = new_version()
    target, count = stores[0].prepare(dataset, run_id, rows, version)
    prepared = [target]
    if count:
        original = spark.read.parquet(target)
        prepared += [s.prepare(dataset, run_id, original, version)[0] for s in stores[1:]]
        marks = {v: fingerprint(spark.read.schema(original.schema).parquet(v)) for v in prepared}
        unequal = [v for v in prepared if marks[v] != marks[target] or marks[v][0] != count]
        if not unequal:
            _write_note(stores[0], version, prepared)
            _show(stores[0], version, prepared)
            return count
    for store, folder in zip(stores, prepared):
        store.discard(folder)
    if count:
        raise RuntimeError(f"copies differ from {target}: {unequal}")
    return 0
