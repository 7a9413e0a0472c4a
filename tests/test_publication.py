"""Publication to several stores: all or none, also after a stop in between."""

import pytest

from vigia.sources import publication
from vigia.sources.publication import publish, recover
from vigia.sources.store import SnapshotStore


class Stop(Exception):
    """Stands for a job that ends at this point."""


def shown(spark, places):
    return [sorted(r["dotacao"] for r in df.collect()) if (df := SnapshotStore(spark, p).read("execucao")) else None for p in places]


@pytest.fixture()
def places(scratch):
    return [f"{scratch}/{name}" for name in ("first", "second", "third")]


def rows(spark, *keys):
    return spark.createDataFrame([(k, None) for k in keys], "dotacao string, note string")


def test_every_store_gets_the_rows_and_empty_ones_change_nothing(spark, places):
    assert publish(spark, places, "execucao", "R1", rows(spark, "a", "b", "b")) == 3
    assert shown(spark, places) == [["a", "b", "b"]] * 3
    assert publish(spark, places, "execucao", "R1", rows(spark)) == 0
    assert shown(spark, places) == [["a", "b", "b"]] * 3
    assert recover(spark, places[0]) == []


@pytest.mark.parametrize("before", [0, 1, 2, 3])
def test_a_stop_while_showing_is_finished_by_recovery(spark, places, monkeypatch, before):
    publish(spark, places, "execucao", "R1", rows(spark, "old"))
    complete, calls = SnapshotStore.complete, []

    def stopping(self, target):
        if len(calls) == before:
            raise Stop
        calls.append(target)
        complete(self, target)

    with monkeypatch.context() as m:
        m.setattr(SnapshotStore, "complete", stopping)
        if before == 3:
            m.setattr(publication, "_write_note", lambda store, name, lines, write=publication._write_note:
                      write(store, name, lines) if lines else (_ for _ in ()).throw(Stop()))
        with pytest.raises(Stop):
            publish(spark, places, "execucao", "R1", rows(spark, "new"))
    assert shown(spark, places) == [["new"]] * before + [["old"]] * (3 - before)
    assert len(recover(spark, places[0])) == 3
    assert shown(spark, places) == [["new"]] * 3
    assert recover(spark, places[0]) == []


def test_a_stop_before_the_decision_shows_nothing(spark, places, monkeypatch):
    publish(spark, places, "execucao", "R1", rows(spark, "old"))
    with monkeypatch.context() as m:
        m.setattr(publication, "_write_note", lambda *_: (_ for _ in ()).throw(Stop()))
        with pytest.raises(Stop):
            publish(spark, places, "execucao", "R1", rows(spark, "new"))
    assert recover(spark, places[0]) == [] and shown(spark, places) == [["old"]] * 3


def test_unequal_copies_stay_unseen(spark, places, monkeypatch):
    prepare = SnapshotStore.prepare

    def losing(self, dataset, run_id, df, *rest, **more):
        return prepare(self, dataset, run_id, df.where("dotacao <> 'b'") if self.root == places[1] else df, *rest, **more)

    monkeypatch.setattr(SnapshotStore, "prepare", losing)
    with pytest.raises(RuntimeError, match="copies differ"):
        publish(spark, places, "execucao", "R1", rows(spark, "a", "b"))
    assert shown(spark, places) == [None] * 3


def test_an_old_publication_finished_late_hides_no_newer_rows(spark, places, monkeypatch):
    with monkeypatch.context() as m:
        m.setattr(SnapshotStore, "complete", lambda *_: (_ for _ in ()).throw(Stop()))
        with pytest.raises(Stop):
            publish(spark, places, "execucao", "R1", rows(spark, "older"))
    SnapshotStore(spark, places[1]).write("execucao", "R1", rows(spark, "newer"))
    recover(spark, places[0])
    assert shown(spark, places) == [["older"], ["newer"], ["older"]]
