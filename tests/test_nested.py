"""Nested objects as columns, on records made up for the test."""

from decimal import Decimal

from vigia.operators.nested import flatten_objects


def test_nested_objects_become_typed_columns(spark):
    texts = ['{"a": 1, "b": {"c": "x", "d e": {"f": 1.5}}, "l": [{"k": 1}, {"k": "t"}], "m": null, "VOID": 2, "q\'s": 1}',
             '{"a": "1,5", "A": true, "b": {"c": null}, "l": [{"j": [1, 2]}], "b2": {}, "id": 9}', "5", None, "[1]", "{}", "{"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, e string")
    out = flatten_objects(rows, "e")
    kinds = dict(out.dtypes)
    assert kinds == {"id": "int", "A": "boolean", "VOID": "bigint", "a_2": "string", "b.c": "string", "b.d e.f": "decimal(2,1)",
                     "b2": "string", "id_2": "bigint", "l": "array<struct<j:array<bigint>,k:string>>", "m": "string", "q's": "bigint"}
    got = {r["id"]: r.asDict(recursive=True) for r in out.collect()}
    assert set(got) == {0, 1, 5}
    assert (got[0]["a_2"], got[0]["b.c"], got[0]["b.d e.f"], got[0]["VOID"], got[0]["q's"]) == ("1", "x", Decimal("1.5"), 2, 1)
    assert got[0]["l"] == [{"j": None, "k": "1"}, {"j": None, "k": "t"}]
    assert (got[1]["a_2"], got[1]["A"], got[1]["b.c"], got[1]["b2"], got[1]["id_2"]) == ("1,5", True, None, "{}", 9)
    assert set(got[5].values()) == {5, None}


def test_no_objects_give_no_columns(spark):
    assert flatten_objects(spark.createDataFrame([(1, "5")], "id int, e string"), "e").columns == ["id"]


def test_every_landed_record_is_unpacked(spark, sf001):
    import brute
    from vigia.plans.landing import unpack_nested_records

    out = unpack_nested_records(spark, sf001)
    want = {(seq, pos): item for endpoint in ("despesas", "empenhos") for seq, pos, item in brute.elements(sf001, endpoint) if isinstance(item, dict)}
    got = {(r["request_seq"], r["pos"]): r for r in out.collect()}
    assert got.keys() == want.keys() and set(out.columns[4:]) == {k for item in want.values() for k in item}
    assert dict(out.dtypes)["anoEmpenho"] == "bigint"
    assert all(got[k]["anoEmpenho"] == item.get("anoEmpenho") for k, item in want.items())
