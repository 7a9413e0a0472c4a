"""Generic frame operators: numeric profile and normalisation for comparison."""

from decimal import Decimal

from vigia.operators.frames import keep_last, normalize_for_diff, profile_numeric


def test_profile_numeric(spark):
    df = spark.createDataFrame(
        [("1", None, "abc", None), (" 2.5 ", None, "x", 3)],
        "a string, b string, c string, d int")
    assert profile_numeric(df) == {"a": True, "b": False, "c": False, "d": True}


def test_normalize_for_diff(spark):
    df = spark.createDataFrame(
        [(" 123.0 ", "100", None, "nan"), (None, "100.004", " x ", " ")],
        "codEmpenho string, valor string, texto string, outro string")
    rows = normalize_for_diff(df).collect()
    assert [r["codEmpenho"] for r in rows] == ["123.0", ""]
    assert [r["valor"] for r in rows] == [Decimal("100.00"), Decimal("100.00")]
    assert [r["texto"] for r in rows] == [None, "x"]
    assert [r["outro"] for r in rows] == [None, None]


def test_keep_last_replaces_repeated_keys(spark):
    df = spark.createDataFrame([("k", 1, "old"), ("k", 3, "new"), ("k", 2, "mid"), ("j", 1, None)],
                               "key string, row_seq long, v string")
    got = {r["key"]: (r["row_seq"], r["v"]) for r in keep_last(df, ["key"]).collect()}
    assert got == {"k": (3, "new"), "j": (1, None)}


def test_column_order_labels_and_display(spark):
    from vigia.operators.frames import display_table, label_columns, order_columns

    df = spark.createDataFrame([("x", Decimal("1234.5"), "R$ 1,00", "a")],
                               "extra string, valor_novo decimal(18,2), saldo_texto string, dotacao string")
    assert order_columns(df, ["dotacao", "missing", "valor_novo"]).columns == [
        "dotacao", "valor_novo", "extra", "saldo_texto"]
    assert label_columns(df, {"dotacao": "Dotação", "absent": "X"}).columns[-1] == "Dotação"
    row = display_table(df, {"valor_novo": "Valor Novo"}).first()
    assert row["Valor Novo"] == "R$ 1.234,50" and row["saldo_texto"] == "R$ 1,00"


def test_union_by_name_and_distinct_rows(spark):
    from vigia.operators.frames import distinct_rows, union_by_name

    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(1, None), (1, None)], "k int, b string")
    u = union_by_name([a, b])
    assert u.columns == ["k", "a", "b"] and u.count() == 3
    assert distinct_rows(u).count() == 2
    assert distinct_rows(u, exclude=["a", "b"]).count() == 1


def test_widen_attachments(spark):
    from vigia.operators.records import widen_attachments

    df = spark.createDataFrame([(1, {"b": "2", "a": "1"}), (2, {})], "id int, attachments map<string,string>")
    wide = widen_attachments(df)
    assert wide.columns == ["id", "anexo_a", "anexo_b"]
    assert [tuple(r) for r in wide.orderBy("id").collect()] == [(1, "1", "2"), (2, None, None)]
    assert widen_attachments(df, keys=["z"]).columns == ["id", "anexo_z"]
    plain = df.drop("attachments")
    assert widen_attachments(plain).columns == ["id"]
