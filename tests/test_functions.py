"""Column functions on hand-made values, including odd ones."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigia.functions import (budget_key, clean_text, commitment_budget_key, commitment_code,
                             format_brl, format_brl_text, item_key, mask_process,
                             normalize_code, parse_br_number, parse_report_date, salutation,
                             sao_paulo_parts, unmask_process, zero_pad)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def many(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {ddl}")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


def test_zero_pad_never_truncates(spark):
    assert many(spark, lambda c: zero_pad(c, 4), ["7", "12345", ""]) == ["0007", "12345", "0000"]


def test_budget_key_pads_source_destination_and_link(spark):
    parts = ["30", "10", "11", "334", "3019", "4315", "33508500", "0", "1", "5", "91"]
    df = spark.createDataFrame([parts], ", ".join(f"c{i} string" for i in range(11)))
    got = df.select(budget_key(*[F.col(f"c{i}") for i in range(11)]).alias("k")).first()["k"]
    assert got == "30.10.11.334.3019.4315.33508500.00.1.005.0091"


def test_budget_key_trims_and_keeps_agency_as_written(spark):
    parts = ["06 ", "610", "8", "996", "3012", "1117", "33504000", None, "0", "759", "91"]
    df = spark.createDataFrame([parts], ", ".join(f"c{i} string" for i in range(11)))
    got = df.select(budget_key(*[F.col(f"c{i}") for i in range(11)]).alias("k")).first()["k"]
    assert got == "06.610.8.996.3012.1117.33504000.00.0.759.0091"


def test_commitment_budget_key(spark):
    parts = ["7", "10", "11", "334", "3019", "4315", "3", "3", "50", "85", "00"]
    df = spark.createDataFrame([parts], ", ".join(f"c{i} string" for i in range(11)))
    got = df.select(commitment_budget_key(*[F.col(f"c{i}") for i in range(11)]).alias("k")).first()["k"]
    assert got == "07.10.11.334.3019.4315.33508500.00"
    nulls = spark.createDataFrame([[None] * 11], ", ".join(f"c{i} string" for i in range(11)))
    got = nulls.select(commitment_budget_key(*[F.col(f"c{i}") for i in range(11)]).alias("k")).first()["k"]
    assert got == "00......00."


def test_mask_process(spark):
    values = ["6064202500001234", "123", None, "abc", "12345678901234567", "6064.2025/0000123-4"]
    assert many(spark, mask_process, values) == [
        "6064.2025/0000123-4", "0000.0000/0000012-3", "0000.0000/0000000-0",
        "0000.0000/0000000-0", "12345678901234567", "6064.2025/0000123-4"]


def test_unmask_process(spark):
    assert many(spark, unmask_process, ["6064.2025/0000123-4", None, "a-b"]) == [
        "6064202500001234", None, "ab"]


def test_normalize_code(spark):
    values = [None, "00123", "123.0", "000", "1.234", "1.2.3", "-5", "X12", " 42 ",
              "123456789012345678901234", ".5", ""]
    assert many(spark, normalize_code, values) == [
        "", "123", "123", "0", "1", "1.2.3", "-5", "X12", "42",
        "123456789012345678901234", "0", ""]


def test_commitment_code_and_item_key(spark):
    assert many(spark, commitment_code, [" 123.0 ", "1230", "123.00", "123.0.0", None]) == [
        "123", "1230", "123.00", "123.0", ""]
    df = spark.createDataFrame([("123.0", "a.b"), (" 123 ", " a.b ")], "c string, d string")
    keys = [r[0] for r in df.select(item_key(F.col("c"), F.col("d"))).collect()]
    assert keys == ["123_a.b", "123_a.b"]


def test_format_brl_numbers(spark):
    values = [Decimal("1234567.89"), Decimal("-1234.50"), Decimal("0.00"), None,
              Decimal("0.01"), Decimal("999.99"), Decimal("1000.00")]
    assert many(spark, format_brl, values, "v decimal(18,2)") == [
        "R$ 1.234.567,89", "R$ -1.234,50", "R$ 0,00", "-", "R$ 0,01", "R$ 999,99", "R$ 1.000,00"]


def test_format_brl_rounds_half_even(spark):
    assert many(spark, format_brl, [Decimal("1234567.891"), Decimal("0.125"), Decimal("0.135")],
                "v decimal(20,3)") == ["R$ 1.234.567,89", "R$ 0,12", "R$ 0,14"]


def test_format_brl_text(spark):
    values = ["1.234,56", "1234.56", "R$ 1,00", "abc", "nan", "  ", None, "-", "None"]
    assert many(spark, format_brl_text, values) == [
        "R$ 1.234,56", "R$ 123.456,00", "R$ 1,00", "abc", "-", "-", "-", "-", "-"]


def test_parse_br_number(spark):
    assert many(spark, parse_br_number, ["1.234,56", "1234.56", "abc", " 10,005 ", None]) == [
        Decimal("1234.56"), Decimal("123456.00"), None, Decimal("10.00"), None]


def test_clean_text(spark):
    assert many(spark, lambda c: clean_text(c), ["nan", " nan ", None, "<NA>", " x "]) == [
        "", "nan", "", "", "x"]
    assert many(spark, lambda c: clean_text(c, True), ["None", " a ", ""]) == [None, "a", None]


def test_parse_report_date(spark):
    values = ["03/04/2025 10:11:12", "3/4/2025", "sem data", None, "2026-11-11 06:05:14",
              "31/02/2025", " 13/11/2026 06:05 "]
    assert many(spark, parse_report_date, values) == [
        "03/04/2025", "03/04/2025", "sem", None, "11/11/2026", "31/02/2025", "13/11/2026"]


def test_sao_paulo_parts(spark):
    df = spark.sql("select timestamp'2025-01-01 02:30:00' as ts")
    parts = sao_paulo_parts(F.col("ts"))
    row = df.select(*[v.alias(k) for k, v in parts.items()]).first()
    assert (row["ano"], row["mes"], row["data"], row["stamp"]) == (
        "2024", "12", "31/12/2024", "31/12/2024 23:30:00")


def test_salutation(spark):
    assert many(spark, salutation, ["F", "M", "X", None]) == ["Prezada", "Prezado", "Prezado", "Prezado"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=-10**12, max_value=10**12, places=2,
                            allow_nan=False, allow_infinity=False), min_size=1, max_size=20))
def test_format_brl_is_idempotent_and_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    rows = df.select(format_brl(F.col("v")).alias("once")).select(
        "once", format_brl_text(F.col("once")).alias("twice")).collect()
    for v, r in zip(values, rows):
        expected = "R$ " + f"{v:,.2f}".replace(",", "_").replace(".", ",").replace("_", ".")
        assert r["once"] == expected
        assert r["twice"] == r["once"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789./- ab", max_size=20), min_size=1, max_size=20))
def test_mask_process_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(mask_process(F.col("v")).alias("m")).select(
        "m", mask_process(F.col("m")).alias("mm")).collect()
    assert all(r["m"] == r["mm"] for r in rows)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\x0b\x0c\r\x1c\x1f\x85\xa0     "
                                 "  　ab​", max_size=12), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    from vigia.functions import strip_ws

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r["s"] for r in df.select("i", strip_ws(F.col("v")).alias("s")).orderBy("i").collect()]
    assert got == [v.strip() for v in values]
