"""The filter audit against one pass per order over the documents."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from vigia.llm.filter_audit import audit_filters, filter_failures

DOCS = "doc_id long, text string, source string, n_chars long, first string"
LABELS = "doc_id long, quality int, toxic int"


def made_up_documents():
    words = " ".join(f"w{i}" for i in range(60))
    texts = [words, words + " $", "", None, "one two", "A" * 30, words.upper(), "same " * 70, "same " * 70, words, "  x\x0b y", "#", "Ä ö"]
    rows = [(i, t, "ab"[i % 2], None, "x") for i, t in enumerate(texts)]
    rows += [(100, words, None, 1, ""), (101, "x" * 200_000 + " | " + words, "", 1, ""), (None, words, "c", 1, ""), (100, words, None, 1, "")]
    labels = [(0, 1, 0), (1, 1, 1), (4, None, 1), (5, 0, None), (9, 1, 1), (9, 0, 0), (None, 1, 1), (777, 1, 1)]
    return rows, labels


def one_by_one(rows, labels):
    first = {}
    for i, text, *_ in rows:
        i = float("inf") if i is None else i
        first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = ({d for d, *v in labels if d is not None and v[k] == 1} for k in (0, 1))
    parts = defaultdict(list)
    for i, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "D": bool(re.search(r"[#$%&*|]", text)),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "E": (float("inf") if i is None else i) > first[text]}
        parts[source or ""].append((i, {f for f in fails if fails[f]}))
    out = {}
    for part, docs in parts.items():
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(f in d[1] for d in docs) - len(gone), sum(i in good for i, _ in gone),
                                          sum(i in toxic for i, _ in gone), sum(d[1] == {f} for d in docs)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def found(df):
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in df.collect()}


def test_counts_match_filtering_in_every_order(spark):
    rows, labels = made_up_documents()
    docs, known = spark.createDataFrame(rows, DOCS).repartition(5), spark.createDataFrame(labels, LABELS)
    df = audit_filters(filter_failures(docs, known), "ABCDE")
    assert df.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "good_lost", "toxic_lost", "unique_fails", "shapley"]
    assert found(df) == one_by_one(rows, labels)


def test_empty_tables(spark):
    assert audit_filters(filter_failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)), "ABCDE").count() == 0


@pytest.mark.parametrize("times", [1, 1 << 40])
def test_fields_never_run_over(spark, times):
    # Many equal rows stand for a large table: their counts are multiplied, as those of one row would be.
    from vigia.llm.filter_audit import _part_sums
    import pyarrow as pa

    rows = [{"part": "p", "mask": m, "good": True, "toxic": m == 3, "n": times} for m in range(4)]
    (out,) = _part_sums("AB")(iter([pa.RecordBatch.from_pylist(rows)]))
    assert [tuple(r.values())[3:] for r in out.to_pylist()] == [tuple(times * x for x in r) for r in (
        (2, 2, 0, 2, 1, 1, 3), (1, 1, 1, 1, 0, 1, 3), (2, 2, 0, 2, 1, 1, 3), (1, 1, 1, 1, 0, 1, 3))]
