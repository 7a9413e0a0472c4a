"""Archives and their index: exact round trip, stored-once payloads, lookups."""

import hashlib
import random

from pyspark.sql import functions as F

from vigia.llm.archive import build_index, find_captures, read_records, url_key, write_archives


def made_up_pages():
    rnd = random.Random(8)
    same = "<p>" + "é shared " * 40
    urls = [f"http://{h}/{p}" for h in ("a.example.com", "b.example.com:80", "example.org") for p in ("", "x?q=1", "y z\n")]
    rows = [(i, rnd.choice(urls), f"<p>{i}" * rnd.randrange(1, 90)) for i in range(300)]
    rows += [(1000 + i, "https://a.example.com/x?q=1#top", same) for i in range(50)]
    rows += [(2000, None, None), (2001, None, ""), (2002, "not an address", "short"), (2003, "", "short"),
             (None, "http://example.org/", same), (1000, "http://example.org/", same)]
    rnd.shuffle(rows)
    return rows


def test_round_trip_through_the_index(spark, scratch):
    rows = made_up_pages()
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    table = build_index(write_archives(df, scratch), scratch, block_lines=7)
    found = find_captures(df.select(url_key(F.col("url")).alias("url_key")), scratch, table)
    got = [(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"])
           for r in read_records(found, scratch).collect()]
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        first = min((j for j, _, h in rows if j is not None and (h or "") == (html or "")), default=None)
        again = len(data) >= 100 and first is not None and i != first
        want.append((i, "revisit" if again else "response", first if again else None, len(data),
                     hashlib.sha256(data).hexdigest()))
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_lookup_finds_all_captures_of_an_address(spark, scratch):
    rows = made_up_pages()
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    table = build_index(write_archives(df, scratch), scratch, block_lines=4)
    asked = spark.createDataFrame([("http://A.example.com/x?q=1",), ("http://nowhere.example/",)], "url string")
    found = find_captures(asked.select(url_key(F.col("url")).alias("url_key")), scratch, table)
    got = sorted(r["record_id"] for r in found.collect())
    assert got == sorted(i for i, url, _ in rows if url and url.split("#")[0].endswith("//a.example.com/x?q=1"))
    urls = {r["record_id"]: r["url"] for r in read_records(found, scratch).collect()}
    assert urls[1001] == "https://a.example.com/x?q=1#top"


def test_keys_reverse_the_host(spark):
    urls = ["https://user@www.Example.com:8080/a/B?c#d", "example.com", "http://example.com?x", None, "http://", "ftp://h/"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(url_key(F.col("url"))).collect()] == [
        "com,example,www)/a/B?c", "com,example)/", "com,example)/?x", "", "", "h)/"]


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "page_id long, url string, html string, digest string, first int")
    captures = write_archives(df, scratch)
    assert build_index(captures, scratch) == []
    assert read_records(find_captures(captures, scratch, []), scratch).count() == 0
