"""A ledger of requests and answers, so that a fetch can stop anywhere and go on later.

Answers land in complete batches, so a stop loses at most the batch being asked: one
slice of the requests, or as many as the service answers in a minute or two.  Before anything is asked, the ledger and any answers
landed earlier are looked through: a request with a usable answer (one whose
text could be read, whatever it says) is settled and never asked again.  A failed
answer is a row like any other; it stops no other request and leaves its own open.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators.records import classify_responses
from vigia.session import work_folder
from vigia.sources.fetch import Service
from vigia.sources.requests import SLICES, params_key, request_slice
from vigia.sources.store import SnapshotStore

# Requests of a slice, unless there are more than `SLICES` of them.
SLICE_REQUESTS = 5000
# Each batch costs a few Spark jobs, so one that took less than this is followed by one of twice its slices.
BATCH_SECONDS = 60.0
# Numbers of answers that landed before this ledger was begun are moved below zero.
_EARLIER = 1 << 62

_ANSWERS = "endpoint string, key string, number long, usable boolean, status int, body string, error string, fetched_at timestamp"


def _number(batch: int) -> Column:
    """A number for each answer of a batch, above those of all earlier batches."""
    row = F.monotonically_increasing_id()  # partition in the upper 31 bits, row in the lower 33
    return F.lit(batch << 47) + F.shiftleft(F.shiftright(row, 33), 27) + row.bitwiseAND(F.lit((1 << 33) - 1))


class AnswerLedger:
    """Answers to requests below ``root``; requests are told apart by endpoint and parameters."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.store = SnapshotStore(spark, root, key="batch")

    def answers(self, earlier: DataFrame | None = None) -> DataFrame:
        """All landed answers, failed ones too, with those of an ``earlier`` landing.

        ``earlier`` has the columns of a landing: ``request_seq``, ``endpoint``,
        ``params``, ``status``, ``body``, ``error`` and ``fetched_at``.
        """
        landed = self.store.read("answers")
        names = [c.split()[0] for c in _ANSWERS.split(", ")]
        out = self.spark.createDataFrame([], _ANSWERS) if landed is None else landed.select(*names)
        if earlier is not None:
            out = out.unionByName(classify_responses(earlier).withColumns({
                "key": params_key(F.col("params")), "number": F.col("request_seq") - F.lit(_EARLIER),
                "usable": F.col("triage") != "failed"}).select(*names))
        return out

    def open_requests(self, requests: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
        """The distinct requests without a usable answer."""
        settled = self.answers(earlier).where("usable").select("endpoint", "key")
        return (requests.select("endpoint", "params", params_key(F.col("params")).alias("key"))
                .dropDuplicates(["endpoint", "key"]).join(settled, ["endpoint", "key"], "left_anti"))

    def ask(self, requests: DataFrame, service: Service, earlier: DataFrame | None = None, rounds: int = 1,
            pause: float = 30.0, slice_requests: int = SLICE_REQUESTS) -> int:
        """Ask ``service`` for what is open and land every answer; returns how many requests were asked.

        What failed is asked again in the next of ``rounds``, after a pause (in seconds)
        that doubles each time.
        """
        asked = 0
        for turn in range(rounds):
            left = self.open_requests(requests, earlier)
            path = work_folder(self.spark, "open-requests")
            # Written once, so that no later step decides anew what is open.
            left.withColumn("slice", request_slice(F.col("endpoint"), F.col("key"))).write.parquet(path)
            left = self.spark.read.parquet(path)
            count = left.count()
            if not count:
                break
            if turn:
                time.sleep(pause * 2 ** (turn - 1))
            slices = min(SLICES, math.ceil(count / slice_requests))
            done, width = 0, 1
            while done < slices:
                began = time.monotonic()
                batch = 1 + max(map(int, self.store.runs("answers")), default=0)
                answered = service(left.where((F.col("slice") % slices).between(done, done + width - 1)).select("endpoint", "params"))
                rows = classify_responses(answered.select("endpoint", "params", "status", "body", "error")).select(
                    "endpoint", params_key(F.col("params")).alias("key"), _number(batch).alias("number"),
                    (F.col("triage") != "failed").alias("usable"), "status", "body", "error", F.current_timestamp().alias("fetched_at"))
                self.store.write("answers", f"{batch:06d}", rows, allow_empty=True)
                done += width
                width = width * 2 if time.monotonic() - began < BATCH_SECONDS else max(1, width // 2)
            asked += count
        return asked

    def answered(self, requests: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
        """``requests`` with ``asked``, ``number``, ``status``, ``body``, ``error`` and ``fetched_at``.

        The newest usable answer counts, or the newest of all if none is usable.
        ``asked`` tells whether it came through this ledger; all are null for a request never answered.
        """
        known = self.answers(earlier)
        # Numbers are compared before any text is fetched.
        chosen = known.groupBy("endpoint", "key").agg(
            F.coalesce(F.max(F.when(F.col("usable"), F.col("number"))), F.max("number")).alias("number"))
        texts = known.select("number", "status", "body", "error", "fetched_at")
        return (requests.withColumn("key", params_key(F.col("params"))).join(chosen, ["endpoint", "key"], "left")
                .join(texts, "number", "left")
                .select(*requests.columns, (F.col("number") >= 0).alias("asked"), "number", "status", "body", "error", "fetched_at"))
