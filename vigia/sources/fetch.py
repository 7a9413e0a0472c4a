"""Executing request tables against a remote service, errors as data.

Requests are spread over ``partitions`` tasks with ``mapInPandas``; each
task calls the transport for its rows and yields one landing row per
request: status, body, error text and the fetch time.  A failed request is
a row with a null body, never an exception, so a run always lands every
request once.  Land the output to storage before using it: every action on
an unlanded fetch would call the service again.
"""

from __future__ import annotations

import datetime as _dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.sources.requests import params_key, request_slice

LANDING_SCHEMA = ("request_seq long, run_id string, endpoint string, "
                  "params map<string,string>, status int, body string, "
                  "error string, fetched_at timestamp")

# A transport answers (endpoint, params) with (status, body, error).
Transport = Callable[[str, dict], tuple]

# A service answers each row of ``endpoint`` and ``params`` with ``status``, ``body`` and ``error`` beside them.
Service = Callable[[DataFrame], DataFrame]


class HttpTransport:
    """GET ``base_url + endpoint`` with the parameters as a query string.

    The bearer token is read on the executor from the environment variable
    named by ``token_env``, so it never enters a table or a plan.
    """

    def __init__(self, base_url: str, token_env: str | None = None, timeout: float = 60.0):
        self.base_url = base_url
        self.token_env = token_env
        self.timeout = timeout

    def __call__(self, endpoint: str, params: dict) -> tuple:
        import os

        url = f"{self.base_url.rstrip('/')}/{endpoint}?{urllib.parse.urlencode(params)}"
        headers = {"Content-Type": "application/json"}
        if self.token_env and os.environ.get(self.token_env):
            headers["Authorization"] = f"Bearer {os.environ[self.token_env]}"
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, str(exc)
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"


def _fetch_batches(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, errors, times = [], [], [], []
            for endpoint, params in zip(batch["endpoint"], batch["params"]):
                try:
                    status, body, error = transport(endpoint, dict(params or {}))
                except Exception as exc:
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                if body is not None and not isinstance(body, str):
                    body = json.dumps(body)
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
                times.append(pd.Timestamp(_dt.datetime.now(_dt.timezone.utc)))
            out = batch[["request_seq", "run_id", "endpoint", "params"]].copy()
            out["status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["error"] = errors
            out["fetched_at"] = times
            yield out
    return run


def fetch_responses(requests: DataFrame, transport: Transport, run_id: str,
                    partitions: int = 8) -> DataFrame:
    """Execute ``requests`` (``endpoint``, ``params``) through ``transport``.

    ``request_seq`` numbers the requests; ``partitions`` caps the number of
    concurrent callers.
    """
    numbered = requests.select(
        F.monotonically_increasing_id().alias("request_seq"),
        F.lit(run_id).alias("run_id"), "endpoint", "params")
    return numbered.repartition(partitions).mapInPandas(
        _fetch_batches(transport), LANDING_SCHEMA)


def live_service(transport: Transport, run_id: str, partitions: int = 8) -> Service:
    """The remote service, called by at most ``partitions`` tasks at a time.

    Credentials stay with the transport, which reads them where it runs.
    """
    return lambda requests: fetch_responses(requests, transport, run_id, partitions)


def landed_service(responses: DataFrame) -> Service:
    """Stands in for the service: the newest landed response to exactly the same request.

    Only responses of the slices asked for are joined, so that asking slice by slice
    moves each body once.
    """
    share = request_slice(F.col("endpoint"), params_key(F.col("params")))

    def answer(requests: DataFrame) -> DataFrame:
        near = responses.where(share.isin([r[0] for r in requests.select(share).distinct().collect()]))
        newest = near.groupBy("endpoint", params_key(F.col("params")).alias("key")).agg(F.max("request_seq").alias("request_seq"))
        answers = near.select("request_seq", "status", "body", "error")
        return (requests.withColumn("key", params_key(F.col("params"))).join(newest, ["endpoint", "key"], "left")
                .join(answers, "request_seq", "left")
                .select("endpoint", "params", "status", "body",
                        F.when(F.col("request_seq").isNull(), F.lit("no landed response")).otherwise(F.col("error")).alias("error")))

    return answer
