"""Fetching request tables through an injected transport."""

import sys

from pyspark import cloudpickle

from vigia.sources.fetch import fetch_responses

# The Python workers cannot import this test module, so ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeService:
    """Answers made up for the test: page 2 fails, page 3 raises."""

    def __call__(self, endpoint, params):
        page = params.get("numPagina")
        if page == "2":
            return 500, None, "server error"
        if page == "3":
            raise TimeoutError("no answer")
        return 200, {"lstEmpenhos": [{"codEmpenho": int(page)}]}, None


def test_every_request_lands_once_with_errors_as_data(spark):
    requests = spark.createDataFrame(
        [("empenhos", {"numPagina": str(p)}) for p in range(1, 6)],
        "endpoint string, params map<string,string>")
    landed = fetch_responses(requests, FakeService(), "R1", partitions=3).collect()
    assert len(landed) == 5
    by_page = {r["params"]["numPagina"]: r for r in landed}
    assert by_page["1"]["status"] == 200 and '"codEmpenho": 1' in by_page["1"]["body"]
    assert by_page["2"]["status"] == 500 and by_page["2"]["body"] is None
    assert by_page["3"]["status"] is None and "TimeoutError" in by_page["3"]["error"]
    assert len({r["request_seq"] for r in landed}) == 5
