"""The command line lists the jobs."""

import pytest

from vigia.__main__ import main
from vigia.catalog import JOBS, run


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_unknown_job_is_reported(spark, sf001):
    with pytest.raises(KeyError):
        run(spark, "no_such_job", sf001)
