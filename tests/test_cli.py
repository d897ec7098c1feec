"""The command line lists every job and rejects unknown names before starting Spark."""

from __future__ import annotations

import pytest

from pricewise import __main__ as cli
from pricewise import jobs


def test_every_job_is_listed():
    names = cli._job_names()
    assert "price_recommendations" in names and "full_refresh_run" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere"])
