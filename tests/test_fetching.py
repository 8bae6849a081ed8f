import io
import urllib.error
import urllib.request
import urllib.response

import pytest

from courseshelf.jobs.fetching import fetch_run
from courseshelf.jobs.harvesting import Harvest
from courseshelf.operators.tasks import TASK_COLUMNS
from courseshelf.schemas import HARVEST_RUNS, RESPONSES
from courseshelf.sources.fetch import fetch_pages
from courseshelf.sources.inputs import Inputs
from courseshelf.sources.tables import create_scratch_table
from courseshelf.sources.transports import HttpTransport, ReplayTransport, Response
from tests.helpers import EPOCH, assert_same_rows, echoing_feeds, values


def test_fetch_run_lands_pages_and_rerun_retries_only_failures(spark):
    runs = create_scratch_table(spark, "runs", HARVEST_RUNS)
    landing = create_scratch_table(spark, "landing", RESPONSES)
    fetch_run(7, ["fine art"], echoing_feeds(broken_offset=100), runs, landing)
    assert values(
        landing.read().groupBy("error_text").count(), "error_text", "count"
    ) == [
        ("read timed out", 2),
        (None, 11),
    ]

    fetch_run(7, ["fine art"], echoing_feeds(), runs, landing)
    assert (runs.read().count(), landing.read().count()) == (1, 15)
    entries = Harvest(runs.read(), ["fine art"], landing.read()).entries()
    assert values(entries.filter("page_offset = 100"), "title") == [
        "https://books.example/subjects/fine%20art.json?details=true&limit=100&offset=100 30.0",
        "https://courses.example/api/courses.v1"
        "?fields=name,slug,description,primaryLanguages,domainTypes&limit=100&start=100 None",
    ]


def test_parallelism_does_not_change_responses(spark, awkward_dir):
    harvest = Harvest.recorded(Inputs(spark, awkward_dir))
    serial_df, parallel_df = (
        fetch_pages(
            harvest.tasks(),
            ReplayTransport(harvest.responses),
            parallelism,
            as_of=EPOCH,
        ).drop("elapsed_ms")
        for parallelism in (1, 7)
    )
    assert_same_rows(serial_df, parallel_df)
    assert_same_rows(parallel_df.select(*TASK_COLUMNS), harvest.tasks())


@pytest.mark.parametrize("status", [200, 429])
def test_http_transport_preserves_status_and_body(monkeypatch, status):
    def fake_urlopen(request, timeout):
        body = io.BytesIO(f"é {request.full_url} {timeout}".encode())
        if status != 200:
            raise urllib.error.HTTPError(request.full_url, status, "refused", {}, body)
        return urllib.response.addinfourl(body, {}, request.full_url, status)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    response = HttpTransport().send(
        {"url": "https://books.example/x", "timeout_seconds": 30}
    )
    assert response == Response(status, "é https://books.example/x 30")
