import pytest

from courseshelf.jobs.ingesting import fetch_and_load, open_run_log
from courseshelf.schemas import CATALOG, HARVEST_RUNS, RESPONSES
from courseshelf.sources.tables import (
    FileTable,
    copy_to_scratch_table,
    create_scratch_table,
)
from courseshelf.sources.transports import Transport
from tests.helpers import echoing_feeds, entry, make_df, hex_id, values

RUN_LOG_COLUMNS = [
    "run_id",
    "source_name",
    "outcome",
    "reported_total",
    "requested_pages",
    "lost_pages",
    "written_rows",
]


def make_outage_transport(failing_run_id, delegate):
    class OutageTransport(Transport):
        def send(self, request):
            if request["run_id"] == failing_run_id:
                raise OSError("no such host")
            return delegate.send(request)

    return OutageTransport()


class DiskFullTable(FileTable):
    def append(self, rows, label=""):
        raise OSError("no space left")


def test_logs_failures_and_loads_only_missing_rows_on_restart(spark, tmp_path):
    runs = create_scratch_table(spark, "runs", HARVEST_RUNS)
    landing = create_scratch_table(spark, "landing", RESPONSES)
    catalog = copy_to_scratch_table(make_df(spark, [entry(1)]), "catalog")
    run_log = open_run_log(spark, str(tmp_path))

    def load(transport, target_table):
        run_ids = spark.range(1, 3).toDF("run_id")
        fetch_and_load(
            run_ids,
            ["art"],
            make_outage_transport(2, transport),
            runs,
            landing,
            target_table,
            run_log,
        )

    with pytest.raises(OSError, match="no space left"):
        load(
            echoing_feeds(broken_offset=100),
            DiskFullTable(spark, catalog.location, CATALOG),
        )
    failure_row = ("write_failed", 0, "OSError: no space left")
    assert (
        values(run_log.read(), "outcome", "written_rows", "write_error")
        == [failure_row] * 4
    )

    outage_rows = {
        (2, "Coursera", "probe_failed", None, 0, 0, 0),
        (2, "OpenLibrary", "failed", None, 10, 10, 0),
    }
    load(echoing_feeds(broken_offset=100), catalog)
    partial_rows = {
        (1, "Coursera", "partial", 250, 3, 1, 2),
        (1, "OpenLibrary", "partial", None, 10, 1, 9),
    }
    assert set(values(run_log.read(), *RUN_LOG_COLUMNS)) == outage_rows | partial_rows

    load(echoing_feeds(), catalog)
    complete_rows = {
        (1, "Coursera", "complete", 250, 3, 0, 3),
        (1, "OpenLibrary", "complete", None, 10, 0, 10),
    }
    assert (
        set(values(spark.read.parquet(str(tmp_path)), *RUN_LOG_COLUMNS))
        == outage_rows | complete_rows
    )
    ids = values(catalog.read(), "id")
    assert len(ids) == len(set(ids)) == 14 and hex_id(1) in ids
    assert landing.read().filter("run_id = 1").count() == 13 + 2 + 2
