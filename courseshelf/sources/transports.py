"""Transports that send requests over HTTP or replay recorded responses."""

import urllib.error
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from courseshelf.operators.pages import join_latest_responses

NOT_RECORDED = "not recorded"


class Response(NamedTuple):
    """The result of a request. If no response was received, ``status`` is null and ``error_text`` gives the reason."""

    status: int | None = None
    body: str | None = None
    error_text: str | None = None


class Transport(ABC):
    """Base class for sending requests. Each request is a row with ``url``, ``timeout_seconds`` and the task columns."""

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Add any columns that ``send`` needs."""
        return requests

    def deal(self, requests: DataFrame, num_partitions: int) -> DataFrame:
        """Prepare the requests and distribute them across at most ``num_partitions`` partitions."""
        return self.prepare(requests).repartition(num_partitions)

    @abstractmethod
    def send(self, request: Mapping[str, Any]) -> Response:
        """Send one request from an executor. An exception fails only that request."""


class HttpTransport(Transport):
    """Sends each request once, as an HTTP GET with the given headers."""

    def __init__(self, headers: Mapping[str, str] | None = None):
        self.headers = {
            "Accept": "application/json",
            "User-Agent": "courseshelf",
            **(headers or {}),
        }

    def send(self, request: Mapping[str, Any]) -> Response:
        http_request = urllib.request.Request(request["url"], headers=self.headers)
        try:
            response = urllib.request.urlopen(
                http_request, timeout=request["timeout_seconds"]
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return Response(
                response.status, response.read().decode("utf-8", errors="replace")
            )


class ReplayTransport(Transport):
    """Replays the latest recorded response for each page request's task, including failures.

    Probe requests, which have no offset, get the response recorded for their run in ``runs``. Recorded responses are
    joined to the requests, so their volume is limited only by the cluster's shuffle capacity.
    """

    def __init__(self, recorded_responses: DataFrame, runs: DataFrame | None = None):
        self.recorded = recorded_responses
        self.runs = runs

    def prepare(self, requests: DataFrame) -> DataFrame:
        if self.runs is None:
            return self._with_pages(requests)
        is_probe = col("page_offset").isNull()
        return self._with_pages(requests.filter(~is_probe)).unionByName(
            self._with_probes(requests.filter(is_probe))
        )

    def deal(self, requests: DataFrame, num_partitions: int) -> DataFrame:
        """Coalesce to avoid a second shuffle, since the join has already distributed the recorded responses."""
        return self.prepare(requests).coalesce(num_partitions)

    def _with_pages(self, requests: DataFrame) -> DataFrame:
        recording = when(col("fetch_id").isNotNull(), struct(*Response._fields))
        return join_latest_responses(requests, self.recorded).select(
            *requests.columns, recording.alias("recording")
        )

    def _with_probes(self, requests: DataFrame) -> DataFrame:
        probes = self.runs.selectExpr(
            "run_id",
            "probe_status AS status",
            "probe_body AS body",
            "NULL AS error_text",
        )
        return requests.join(
            probes.select("run_id", struct(*Response._fields).alias("recording")),
            "run_id",
            "left",
        )

    # Static so that serializing it for the executors does not capture the DataFrame of recorded responses.
    @staticmethod
    def send(request: Mapping[str, Any]) -> Response:
        return Response(**(request["recording"] or {"error_text": NOT_RECORDED}))
