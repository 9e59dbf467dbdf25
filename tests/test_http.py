"""Tests for HTTP fetching, using the real client with canned responses instead of a network. All hosts are fake."""

import http.client
import io
import urllib.parse
import urllib.request
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from tallyhouse.plans.feeds.polling import poll, poll_and_load, read_landing
from tallyhouse.plans.feeds.queries import feed_http_fetch
from tallyhouse.sources import http as fetching
from tallyhouse.sources.http import FetchPolicy, fetch
from tests.comparing import to_sorted_tuples
from tests.made_up import (
    make_json_array,
    day,
    make_df,
    make_record_json,
    write_data_folder,
)


def make_http_response(status: int, body: bytes, *headers: str) -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Status", *headers, "", ""]).encode() + body


RESPONSES = {
    "good": make_http_response(
        200,
        make_json_array(
            make_record_json(), make_record_json(txn_date='"2024-03-02"')
        ).encode(),
    ),
    "thai": make_http_response(
        200, "ปิด\r\n".encode("tis-620"), "Content-Type: text/html; charset=tis-620"
    ),
    "unmarked": make_http_response(200, "ปิด".encode("tis-620")),
    "gone": make_http_response(404, b"not here"),
    "busy": make_http_response(503, b""),
    "moved": make_http_response(302, b"", "Location: http://gone/"),
    "cut": make_http_response(200, b"[{", "Content-Length: 100"),
    "babble": b"no status line",
}


@pytest.fixture
def network(tmp_path):
    """Provide a factory for openers that serve only ``RESPONSES`` and a function listing the requested hosts."""
    responses = dict(RESPONSES)
    call_log_path = tmp_path / "calls"

    class FakeConnection(http.client.HTTPConnection):
        def connect(self):
            with call_log_path.open("a") as log:
                log.write(f"{self.host}\n")
            if self.host not in responses:
                raise TimeoutError("timed out")
            response_stream = io.BytesIO(responses[self.host])
            self.sock = SimpleNamespace(
                sendall=len, makefile=lambda *_: response_stream, close=lambda: None
            )

    class FakeHandler(urllib.request.HTTPHandler):
        def http_open(self, request):
            return self.do_open(FakeConnection, request)

    def build_opener():
        return urllib.request.build_opener(FakeHandler, urllib.request.ProxyHandler({}))

    return SimpleNamespace(
        build_opener=build_opener,
        calls=lambda: sorted(call_log_path.read_text().split()),
    )


def make_sources_df(spark, *hosts):
    return make_df(
        spark,
        "source_id bigint, url string",
        [(n, f"http://{host}/") for n, host in enumerate(hosts)],
    )


def test_poll_returns_one_row_per_url_even_on_failure(spark, network):
    hosts = ("thai", "gone", "moved", "cut", "babble", "silent")
    responses_df = poll(
        make_sources_df(spark, *hosts), FetchPolicy(build_opener=network.build_opener)
    )
    assert to_sorted_tuples(
        responses_df.selectExpr(
            "source_id", "http_status", "body", "split(error, ':')[0]"
        )
    ) == [
        (0, 200, "ปิด\r\n", None),
        (1, 404, "not here", None),
        (2, 404, "not here", None),
        (3, 200, None, "ValueError"),
        (4, None, None, "BadStatusLine"),
        (5, None, None, "URLError"),
    ]


def test_only_transient_failures_are_retried(spark, network):
    policy = FetchPolicy(
        retries=2, first_pause_seconds=0, build_opener=network.build_opener
    )
    poll(make_sources_df(spark, "busy", "gone", "good", "silent"), policy)
    assert network.calls() == [*["busy"] * 3, "gone", "good", *["silent"] * 3]


@pytest.mark.parametrize("limit", [{"max_body_bytes": 9}, {"max_body_seconds": 0}])
def test_body_exceeding_limit_reports_error_instead_of_truncating(
    spark, network, limit
):
    policy = FetchPolicy(**limit, build_opener=network.build_opener)
    (response,) = poll(make_sources_df(spark, "good"), policy).collect()
    assert (response.http_status, response.body) == (
        200,
        None,
    ) and "exceeds" in response.error


def test_tasks_per_host_limits_parallelism(spark, network):
    policy = FetchPolicy(tasks_per_host=1, build_opener=network.build_opener)
    responses_df = fetch(make_sources_df(spark, *["gone"] * 40), "source_id", policy)
    assert [
        count
        for _, count in to_sorted_tuples(
            responses_df.groupBy(spark_partition_id()).count()
        )
    ] == [40]


def test_source_url_cannot_read_local_files(spark, tmp_path):
    (tmp_path / "private").write_text("private")
    data_dir = write_data_folder(
        tmp_path,
        feed_sources=[{"source_id": 1, "url": (tmp_path / "private").as_uri()}],
    )
    (response,) = feed_http_fetch(spark, data_dir).collect()
    assert response.body is None and "scheme" in response.error


def test_undecodable_or_truncated_response_is_rejected_and_stored_as_bytes(
    spark, network, tmp_path
):
    paths = [str(tmp_path / name) for name in ("landing", "daily", "rejected")]
    outcomes_df = poll_and_load(
        make_sources_df(spark, "unmarked", "cut"),
        *paths,
        FetchPolicy(build_opener=network.build_opener),
    )
    assert to_sorted_tuples(
        outcomes_df.select("source_id", "outcome", "body_bytes")
    ) == [(0, "rejected", 3), (1, "rejected", 2)]
    landing_df = read_landing(spark, paths[0]).selectExpr(
        "source_id", "http_status", "raw_body", "split(error, ':')[0]"
    )
    assert to_sorted_tuples(landing_df) == [
        (0, 200, "ปิด".encode("tis-620"), "UnicodeDecodeError"),
        (1, 200, b"[{", "ValueError"),
    ]


def test_bodies_have_no_default_limit_and_batches_are_split_by_size(
    network, monkeypatch
):
    policy = FetchPolicy(build_opener=network.build_opener)
    assert policy.max_body_bytes is policy.max_body_seconds is None
    monkeypatch.setattr(fetching, "_BATCH_BYTES", 2 * len("not here"))
    url_batch = pa.record_batch({"id": range(5), "url": ["http://gone/"] * 5})
    batches = fetching._fetch_batches(
        "id", pa.schema({"body": pa.string()}), policy, iter([url_batch])
    )
    assert list(map(len, batches)) == [2, 2, 1]
