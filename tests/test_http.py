"""Live mirror tests using fake transports. Hosts, contacts and responses are synthetic; no requests are sent."""

import io
import socket
import sys
from email.message import Message
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext, cloudpickle

from quarterlake.ingest import duckdb_sql, jobs
from quarterlake.ingest.population import read_raw_population
from quarterlake.ingest.remote import POPULATION_SETTING, HttpSource
from quarterlake.operators.rows import create_literal_dataframe
from quarterlake.plans import duckdb_sql as plans_sql
from quarterlake.plans.jobs import source_to_answers
from quarterlake.sources import http
from quarterlake.sources.http import (
    NOT_ATTEMPTED,
    Client,
    TransportError,
    Politeness,
    Response,
)
from quarterlake.sources.inputs import InputReader
from tests.deliveries import write_input_tables
from tests.support import assert_matches_sql, collect_sorted_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTACT = "data-team@company.example"
URL = "https://stats.example/pub/pr.series"
NO_DELAY_POLICY = Politeness(pause_seconds=0, backoff_seconds=0, cool_down_seconds=0)


class ScriptedTransport:
    """Fake transport that replays the given responses or exceptions in order, then repeats the last one."""

    def __init__(self, *outcomes):
        self.answers, self.calls = outcomes, 0

    def __call__(self, method, url, headers, timeout):
        outcome = self.answers[min(self.calls, len(self.answers) - 1)]
        self.calls += 1
        if isinstance(outcome, Exception):
            raise outcome
        return outcome


@pytest.fixture
def waits(monkeypatch):
    """Record the delays requested by the client without sleeping."""
    delays = []
    monkeypatch.setattr(http.time, "sleep", delays.append)
    return delays


def test_client_respects_retry_after_and_backs_off_on_other_failures(waits):
    transport = ScriptedTransport(
        Response(429, {"retry-after": "7"}),
        TransportError("reset"),
        Response(503),
        Response(200, body=[b"ok"]),
    )
    response, body = Client({}, Politeness(), transport).request("GET", URL, b"".join)
    assert (response.status, body) == (200, b"ok")
    assert waits == pytest.approx([0, 7, 1, 2], abs=0.3)


@pytest.mark.parametrize(
    "answer",
    [Response(403), Response(404), TransportError("unknown host", permanent=True)],
)
def test_permanent_failures_are_not_retried(waits, answer):
    transport = ScriptedTransport(answer)
    assert Client({}, Politeness(), transport).request("GET", URL, b"".join)[1] is None
    assert transport.calls == 1


def test_client_cools_down_after_consecutive_403s_then_resumes(waits):
    client = Client(
        {}, Politeness(), ScriptedTransport(*[Response(403)] * 5, Response(200))
    )
    assert [client.request("HEAD", URL)[0].status for _ in range(1005)] == [403] * 5 + [
        200
    ] * 1000
    assert [index for index, wait in enumerate(waits) if wait > 1] == [5]


def test_long_retry_after_blocks_only_that_host_until_expiry(waits, monkeypatch):
    transport = ScriptedTransport(
        Response(429, {"retry-after": "86400"}), Response(200)
    )
    client = Client({}, Politeness(), transport)
    assert [client.request("HEAD", URL)[0].status for _ in range(3)] == [
        429,
        NOT_ATTEMPTED,
        NOT_ATTEMPTED,
    ]
    assert transport.calls == 1
    assert client.request("HEAD", "https://other.example/")[0].status == 200

    expiry_time = http.time.monotonic() + 86400
    monkeypatch.setattr(http.time, "monotonic", lambda: expiry_time)
    assert client.request("HEAD", URL)[0].status == 200


def test_fetch_limits_tasks_per_host_and_parallelizes_across_hosts(spark):
    def echo_partition_id(method, url, headers, timeout):
        return Response(200, body=[str(TaskContext.get().partitionId()).encode()])

    urls = [
        (host, f"https://host{host}.example/{index}")
        for host in range(20)
        for index in range(20)
    ]
    urls_df = create_literal_dataframe(spark, urls, "host int, url string")
    source = HttpSource(
        urls_df,
        CONTACT,
        (),
        Politeness(connections=2, pause_seconds=0),
        echo_partition_id,
    )
    host_tasks_df = source.fetch_texts(urls_df).select("host", "body").distinct()
    assert collect_sorted_rows(
        host_tasks_df.groupBy("host").count().select("count").distinct()
    ) == [(2,)]
    assert host_tasks_df.select("body").distinct().count() >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_client_retries_when_body_is_shorter_than_content_length(waits):
    transport = ScriptedTransport(
        *(Response(200, {"content-length": "5"}, [body]) for body in (b"who", b"whole"))
    )
    assert (
        Client({}, Politeness(), transport).request("GET", URL, b"".join)[1] == b"whole"
    )


def test_urllib_transport_sends_headers_and_maps_responses_and_errors(monkeypatch):
    headers = Message()
    headers["Last-Modified"] = "v1"
    transport = ScriptedTransport(
        addinfourl(io.BytesIO(b"text"), headers, URL, 200),
        HTTPError(URL, 403, "Forbidden", headers, io.BytesIO()),
        URLError(socket.gaierror()),
        TimeoutError(),
    )
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (
                request.method,
                request.full_url,
                request.get_header("User-agent"),
                timeout,
            )
        )
        return transport(None, None, None, None)

    def send_request():
        return http.urllib_transport("GET", f"{URL} 2", {"User-Agent": CONTACT}, 5)

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    response = send_request()
    assert (response.status, response.headers, b"".join(response.body)) == (
        200,
        {"last-modified": "v1"},
        b"text",
    )
    assert sent_requests == [("GET", f"{URL}%202", CONTACT, 5)]
    assert send_request().status == 403
    for permanent in (True, False):
        with pytest.raises(TransportError) as exc_info:
            send_request()
        assert exc_info.value.permanent is permanent


def make_replay_transport(data_dir):
    """Build a transport that replays the responses captured in ``data_dir``.

    It returns 403 unless the User-Agent is ``CONTACT``, and 429 on the first attempt for each method and URL.
    """
    pages = pq.read_table(f"{data_dir}/listing_pages.parquet").to_pylist()
    folder_urls = {page["folder_id"]: page["url"] for page in pages}
    responses = {
        page["url"]: (page["http_status"], None, page["html"] or "") for page in pages
    }
    for file in pq.read_table(f"{data_dir}/remote_files.parquet").to_pylist():
        url = folder_urls[file["folder_id"]] + file["file_name"]
        responses[url] = file["http_status"], file["last_modified"], file["body"]
    seen_requests = set()

    def serve(method, url, headers, timeout):
        if headers["User-Agent"] != CONTACT:
            return Response(403)
        if (method, url) not in seen_requests:
            seen_requests.add((method, url))
            return Response(429, {"retry-after": "0"})
        status, version, body = responses.get(url, (404, None, ""))
        return Response(
            status,
            {"last-modified": version} if version else {},
            [body.encode()] * (method == "GET"),
        )

    return serve


def test_live_mirror_matches_sync_from_captured_responses(spark, sample_dir):
    report_df = jobs.live_source_mirror(
        spark,
        sample_dir,
        contact=CONTACT,
        politeness=NO_DELAY_POLICY,
        transport=make_replay_transport(sample_dir),
    )
    files_df = report_df.where("folder_id IS NOT NULL").drop("http_status")
    assert_matches_sql(files_df, duckdb_sql.LANDING_SYNC_SQL, sample_dir)


def test_blocked_mirror_reports_every_folder_as_refused(spark, tiny_dir):
    report_df = jobs.live_source_mirror(
        spark,
        tiny_dir,
        politeness=NO_DELAY_POLICY,
        transport=make_replay_transport(tiny_dir),
    )
    assert collect_sorted_rows(
        report_df.select("action", "http_status").distinct()
    ) == [("not_configured", None), ("refused", 403)]


def test_population_pages_are_fetched_and_validated(spark, tmp_path, landing):
    def serve(method, url, headers, timeout):
        return Response(
            200,
            body=[b'{"data": [{"Year": 2020}]}' if url.endswith("1") else b"<html>"],
        )

    urls = ["https://people.example/?page=1", "https://people.example/?page=2"]
    data_dir = write_input_tables(tmp_path / "delivery")
    report_df = jobs.live_source_mirror(
        spark, data_dir, landing=landing, population_urls=urls, transport=serve
    )
    assert collect_sorted_rows(report_df.select("file_name", "action")) == [
        (urls[0], "landed"),
        (urls[1], "not_json"),
    ]
    assert collect_sorted_rows(
        read_raw_population(spark, landing.population).select("Year")
    ) == [("2020",)]


def test_blocked_population_fetch_keeps_last_successful_snapshot(
    spark, tmp_path, landing
):
    def run_mirror(year, blocked=None):
        def serve(method, url, headers, timeout):
            return (
                Response(403)
                if url == blocked
                else Response(200, body=[b'{"data": [{"Year": %d}]}' % year])
            )

        report_df = jobs.live_source_mirror(
            session,
            data_dir,
            landing=landing,
            politeness=NO_DELAY_POLICY,
            transport=serve,
        )
        years_df = read_raw_population(spark, landing.population).select("Year")
        return collect_sorted_rows(
            report_df.select("action", "http_status")
        ), collect_sorted_rows(years_df)

    urls = ["https://people.example/?page=1", "https://people.example/?page=2"]
    session = spark.newSession()
    data_dir = write_input_tables(tmp_path / "delivery")
    session.conf.set(POPULATION_SETTING, " ".join(urls))
    assert run_mirror(2020) == ([("landed", 200)] * 2, [("2020",)] * 2)
    assert run_mirror(2021, blocked=urls[1]) == (
        [("held_back", 200), ("http_error", 403)],
        [("2020",)] * 2,
    )
    assert run_mirror(2022) == ([("landed", 200)] * 2, [("2022",)] * 2)


def test_folders_skipped_after_rate_limit_are_reported_as_not_attempted(
    spark, tmp_path
):
    def serve_rate_limit(method, url, headers, timeout):
        return Response(429, {"retry-after": "86400"})

    data_dir = write_input_tables(
        tmp_path,
        listing_pages=[(n, f"https://stats.example/{n}/", 200) for n in range(3)],
    )
    report_df = jobs.live_source_mirror(
        spark,
        data_dir,
        politeness=Politeness(connections=1),
        transport=serve_rate_limit,
    )
    outcomes_df = (
        report_df.where("folder_id IS NOT NULL")
        .select("action", "http_status")
        .distinct()
    )
    assert collect_sorted_rows(outcomes_df) == [
        ("not_attempted", NOT_ATTEMPTED),
        ("refused", 429),
    ]


def test_end_to_end_job_fetches_live_files_and_population_and_serves_results(
    spark, tiny_dir, warehouse
):
    replay_transport = make_replay_transport(tiny_dir)
    population_url = "https://people.example/"

    def serve(method, url, headers, timeout):
        body = b'{"data": [{"Nation": "United States", "Year": 2015, "Population": 7}]}'
        return (
            Response(200, body=[body])
            if url == population_url
            else replay_transport(method, url, headers, timeout)
        )

    source = HttpSource(
        InputReader(spark, tiny_dir)["listing_pages"],
        CONTACT,
        [population_url],
        NO_DELAY_POLICY,
        serve,
    )
    best_years_df = source_to_answers(
        spark, tiny_dir, source=source, waves=2, warehouse=warehouse
    )
    assert_matches_sql(best_years_df, plans_sql.SOURCE_TO_ANSWERS_SQL, tiny_dir)
    assert collect_sorted_rows(
        spark.table(warehouse.qualified_name("vw_population_stats"))
    ) == [(7.0, None)]
