"""Sync sources that read a publisher's data live over HTTP or from responses captured in tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake import __version__
from quarterlake.ingest.landing import LandingArea
from quarterlake.ingest.manifest import FILE_KEY
from quarterlake.ingest.population import land_responses
from quarterlake.operators.rows import Record, map_records, create_literal_dataframe
from quarterlake.session import materialize
from quarterlake.sources.http import (
    OK,
    UNAVAILABLE,
    Client,
    Politeness,
    Response,
    Transport,
    urllib_transport,
)
from quarterlake.sources.inputs import InputReader

CAPTURED, LIVE = "captured", "live"
CONTACT_SETTING = "spark.quarterlake.contact"
POPULATION_SETTING = "spark.quarterlake.populationUrls"


class Source(Protocol):
    """Interface for a sync source. ``files_df`` arguments have the columns ``folder_id, file_name, file_url``."""

    def listings(self) -> DataFrame:
        """Return each folder's directory listing as ``folder_id, url, http_status, html``."""

    def probe_versions(self, files_df: DataFrame) -> DataFrame:
        """Add each file's ``source_version`` (null if unknown) without reading its body."""

    def fetch_files(self, files_df: DataFrame, landing: LandingArea) -> DataFrame:
        """Eagerly land the files and return ``http_status``, ``version`` and ``size_bytes`` (null unless saved)."""

    def pull_population(self, landing: LandingArea) -> DataFrame:
        """Eagerly land the population service's pages and return ``doc_id, status, record_count`` for each."""


@dataclass(frozen=True)
class CapturedSource:
    """A source that replays responses captured in tables, for example by a crawler.

    Captures routinely include error pages, so the landed population snapshot is replaced if any page is valid.
    """

    pages: DataFrame
    responses: DataFrame
    population: DataFrame

    def listings(self) -> DataFrame:
        return self.pages

    def probe_versions(self, files_df: DataFrame) -> DataFrame:
        versions_df = self.responses.select(
            *FILE_KEY, F.col("last_modified").alias("source_version")
        )
        return files_df.select(*FILE_KEY, "file_url").join(
            versions_df, FILE_KEY, "left"
        )

    def fetch_files(self, files_df: DataFrame, landing: LandingArea) -> DataFrame:
        keys_df = files_df.select(*FILE_KEY)
        saved_df = landing.write(
            self.responses.where(F.col("http_status") == OK).join(
                keys_df, FILE_KEY, "left_semi"
            )
        )
        metadata_df = self.responses.select(
            *FILE_KEY, "http_status", F.col("last_modified").alias("version")
        )
        return materialize(
            keys_df.join(metadata_df, FILE_KEY, "left").join(saved_df, FILE_KEY, "left")
        )

    def pull_population(self, landing: LandingArea) -> DataFrame:
        return land_responses(self.population, landing.population, enough=F.some)


@dataclass(frozen=True)
class HttpSource:
    """A live HTTP source. ``folders`` holds each ``folder_id`` and the ``url`` of its directory listing.

    Statistics offices block anonymous bots, so every request sends ``contact``, such as an email
    address, as its User-Agent. A request that fails permanently is reported with its status, or with
    status 0 if there was no response, and never fails the job. Results are materialized before use,
    so downstream steps never resend a request. The pages at ``population_urls`` replace the landed
    population snapshot only if all of them are valid.
    """

    folders: DataFrame
    contact: str
    population_urls: Sequence[str] = ()
    politeness: Politeness = Politeness()
    transport: Transport = urllib_transport

    def listings(self) -> DataFrame:
        return self.fetch_texts(
            self.folders.select("folder_id", "url")
        ).withColumnRenamed("body", "html")

    def fetch_texts(self, urls_df: DataFrame) -> DataFrame:
        """Fetch each ``url`` and add the response's ``http_status`` and decoded ``body``."""

        def fetch(client: Client, record: Record) -> Record:
            response, content = client.request("GET", record["url"], b"".join)
            body = None if content is None else content.decode(errors="replace")
            return {"http_status": response.status, "body": body}

        return self._for_each(urls_df, "url", fetch, "http_status int, body string")

    def probe_versions(self, files_df: DataFrame) -> DataFrame:
        def probe(client: Client, file: Record) -> Record:
            response, _ = client.request("HEAD", file["file_url"])
            return {"source_version": response.headers.get("last-modified")}

        return self._for_each(
            files_df.select(*FILE_KEY, "file_url"),
            "file_url",
            probe,
            "source_version string",
        )

    def fetch_files(self, files_df: DataFrame, landing: LandingArea) -> DataFrame:
        layout = landing.layout

        def download(client: Client, file: Record) -> Record:
            save = partial(layout.save, file["folder_id"], file["file_name"])
            response, size_bytes = client.request("GET", file["file_url"], save)
            version = response.headers.get("last-modified")
            return {
                "http_status": response.status,
                "version": version,
                "size_bytes": size_bytes,
            }

        response_schema = "http_status int, version string, size_bytes bigint"
        return self._for_each(
            files_df.select(*FILE_KEY, "file_url"),
            "file_url",
            download,
            response_schema,
        ).drop("file_url")

    def pull_population(self, landing: LandingArea) -> DataFrame:
        urls_df = create_literal_dataframe(
            landing.spark,
            enumerate(self.population_urls, 1),
            "doc_id bigint, url string",
        )
        pages_df = self.fetch_texts(urls_df)
        return land_responses(pages_df, landing.population, enough=F.every).join(
            pages_df.drop("body"), "doc_id"
        )

    def _for_each(
        self,
        df: DataFrame,
        url_col: str,
        send_request: Callable[[Client, Record], Record],
        response_schema: str,
    ) -> DataFrame:
        create_client = partial(
            Client, {"User-Agent": self.contact}, self.politeness, self.transport
        )

        def process_partition(records: Iterator[Record]) -> Iterator[Record]:
            client = create_client()
            return ({**record, **send_request(client, record)} for record in records)

        # Assign each host a few partitions to cap per-host concurrency while spreading hosts across the cluster.
        num_partitions = max(
            self.politeness.connections, df.sparkSession.sparkContext.defaultParallelism
        )
        base_partition = F.pmod(
            F.hash(F.regexp_extract(url_col, "://([^/]*)", 1)), num_partitions
        )
        partitioned_df = df.repartitionById(
            num_partitions,
            (base_partition + F.pmod(F.hash(url_col), self.politeness.connections))
            % num_partitions,
        )
        return materialize(
            map_records(
                partitioned_df,
                process_partition,
                f"{df.schema.toNullable().toDDL()}, {response_schema}",
            )
        )


def create_outage_source(
    folders_df: DataFrame, population_urls: Sequence[str]
) -> HttpSource:
    """Create a stub source that simulates an outage by returning HTTP 503 without sending any requests."""
    no_retry_policy = Politeness(
        pause_seconds=0, attempts=1, backoff_seconds=0, cool_down_seconds=0
    )
    return HttpSource(
        folders_df,
        "outage drill",
        population_urls,
        no_retry_policy,
        lambda *_: Response(UNAVAILABLE),
    )


def resolve_source(
    inputs: InputReader,
    source: Source | str = CAPTURED,
    contact: str | None = None,
    population_urls: Sequence[str] = (),
) -> Source:
    """Build a ``captured`` or ``live`` source from the input tables, or return a ``Source`` instance unchanged."""
    if source == CAPTURED:
        return CapturedSource(
            inputs["listing_pages"], inputs["remote_files"], inputs["population_docs"]
        )
    if source == LIVE:
        return create_live_source(inputs, contact, population_urls)
    if isinstance(source, str):
        raise ValueError(
            f"The source must be {CAPTURED!r} or {LIVE!r}, not {source!r}."
        )
    return source


def create_live_source(
    inputs: InputReader, contact: str | None = None, population_urls: Sequence[str] = ()
) -> HttpSource:
    """Create an HTTP source for the input folder URLs. The optional arguments default to the session config."""
    conf = inputs.spark.conf
    contact = contact or conf.get(CONTACT_SETTING, f"quarterlake/{__version__}")
    return HttpSource(
        inputs["listing_pages"],
        contact,
        population_urls or conf.get(POPULATION_SETTING, "").split(),
    )
