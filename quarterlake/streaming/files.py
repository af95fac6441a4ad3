"""Loading data files as they land."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.ingest.landing import ARRIVAL_SCHEMA, LandingArea
from quarterlake.ingest.manifest import FILE_KEY
from quarterlake.operators.expectations import combine_rules, violates
from quarterlake.operators.joins import join_lookup
from quarterlake.operators.relational import dedupe_by_key, union_all
from quarterlake.plans import bronze
from quarterlake.plans.bronze import DATA_FILE
from quarterlake.plans.silver import clean_observations
from quarterlake.session import materialize
from quarterlake.sources import tsv
from quarterlake.sources.merge_table import AppendTable, MergeTable
from quarterlake.sources.warehouse import Warehouse
from quarterlake.streaming.consumer import Consumer

COUNT_COLUMNS = ("raw_rows", "dropped_rows", "fact_rows")


class LandedDataFiles(Consumer):
    """Appends each newly landed data file to a raw and a cleaned table, and keeps a ledger of the files.

    The stream follows the landing area's journal of arrivals instead of listing all folders again
    on every trigger. That also shows it empty files, which a file stream would pass over. A file that
    is landed anew is loaded anew; ``batch_id`` tells its editions apart.
    """

    name = "audit_loaded_files"
    schema = ARRIVAL_SCHEMA

    def __init__(self, warehouse: Warehouse, landing: LandingArea):
        super().__init__(warehouse)
        self.landing = landing
        self.raw = AppendTable(warehouse, "bronze_pr_data_arrivals")
        self.cleaned = AppendTable(warehouse, "silver_pr_data_arrivals")
        newest = partial(dedupe_by_key, keys=["folder_id"], order_by=["batch_id"])
        self.ledger = MergeTable(warehouse, self.name, ["folder_id"], newest)

    def deliver(self, rows: DataFrame) -> str:
        self.landing.land(rows)
        return self.landing.arrivals

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col("file_name") == DATA_FILE.name).dropDuplicates(
            FILE_KEY
        )
        files = materialize(self.landing.with_headers(arrived))
        number = F.lit(batch_id).cast("bigint")

        self.raw.append(
            bronze.read_rows(self.landing, files, DATA_FILE).withColumn(
                "batch_id", number
            ),
            batch_id,
        )
        raw = self.raw.batch(batch_id)
        self.cleaned.append(
            clean_observations(raw).withColumn("batch_id", number), batch_id
        )

        is_dropped = violates(combine_rules(clean_observations.rules))
        tallies = [
            files.select(
                "folder_id",
                tsv.has_header("header", DATA_FILE.columns).alias("is_accepted"),
            ),
            clean_observations.convert(raw)
            .select("folder_id", F.lit(True), is_dropped)
            .toDF("folder_id", *COUNT_COLUMNS[:2]),
            self.cleaned.batch(batch_id).select(
                "folder_id", F.lit(True).alias("fact_rows")
            ),
        ]
        status = (
            F.when(F.bool_or("is_accepted"), "loaded")
            .otherwise("rejected")
            .alias("status")
        )
        entries = (
            union_all(tallies)
            .groupBy("folder_id")
            .agg(status, *(F.count_if(n).alias(n) for n in COUNT_COLUMNS))
        )
        self.ledger.merge(entries.withColumn("batch_id", number), batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read().drop("batch_id")

    def current_facts(self) -> DataFrame:
        """The cleaned rows of the newest edition of every data file that is still landed."""
        editions = self.ledger.read().join(
            self.landing.files([DATA_FILE.name]), "folder_id", "left_semi"
        )
        key = ["folder_id", "batch_id"]
        return join_lookup(
            self.cleaned.read(), editions.select(*key), key, "left_semi"
        ).drop("batch_id")
