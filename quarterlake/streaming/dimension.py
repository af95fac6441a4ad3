"""Consumer of the series change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.plans.gold import with_label
from quarterlake.plans.silver import SERIES_CODES
from quarterlake.revisions import feeds
from quarterlake.sources.inputs import SCHEMAS
from quarterlake.sources.merge_table import MergeTable
from quarterlake.sources.warehouse import Warehouse
from quarterlake.streaming.consumer import Consumer


class SeriesDimension(Consumer):
    """Maintain the labelled series dimension (SCD Type 1) as change notices add, update and retire series.

    A retired series is kept as a tombstone so that an older, late-arriving notice cannot reactivate it.
    """

    name = "gold_current_series"
    schema = SCHEMAS["series_changes"]

    def __init__(
        self, warehouse: Warehouse, codes_df: DataFrame, lookups: Sequence[DataFrame]
    ):
        super().__init__(warehouse)
        self.lookups = lookups
        self.series = MergeTable(
            warehouse, self.name, ["series_id"], feeds.newest_per_series
        )
        notice_defaults = {
            "published_at": F.lit(None).cast("timestamp_ltz"),
            "notice_id": F.lit(None).cast("bigint"),
            "is_retired": F.lit(False),
        }
        self.series.initialize(
            with_label(codes_df.withColumns(notice_defaults), lookups, "series_label")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_retired = feeds.is_delete().alias("is_retired")
        notices_df = feeds.build_notice_log(batch_df).select(
            "series_id", *SERIES_CODES, *feeds.NOTICE_ORDER, is_retired
        )
        self.series.merge(
            with_label(notices_df, self.lookups, "series_label"), batch_id
        )

    def result(self) -> DataFrame:
        code_cols = [
            "sector_code",
            "measure_code",
            "seasonal_code",
            "class_code",
            "duration_code",
        ]
        return (
            self.series.read()
            .where(~F.col("is_retired"))
            .select("series_id", "series_label", *code_cols, "notice_id")
        )
