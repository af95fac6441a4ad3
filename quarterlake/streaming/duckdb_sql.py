"""Independent DuckDB batch queries that define the expected final output of each stream."""

from quarterlake.plans.duckdb_sql import (
    CLEANED,
    DATA_HEADER,
    HAS_KEY,
    best_years_sql,
    data_rows_sql,
    clean_facts_sql,
    file_lines_sql,
    cast_fields_sql,
)
from quarterlake.revisions.duckdb_sql import build_revised_facts_sql

_IS_LATE = "epoch_us(received_at) - epoch_us(published_at) > 86400000000"

STREAM_LANDED_FILES_SQL = f"""WITH
files AS (SELECT * FROM landed_files WHERE file_name = 'pr.data.1.AllData'),
accepted AS (SELECT DISTINCT folder_id, 'loaded' AS status FROM {file_lines_sql("files")} WHERE header = {DATA_HEADER}),
lines AS (SELECT *, {HAS_KEY} AS has_key FROM {cast_fields_sql(data_rows_sql("files"))})
SELECT folder_id, coalesce(status, 'rejected') AS status, count(has_key) AS raw_rows,
       count(*) FILTER (NOT has_key) AS dropped_rows,
       count(DISTINCT (series_id, year, period)) FILTER (has_key) AS fact_rows
FROM files LEFT JOIN accepted USING (folder_id) LEFT JOIN lines USING (folder_id) GROUP BY ALL"""

STREAM_SYNCED_FACTS_SQL = f"WITH {CLEANED} SELECT * FROM {clean_facts_sql(data_rows_sql('synced_files'), 'folder_id,')}"

STREAM_CHANGE_LOG_SQL = f"WITH {CLEANED} SELECT *, {_IS_LATE} AS is_late FROM changes"

STREAM_FACT_UPSERT_SQL = f"""WITH {CLEANED}
SELECT series_id, year, period, if(op = 'D', NULL, value) AS value,
       if(op = 'D', NULL, footnote_codes) AS footnote_codes, op = 'D' AS is_deleted, change_id, published_at
FROM changes
QUALIFY row_number() OVER (PARTITION BY series_id, year, period ORDER BY published_at DESC, change_id DESC) = 1"""

STREAM_SERIES_DIMENSION_SQL = f"""WITH {CLEANED},
remaining AS (
    SELECT * FROM (SELECT * FROM codes UNION ALL BY NAME SELECT * FROM notices)
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY published_at DESC NULLS LAST, notice_id DESC) = 1
        AND op IS DISTINCT FROM 'D')
SELECT series_id,
       concat_ws(' - ', (SELECT code_text FROM texts WHERE list_name = 'measure' AND code = measure_code),
                 (SELECT code_text FROM texts WHERE list_name = 'sector' AND code = sector_code),
                 (SELECT code_text FROM texts WHERE list_name = 'seasonal' AND code = seasonal_code)) AS series_label,
       sector_code, measure_code, seasonal_code, class_code, duration_code, notice_id
FROM remaining"""

STREAM_BEST_YEAR_SQL = (
    f"WITH {CLEANED} SELECT * FROM {best_years_sql(build_revised_facts_sql())}"
)

STREAM_DAILY_QUALITY_SQL = f"""WITH {CLEANED}
SELECT make_timestamp(epoch_us(published_at))::DATE AS published_day, count(*) AS change_count,
       count(*) FILTER (op = 'D') AS delete_count, count(*) - count(series_id) AS null_series_id,
       count(*) - count(year) AS null_year, count(*) - count(period) AS null_period,
       count(*) FILTER (op <> 'D' AND value IS NULL) AS null_value, count(*) FILTER ({_IS_LATE}) AS late_count
FROM all_changes GROUP BY 1"""

STREAM_RELEASE_SESSIONS_SQL = f"""WITH {CLEANED},
pauses AS (
    SELECT *, epoch_us(published_at) - lag(epoch_us(published_at)) OVER in_order AS pause
    FROM changes WINDOW in_order AS (PARTITION BY series_id ORDER BY published_at, change_id)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER in_order AS release_no
    FROM pauses WINDOW in_order AS (PARTITION BY series_id ORDER BY published_at, change_id))
SELECT series_id, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS change_count,
       count(*) FILTER (op = 'D') AS delete_count, min(year) AS earliest_year
FROM numbered GROUP BY series_id, release_no"""

STREAM_REVISION_ALERTS_SQL = f"""WITH {CLEANED},
compared AS (
    SELECT change_id, series_id, year, period, facts.value AS snapshot_value,
           if(op = 'D', NULL, changes.value) AS new_value, round(new_value - snapshot_value, 6) AS difference
    FROM changes JOIN facts USING (series_id, year, period) WHERE facts.value IS NOT NULL)
SELECT change_id, series_id, year, period, if(new_value IS NULL, 'withdrawn', 'large_revision') AS alert,
       snapshot_value, new_value, difference
FROM compared WHERE new_value IS NULL OR abs(difference) > 2"""
