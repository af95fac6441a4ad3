"""Independent DuckDB SQL reference queries for the revision jobs, run against the input tables."""

from quarterlake.plans.duckdb_sql import (
    CLEANED,
    DATA_HEADER,
    best_years_sql,
    data_rows_sql,
    clean_facts_sql,
    file_lines_sql,
)


def build_revised_facts_sql(change_filter: str = "true") -> str:
    """Build SQL for the facts after applying the changes that match ``change_filter``."""
    return f"""(
    SELECT series_id, year, period, value, footnote_codes, change_id AS last_change_id
    FROM (SELECT * FROM facts UNION ALL BY NAME SELECT * FROM changes WHERE {change_filter})
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period
                               ORDER BY published_at DESC NULLS LAST, change_id DESC) = 1
        AND op IS DISTINCT FROM 'D')"""


def _build_history_sql(
    base_table: str,
    events_table: str,
    key_cols: str,
    event_id_col: str,
    tracked_cols: str,
) -> str:
    window_spec = (
        f"(PARTITION BY {key_cols} ORDER BY published_at NULLS FIRST, {event_id_col})"
    )
    return f"""
steps AS (
    SELECT *, CASE WHEN op IS DISTINCT FROM 'D' THEN row({tracked_cols}) END AS state
    FROM (SELECT * FROM {base_table} UNION ALL BY NAME SELECT * FROM {events_table})),
effective AS (SELECT * FROM steps QUALIFY state IS DISTINCT FROM lag(state) OVER {window_spec}),
stretches AS (SELECT *, lead(published_at) OVER {window_spec} AS valid_to FROM effective),
history AS (
    SELECT {key_cols}, row_number() OVER {window_spec}::INTEGER AS version, {tracked_cols}, published_at AS valid_from, valid_to
    FROM stretches WHERE op IS DISTINCT FROM 'D')"""


SNAPSHOT_DIFF_SQL = f"""WITH
served AS (SELECT * FROM remote_files WHERE http_status = 200 AND file_name = 'pr.data.1.AllData'),
before AS {clean_facts_sql(data_rows_sql("landed_files"), "folder_id,")},
after AS {clean_facts_sql(data_rows_sql("served"), "folder_id,")}
SELECT folder_id, series_id, year, period,
       CASE WHEN before.year IS NULL THEN 'added' WHEN after.year IS NULL THEN 'deleted'
            WHEN before.value IS DISTINCT FROM after.value THEN 'revised'
            WHEN before.footnote_codes IS DISTINCT FROM after.footnote_codes THEN 'footnote' END AS change_type,
       before.value AS old_value, after.value AS new_value,
       before.footnote_codes AS old_footnotes, after.footnote_codes AS new_footnotes
FROM before FULL JOIN after USING (folder_id, series_id, year, period)
WHERE change_type IS NOT NULL
  AND folder_id IN (SELECT folder_id FROM {file_lines_sql("served")} WHERE header = {DATA_HEADER})"""

FACT_MERGE_SQL = f"WITH {CLEANED} SELECT * FROM {build_revised_facts_sql()}"

OBSERVATION_VINTAGES_SQL = f"""WITH {CLEANED},
{_build_history_sql("facts", "changes", "series_id, year, period", "change_id", "value, footnote_codes")}
SELECT * FROM history"""

_CODE_COLUMNS = "sector_code, class_code, measure_code, duration_code, seasonal_code"

SERIES_DIMENSION_HISTORY_SQL = f"""WITH {CLEANED}, {_build_history_sql("codes", "notices", "series_id", "notice_id", _CODE_COLUMNS)}
SELECT *, valid_to IS NULL AS is_current FROM history"""

BEST_YEAR_AS_OF_SQL = f"WITH {CLEANED} " + " UNION ALL ".join(
    f"SELECT DATE '{report_date}' AS report_date, * FROM "
    + best_years_sql(
        build_revised_facts_sql(
            f"received_at < TIMESTAMPTZ '{report_date} 00:00:00+00'"
        )
    )
    for report_date in ("2026-01-01", "2026-04-01", "2026-07-01")
)

BEST_YEAR_REVISION_IMPACT_SQL = f"""WITH {CLEANED},
before AS {best_years_sql("facts")},
after AS {best_years_sql(build_revised_facts_sql())}
SELECT series_id, before.year AS old_year, after.year AS new_year,
       before.summed_value AS old_sum, after.summed_value AS new_sum,
       CASE WHEN old_year IS NULL THEN 'appeared' WHEN new_year IS NULL THEN 'vanished'
            WHEN old_year <> new_year THEN 'year_moved'
            WHEN old_sum IS DISTINCT FROM new_sum THEN 'sum_changed' END AS impact
FROM before FULL JOIN after USING (series_id)
WHERE impact IS NOT NULL"""

REVISION_SUMMARY_SQL = f"""WITH {CLEANED},
republished AS (
    SELECT series_id, list(value ORDER BY published_at NULLS FIRST, change_id) AS figures
    FROM (SELECT * FROM facts UNION ALL BY NAME SELECT * FROM changes WHERE op <> 'D')
    WHERE value IS NOT NULL GROUP BY series_id, year, period HAVING count(*) >= 2),
revisions AS (SELECT *, figures[-1] - figures[1] AS revision FROM republished)
SELECT series_id, count(*) AS republished_keys, avg(revision) AS mean_revision, avg(abs(revision)) AS mean_abs_revision,
       max(abs(revision)) AS max_abs_revision,
       count(*) FILTER (least(figures[1], figures[-1]) < 0 AND greatest(figures[1], figures[-1]) > 0) AS sign_flips
FROM revisions GROUP BY series_id"""

CHANGES_WITH_SERIES_AS_OF_SQL = f"""WITH {CLEANED}
SELECT change_id, c.series_id, c.published_at, notice_id,
       CASE WHEN n.op = 'D' THEN 'retired' WHEN notice_id IS NULL AND s.series_id IS NULL THEN 'unknown'
            ELSE 'active' END AS status,
       CASE WHEN notice_id IS NULL THEN s.sector_code WHEN n.op <> 'D' THEN n.sector_code END AS sector_code,
       CASE WHEN notice_id IS NULL THEN s.measure_code WHEN n.op <> 'D' THEN n.measure_code END AS measure_code
FROM changes AS c
LEFT JOIN notices AS n ON n.series_id = c.series_id AND n.published_at <= c.published_at
LEFT JOIN codes AS s ON s.series_id = c.series_id
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY n.published_at DESC, notice_id DESC) = 1"""

_SUCCESSOR_CHAIN_CTES = """
retired AS (
    SELECT series_id, successor_id FROM notices
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY published_at DESC, notice_id DESC) = 1 AND op = 'D'),
walks(origin, reached, visited) AS (
    SELECT series_id, series_id, [series_id] FROM retired
    UNION ALL
    SELECT origin, successor_id, list_append(visited, successor_id) FROM walks JOIN retired ON series_id = reached
    WHERE successor_id IS NOT NULL AND NOT list_contains(visited, successor_id)),
ends AS (
    SELECT origin, arg_max(reached, len(visited)) AS reached, max(len(visited)) - 1 AS links
    FROM walks GROUP BY 1),
chains AS (
    SELECT origin AS series_id, if(successor_id IS NULL, reached, NULL) AS final_id,
           if(successor_id IS NULL, links, NULL)::INTEGER AS hops,
           CASE WHEN successor_id IS NOT NULL THEN 'loop' WHEN retired.series_id IS NULL THEN 'continued'
                ELSE 'ended' END AS status
    FROM ends LEFT JOIN retired ON retired.series_id = reached)"""

SUCCESSOR_CHAINS_SQL = (
    f"WITH RECURSIVE {CLEANED}, {_SUCCESSOR_CHAIN_CTES} SELECT * FROM chains"
)

SPLICED_HISTORIES_SQL = f"""WITH RECURSIVE {CLEANED}, {_SUCCESSOR_CHAIN_CTES},
families AS (
    SELECT final_id, series_id, hops FROM chains WHERE status = 'continued'
    UNION SELECT final_id, final_id, 0 FROM chains WHERE status = 'continued')
SELECT final_id, year, period, value, series_id AS source_id, hops FROM families JOIN readings USING (series_id)
QUALIFY row_number() OVER (PARTITION BY final_id, year, period ORDER BY hops, series_id) = 1"""
