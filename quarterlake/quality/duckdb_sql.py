"""Independent DuckDB SQL reference queries for the data quality reports, run against the input tables."""

from quarterlake.plans.duckdb_sql import (
    CLEANED,
    DATA_HEADER,
    HAS_KEY,
    SERIES_HEADER,
    cast_double_sql,
    cast_int_sql,
    file_lines_sql,
)

_EXPECTATION_SPECS = [
    (
        "bronze",
        "observations",
        "warn",
        "raw_observations",
        ["series_id", "year", "period"],
    ),
    ("bronze", "series", "warn", "raw_series", ["series_id"]),
    ("bronze", "population", "warn", "records", ["year", "population"]),
    ("silver", "observations", "drop", "observations", ["series_id", "year", "period"]),
    ("silver", "series", "drop", "raw_series", ["series_id"]),
    (
        "silver",
        "population",
        "drop",
        "typed_records WHERE nation = 'United States'",
        ["year", "population"],
    ),
]

EXPECTATION_METRICS_SQL = f"WITH {CLEANED}" + " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{dataset}' AS dataset, 'valid_{column}' AS rule, '{action}' AS action,
           count({column}) AS passed, count(*) - count({column}) AS failed
    FROM {source}"""
    for layer, dataset, action, source, columns in _EXPECTATION_SPECS
    for column in columns
)

OBSERVATION_QUARANTINE_SQL = f"""
SELECT *, concat_ws(',', CASE WHEN series_id IS NULL THEN 'valid_series_id' END,
                    CASE WHEN {cast_int_sql("year")} IS NULL THEN 'valid_year' END,
                    CASE WHEN period IS NULL THEN 'valid_period' END) AS failed_rules
FROM raw_observations WHERE failed_rules <> ''"""

CAST_FAILURE_REPORT_SQL = f"""WITH
failures AS (
    SELECT 'year' AS column_name, year AS text, series_id FROM raw_observations WHERE {cast_int_sql("year")} IS NULL
    UNION ALL SELECT 'value', value, series_id FROM raw_observations WHERE {cast_double_sql("value")} IS NULL)
SELECT column_name, trim(text, ' ') AS bad_text, count(*) AS row_count,
       count(DISTINCT trim(series_id, ' ')) AS series_count
FROM failures WHERE text IS NOT NULL GROUP BY ALL"""

DUPLICATE_KEY_REPORT_SQL = f"""WITH {CLEANED}
SELECT series_id, year, period, count(*) AS copies, count(DISTINCT (value, footnote_codes)) AS variants,
       min(value) AS min_value, max(value) AS max_value, coalesce(min(value) < max(value), false) AS value_conflict
FROM observations WHERE {HAS_KEY} GROUP BY series_id, year, period HAVING count(*) >= 2"""

POPULATION_CONFLICT_REPORT_SQL = f"""WITH {CLEANED}
SELECT nation, year, count(population) AS record_count, count(DISTINCT population) AS figure_count,
       min(population) AS least_population, max(population) AS kept_population
FROM typed_records WHERE nation IS NOT NULL AND year IS NOT NULL GROUP BY nation, year HAVING figure_count > 1"""

_DUPLICATE_LOOKUPS_SQL = ", ".join(
    f"if(bool_or({name}_code IN (SELECT code FROM repeated WHERE list_name = '{name}')), '{name}', NULL)"
    for name in ("measure", "sector", "seasonal")
)

DIMENSION_FAN_OUT_REPORT_SQL = f"""WITH {CLEANED},
repeated AS (SELECT list_name, code FROM lookups GROUP BY ALL HAVING count(*) > 1),
fanned AS (SELECT series_id, count(*) AS dimension_rows FROM dimension GROUP BY series_id HAVING count(*) > 1)
SELECT series_id, count(*) AS series_rows, dimension_rows, concat_ws(',', {_DUPLICATE_LOOKUPS_SQL}) AS repeating_lookups
FROM series JOIN fanned USING (series_id) GROUP BY series_id, dimension_rows"""

HEADER_DRIFT_REPORT_SQL = f"""WITH
shapes AS (
    SELECT folder_id, file_name, header, count(*) - 1 AS data_lines,
           count(*) FILTER (len(fields) <> len(header)) AS ragged_lines
    FROM {file_lines_sql("landed_files")} GROUP BY ALL),
files AS (
    SELECT folder_id, file_name, coalesce(header, []) AS found, data_lines, ragged_lines,
           CASE file_name WHEN 'pr.series' THEN {SERIES_HEADER} ELSE {DATA_HEADER} END AS expected
    FROM landed_files LEFT JOIN shapes USING (folder_id, file_name)
    WHERE file_name IN ('pr.data.1.AllData', 'pr.series'))
SELECT folder_id, file_name,
       CASE WHEN data_lines IS NULL THEN 'empty' WHEN found = expected THEN 'ok'
            WHEN list_sort(found) = list_sort(expected) THEN 'reordered' ELSE 'changed' END AS status,
       coalesce(array_to_string([name FOR name IN expected IF name NOT IN found], ','), '') AS missing_columns,
       coalesce(array_to_string([name FOR name IN found IF name NOT IN expected], ','), '') AS extra_columns,
       coalesce(data_lines, 0) AS data_lines, coalesce(ragged_lines, 0) AS ragged_lines
FROM files"""

LANDING_VERIFICATION_SQL = f"""WITH {CLEANED}
SELECT folder_id, file_name,
       CASE WHEN last_modified = version THEN if(ours.body = theirs.body, 'intact', 'damaged')
            ELSE if(ours.body = theirs.body, 'same_content', 'outdated') END AS status,
       strlen(ours.body) AS landed_bytes, strlen(theirs.body) AS source_bytes
FROM landed_files AS ours JOIN remote_files AS theirs USING (folder_id, file_name)
LEFT JOIN tracked USING (folder_id, file_name)
WHERE http_status = 200"""

REFERENCE_INTEGRITY_REPORT_SQL = f"""WITH {CLEANED}
SELECT 'unlisted_series' AS problem, series_id AS code, count(*) AS affected
FROM facts ANTI JOIN series USING (series_id) GROUP BY series_id
UNION ALL SELECT 'series_without_facts', series_id, count(*)
FROM series ANTI JOIN facts USING (series_id) GROUP BY series_id
UNION ALL SELECT 'unknown_period', period, count(*)
FROM facts ANTI JOIN lookups ON list_name = 'period' AND code = period GROUP BY period""" + "".join(
    f"""
UNION ALL SELECT 'unknown_{name}', {name}_code, count(*)
FROM series ANTI JOIN lookups ON list_name = '{name}' AND code = {name}_code GROUP BY {name}_code"""
    for name in ("sector", "measure", "seasonal", "class", "duration")
)

SERIES_COVERAGE_CHECK_SQL = f"""WITH {CLEANED},
declared AS (
    SELECT trim(series_id, ' ') AS series_id, min({cast_int_sql("begin_year")}) AS declared_begin,
           max({cast_int_sql("end_year")}) AS declared_end
    FROM raw_series WHERE series_id IS NOT NULL GROUP BY 1),
spans AS (
    SELECT series_id, declared_begin, declared_end, min(year) AS first_year, max(year) AS last_year,
           count(year) AS fact_count
    FROM declared LEFT JOIN facts USING (series_id) GROUP BY ALL)
SELECT *, CASE WHEN fact_count = 0 THEN 'no_data' WHEN declared_begin IS NULL OR declared_end IS NULL THEN 'undeclared'
               WHEN first_year < declared_begin OR last_year > declared_end THEN 'outside'
               WHEN first_year > declared_begin OR last_year < declared_end THEN 'short' ELSE 'ok' END AS status
FROM spans"""

ANNUAL_AVERAGE_CHECK_SQL = f"""WITH {CLEANED},
quarters AS (SELECT series_id, year, count(*) AS n, if(n = 4, avg(value), NULL) AS mean FROM readings GROUP BY 1, 2)
SELECT series_id, year, value AS published_average, coalesce(n, 0)::INTEGER AS quarter_count,
       round(mean, 6) AS quarter_mean, round(value - mean, 6) AS difference,
       CASE WHEN mean IS NULL THEN 'incomplete' WHEN abs(difference) > 0.1 THEN 'mismatch' ELSE 'ok' END AS status
FROM facts LEFT JOIN quarters USING (series_id, year) WHERE period = 'Q05' AND value IS NOT NULL"""

QUARTER_GAPS_SQL = f"""WITH {CLEANED},
gaps AS (
    SELECT series_id, quarter + 1 AS since, lead(quarter) OVER (PARTITION BY series_id ORDER BY quarter) - 1 AS until
    FROM readings)
SELECT series_id, floor(since / 4)::INTEGER AS start_year, 'Q0' || (since - 4 * start_year::BIGINT + 1) AS start_period,
       floor(until / 4)::INTEGER AS end_year, 'Q0' || (until - 4 * end_year::BIGINT + 1) AS end_period,
       until - since + 1 AS missing_quarters
FROM gaps WHERE until >= since"""

IDENTICAL_HISTORIES_SQL = f"""WITH {CLEANED},
histories AS (
    SELECT series_id, list((quarter, value + 0) ORDER BY quarter) AS history, count(*) AS reading_count
    FROM readings GROUP BY series_id HAVING count(*) >= 8)
SELECT series_id, min(series_id) OVER same AS group_id, count(*) OVER same AS group_size, reading_count
FROM histories WINDOW same AS (PARTITION BY history) QUALIFY group_size > 1"""
