"""Independent DuckDB reference queries that compute the layer jobs' expected output from the input tables.

``CLEANED`` defines the cleaned tables as CTEs shared by every package's SQL.
"""

from quarterlake.ingest.duckdb_sql import INGEST_CTES


def cast_int_sql(expr: str) -> str:
    """Return SQL that casts a string of optionally signed ASCII digits to a 32-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS INTEGER) END"


def cast_double_sql(expr: str) -> str:
    """Return SQL that casts an ASCII decimal string to a finite double, or null if invalid."""
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def cast_fields_sql(table: str) -> str:
    """Return SQL that trims and casts the five observation fields of an observations or changes table."""
    return f"""(
    SELECT * REPLACE (trim(series_id, ' ') AS series_id, {cast_int_sql("year")} AS year, trim(period, ' ') AS period,
                      {cast_double_sql("value")} AS value, trim(footnote_codes, ' ') AS footnote_codes)
    FROM {table})"""


HAS_KEY = "series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL"
IS_QUARTER = "period IN ('Q01', 'Q02', 'Q03', 'Q04')"


def clean_facts_sql(table: str, scope: str = "") -> str:
    """Return SQL that casts raw observations, drops rows with null keys and deduplicates by key."""
    return f"""(
    SELECT * FROM {cast_fields_sql(table)} WHERE {HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY {scope} series_id, year, period
                               ORDER BY value DESC NULLS LAST, footnote_codes DESC NULLS LAST) = 1)"""


def best_years_sql(facts: str, scope: str = "") -> str:
    """Return SQL that selects the year with the highest sum of quarterly values for each series."""
    return f"""(
    SELECT {scope} series_id, year, round(sum(value), 6) AS summed_value FROM {facts} WHERE {IS_QUARTER}
    GROUP BY {scope} series_id, year
    QUALIFY row_number() OVER (PARTITION BY {scope} series_id ORDER BY summed_value DESC NULLS LAST, year DESC) = 1)"""


def file_lines_sql(files: str) -> str:
    """Return SQL that explodes files into one row per non-blank line, with its ``fields`` and the file's ``header``."""
    return rf"""(
    SELECT folder_id, file_name, [lower(trim(name, ' ')) FOR name IN string_split(lines[1], chr(9))] AS header,
           generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), chr(9)) AS fields
    FROM (SELECT *, [line FOR line IN regexp_split_to_array(body, '\r\n|\r|\n') IF regexp_matches(line, '\S')] AS lines
          FROM {files}))"""


DATA_HEADER = ["series_id", "year", "period", "value", "footnote_codes"]
SERIES_HEADER = [
    *(
        "series_id",
        "sector_code",
        "class_code",
        "measure_code",
        "duration_code",
        "seasonal",
    ),
    *(
        "base_year",
        "footnote_codes",
        "begin_year",
        "begin_period",
        "end_year",
        "end_period",
    ),
]


def _declared_rows_sql(files: str, file_name: str, header: list[str]) -> str:
    columns = ", ".join(
        f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(header, 1)
    )
    return f"""(
    SELECT folder_id, {columns} FROM {file_lines_sql(files)}
    WHERE file_name = '{file_name}' AND header = {header} AND line_no > 1)"""


def data_rows_sql(files: str) -> str:
    """Return SQL that parses raw observations from the data files in ``files``."""
    return _declared_rows_sql(files, "pr.data.1.AllData", DATA_HEADER)


def _lookup_rows_sql(files: str) -> str:
    return f"""(
    SELECT folder_id, file_name[4:] AS list_name,
           nullif(fields[list_position(header, list_name || '_code')], '') AS code,
           nullif(fields[list_position(header, replace(list_name || '_text', 'sector_text', 'sector_name'))], '')
               AS code_text
    FROM {file_lines_sql(files)}
    WHERE line_no > 1
      AND regexp_full_match(file_name, 'pr[.](measure|sector|class|duration|seasonal|period|footnote)'))"""


def _clean_series_sql(table: str, extra_columns: str = "") -> str:
    return f"""(
    SELECT {extra_columns} trim(series_id, ' ') AS series_id, trim(sector_code, ' ') AS sector_code,
           trim(class_code, ' ') AS class_code, trim(measure_code, ' ') AS measure_code,
           trim(duration_code, ' ') AS duration_code, trim(seasonal, ' ') AS seasonal_code
    FROM {table} WHERE series_id IS NOT NULL)"""


def _dimension_sql(series: str, lookups: str, scope: str = "") -> str:
    joins = " ".join(
        f"""LEFT JOIN (SELECT {scope} trim(code, ' ') AS {name}_code, trim(code_text, ' ') AS {text_column}
                       FROM {lookups} WHERE list_name = '{name}') USING ({scope} {name}_code)"""
        for name, text_column in [
            ("measure", "measure_text"),
            ("sector", "sector_name"),
            ("seasonal", "seasonal_text"),
        ]
    )
    return f"""(
    SELECT {scope} series_id, concat_ws(' - ', measure_text, sector_name, seasonal_text) AS series_label,
           sector_code, sector_name, measure_code, measure_text, seasonal_code, seasonal_text, class_code, duration_code
    FROM {series} {joins})"""


_NOTICE_COLUMNS = "notice_id, trim(op, ' ') AS op, trim(successor_id, ' ') AS successor_id, published_at,"

CLEANED = f"""{INGEST_CTES},
observations AS {cast_fields_sql("raw_observations")},
facts AS {clean_facts_sql("raw_observations")},
readings AS (
    SELECT series_id, year, period, value, year::BIGINT * 4 + try_cast(period[3] AS INTEGER) - 1 AS quarter
    FROM facts WHERE {IS_QUARTER} AND value IS NOT NULL),
series AS {_clean_series_sql("raw_series")},
codes AS (SELECT series_id, min(COLUMNS('_code$')) FROM series GROUP BY series_id),
raw_lookups AS (
    SELECT 'measure' AS list_name, measure_code AS code, measure_text AS code_text FROM raw_measures
    UNION ALL SELECT 'sector', sector_code, sector_name FROM raw_sectors
    UNION ALL SELECT 'seasonal', seasonal_code, seasonal_text FROM raw_seasonals
    UNION ALL SELECT * FROM raw_codes WHERE list_name IN ('class', 'duration', 'period', 'footnote')),
lookups AS (SELECT list_name, trim(code, ' ') AS code, trim(code_text, ' ') AS code_text FROM raw_lookups),
texts AS (SELECT list_name, code, min(code_text) AS code_text FROM lookups GROUP BY ALL),
dimension AS {_dimension_sql("series", "raw_lookups")},
typed_records AS (
    SELECT {cast_int_sql('"Year"')} AS year, try_cast(trunc({cast_double_sql('"Population"')}) AS BIGINT) AS population,
           "Nation" AS nation
    FROM records),
nations AS (
    SELECT year, max(population) AS population, nation FROM typed_records
    WHERE year IS NOT NULL AND population IS NOT NULL AND nation IS NOT NULL GROUP BY nation, year),
national AS (SELECT year, population FROM nations WHERE nation = 'United States'),
all_changes AS (SELECT DISTINCT * REPLACE (trim(op, ' ') AS op) FROM {cast_fields_sql("observation_changes")}),
changes AS (SELECT * FROM all_changes WHERE {HAS_KEY}),
notices AS (SELECT DISTINCT * FROM {_clean_series_sql("series_changes", _NOTICE_COLUMNS)})"""

_POPULATION_STATS = """(
    SELECT avg(population) AS mean_population, stddev_samp(population) AS stddev_population
    FROM national WHERE year >= 2013 AND year <= 2018)"""
_BEST_YEARS = f"""(
    SELECT series_id, series_label, year, summed_value
    FROM {best_years_sql("facts")} LEFT JOIN dimension USING (series_id))"""
_IS_HEADLINE = "series_id = 'PRS30006032' AND period = 'Q01'"
_HEADLINE = f"""(
    SELECT series_id, year, period, value, population
    FROM facts LEFT JOIN national USING (year) WHERE {_IS_HEADLINE})"""
_ANSWER_SIZES = f"""(
    SELECT 'vw_population_stats' AS view_name, count(*) AS row_count FROM {_POPULATION_STATS}
    UNION ALL SELECT 'vw_series_best_year', count(*) FROM {_BEST_YEARS}
    UNION ALL SELECT 'vw_pr30006032_q01', count(*) FROM {_HEADLINE})"""


def _folder_ctes_sql(files: str) -> str:
    return f"""
folder_data AS {data_rows_sql(files)},
folder_raw_series AS {_declared_rows_sql(files, "pr.series", SERIES_HEADER)},
folder_lookups AS {_lookup_rows_sql(files)},
folder_facts AS {clean_facts_sql("folder_data", "folder_id,")},
folder_series AS {_clean_series_sql("folder_raw_series", "folder_id,")},
folder_dimension AS {_dimension_sql("folder_series", "folder_lookups", "folder_id,")}"""


def _table_row_counts_sql(data_table: str, prefix: str = "") -> str:
    return f"""
lookup_sizes AS (
    SELECT name, (SELECT count(*) FROM {prefix}lookups WHERE list_name = name) AS size
    FROM unnest(['measure', 'sector', 'seasonal', 'class', 'duration', 'period', 'footnote']) AS lists(name)),
sizes(table_name, row_count) AS (
    SELECT 'bronze_pr_data', count(*) FROM {data_table}
    UNION ALL SELECT 'bronze_pr_series', count(*) FROM {prefix}raw_series
    UNION ALL SELECT 'bronze_pr_' || name, size FROM lookup_sizes
    UNION ALL SELECT 'bronze_population', count(*) FROM records
    UNION ALL SELECT 'silver_pr_data', count(*) FROM {prefix}facts
    UNION ALL SELECT 'silver_pr_series', count(*) FROM {prefix}series
    UNION ALL SELECT 'silver_pr_' || name, size FROM lookup_sizes WHERE name IN ('measure', 'sector', 'seasonal')
    UNION ALL SELECT 'silver_population', count(*) FROM national
    UNION ALL SELECT 'gold_dim_series', count(*) FROM {prefix}dimension
    UNION ALL SELECT 'gold_fact_productivity', count(*) FROM {prefix}facts
    UNION ALL SELECT 'gold_population', count(*) FROM national)
SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count FROM sizes"""


SOURCE_TO_ANSWERS_SQL = f"""WITH {INGEST_CTES}, {_folder_ctes_sql("synced_files")}
SELECT folder_id, series_id, series_label, year, summed_value
FROM {best_years_sql("folder_facts", "folder_id,")} LEFT JOIN folder_dimension USING (folder_id, series_id)"""

REFRESH_ALL_LAYERS_SQL = f"WITH {CLEANED}, {_table_row_counts_sql('raw_observations')}"

REFRESH_LANDED_LAYERS_SQL = f"""WITH {CLEANED}, {_folder_ctes_sql("landed_files")},
{_table_row_counts_sql("folder_data", "folder_")}"""

RECLAIM_REPLACED_TABLES_SQL = f"""
SELECT table_name, before.row_count AS rows_before, after.row_count AS rows_after, after.row_count AS rows_in_storage
FROM ({REFRESH_LANDED_LAYERS_SQL}) AS before
JOIN (WITH {CLEANED}, {_folder_ctes_sql("synced_files")}, {_table_row_counts_sql("folder_data", "folder_")}) AS after
USING (table_name)"""

SOURCE_OUTAGE_RUN_SQL = f"""WITH {CLEANED}, {_folder_ctes_sql("synced_files")}
SELECT folder_id, series_id, year, period, value, population FROM folder_facts LEFT JOIN national USING (year)"""

SERVE_STORED_GOLD_SQL = f"""WITH {CLEANED}
SELECT answer, series_id, series_label, year, period, value, summed_value, population,
       mean_population, stddev_population
FROM (SELECT 'population_stats' AS answer, * FROM {_POPULATION_STATS}
      UNION ALL BY NAME SELECT 'series_best_year' AS answer, * FROM {_BEST_YEARS}
      UNION ALL BY NAME SELECT 'series_with_population' AS answer, * FROM {_HEADLINE})"""

_BY_POSITION = ", ".join(
    f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(DATA_HEADER, 1)
)
_BY_NAME = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in DATA_HEADER
)
_DATA_FILES = (
    "data_files AS (SELECT * FROM landed_files WHERE file_name = 'pr.data.1.AllData')"
)

DRIFTED_FILE_RECOVERY_SQL = f"""WITH {_DATA_FILES},
named AS (
    SELECT folder_id, {_BY_NAME}, header <> {DATA_HEADER} AS is_recovered
    FROM {file_lines_sql("data_files")} WHERE line_no > 1 AND list_has_all(header, {DATA_HEADER}))
SELECT * FROM {clean_facts_sql("named", "folder_id,")}"""

BEST_YEAR_LINEAGE_SQL = rf"""WITH {_DATA_FILES},
accepted AS (
    SELECT folder_id, regexp_split_to_array(body, '\r\n|\r|\n') AS lines FROM data_files
    WHERE folder_id IN (SELECT folder_id FROM {file_lines_sql("data_files")} WHERE header = {DATA_HEADER})),
numbered AS (
    SELECT folder_id, line_no, {_BY_POSITION}, nullif(fields[4], '') AS raw_value
    FROM (SELECT folder_id, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), chr(9)) AS fields
          FROM accepted))
SELECT folder_id, line_no, series_id, year, period, raw_value, value,
       row_number() OVER (PARTITION BY folder_id, series_id, year, period
                          ORDER BY value DESC NULLS LAST, footnote_codes DESC NULLS LAST, line_no) = 1 AS is_kept,
       summed_value
FROM {cast_fields_sql("numbered")} JOIN {best_years_sql(clean_facts_sql("numbered", "folder_id,"), "folder_id,")}
USING (folder_id, series_id, year) WHERE {IS_QUARTER}"""

REFRESH_AFTER_REPUBLISH_SQL = f"""WITH
served AS (SELECT folder_id, file_name, body FROM remote_files WHERE http_status = 200),
final AS (SELECT * FROM served UNION ALL SELECT * FROM landed_files ANTI JOIN served USING (folder_id, file_name))
SELECT * FROM {clean_facts_sql(data_rows_sql("final"), "folder_id,")}"""

REFRESH_RESTART_AUDIT_SQL = f"""WITH {CLEANED},
counts(table_name, rows_in, rows_valid, rows_out) AS (
    SELECT 'silver_pr_data', count(*), count(*) FILTER ({HAS_KEY}), (SELECT count(*) FROM facts) FROM observations
    UNION ALL SELECT 'silver_pr_series', count(*), count(series_id), count(series_id) FROM raw_series
    UNION ALL SELECT 'silver_pr_measure', count(*), count(*), count(*) FROM raw_measures
    UNION ALL SELECT 'silver_pr_sector', count(*), count(*), count(*) FROM raw_sectors
    UNION ALL SELECT 'silver_pr_seasonal', count(*), count(*), count(*) FROM raw_seasonals
    UNION ALL SELECT 'silver_population', count(*),
                     count(*) FILTER (nation = 'United States' AND year IS NOT NULL AND population IS NOT NULL),
                     (SELECT count(*) FROM national)
              FROM typed_records)
SELECT table_name, rows_in, rows_in - rows_valid AS rows_rejected, rows_valid - rows_out AS rows_deduplicated, rows_out
FROM counts"""

BRONZE_OBSERVATIONS_SQL = f"SELECT * FROM {data_rows_sql('landed_files')}"

BRONZE_SERIES_SQL = (
    f"SELECT * FROM {_declared_rows_sql('landed_files', 'pr.series', SERIES_HEADER)}"
)

BRONZE_LOOKUPS_SQL = f"SELECT * FROM {_lookup_rows_sql('landed_files')}"

BRONZE_POPULATION_SQL = f"""WITH {INGEST_CTES}
SELECT doc_id, record_no, "Nation ID" AS nation_id, "Nation" AS nation, "Year" AS year,
       {cast_double_sql('"Population"')} AS population
FROM records"""

SILVER_OBSERVATIONS_SQL = CLEAN_OBSERVATIONS_SQL = OBSERVATION_FACT_SQL = (
    f"WITH {CLEANED} SELECT * FROM facts"
)

SILVER_SERIES_SQL = CLEAN_SERIES_SQL = f"WITH {CLEANED} SELECT * FROM series"

SILVER_LOOKUPS_SQL = f"WITH {CLEANED} SELECT * FROM lookups WHERE list_name IN ('measure', 'sector', 'seasonal')"

SILVER_POPULATION_SQL = CLEAN_POPULATION_SQL = (
    f"WITH {CLEANED} SELECT * FROM nations WHERE nation = 'United States'"
)

GOLD_SERIES_DIMENSION_SQL = SERIES_DIMENSION_SQL = (
    f"WITH {CLEANED} SELECT * FROM dimension"
)

GOLD_STAR_BUILD_SQL = f"""WITH {CLEANED}
SELECT series_id, series_label, year, period, value, footnote_codes, population
FROM facts LEFT JOIN dimension USING (series_id) LEFT JOIN national USING (year)"""

POPULATION_STATS_SQL = f"WITH {CLEANED} SELECT * FROM {_POPULATION_STATS}"

SERIES_BEST_YEAR_SQL = LABELLED_BEST_YEARS_SQL = (
    f"WITH {CLEANED} SELECT * FROM {_BEST_YEARS}"
)

SERIES_WITH_POPULATION_SQL = HEADLINE_WITH_POPULATION_SQL = (
    f"WITH {CLEANED} SELECT * FROM {_HEADLINE} ORDER BY year"
)

SERVING_VIEWS_PUBLISH_SQL = (
    f"WITH {CLEANED} SELECT *, 0::BIGINT AS mismatched_rows FROM {_ANSWER_SIZES}"
)

READ_SERIES_FILE_SQL = READ_RAW_TABLE_SQL = "SELECT * FROM raw_series"

READ_DATA_FILE_BY_HEADER_SQL = STORE_RAW_OBSERVATIONS_SQL = (
    "SELECT * FROM raw_observations"
)

READ_POPULATION_PAGES_SQL = f"""WITH {INGEST_CTES}
SELECT doc_id || '.json' AS file_name, body ->> '$.page.number' AS page_number, len(elements)::INTEGER AS record_count
FROM documents WHERE http_status = 200 AND elements IS NOT NULL"""

RAW_POPULATION_SQL = STORE_RAW_POPULATION_SQL = (
    f"WITH {INGEST_CTES} SELECT * FROM records"
)

PUBLISH_SECTOR_VIEW_SQL = f"""WITH {CLEANED}
SELECT sector_code, count(DISTINCT series_id) AS series_count FROM series GROUP BY sector_code"""

RAW_KEY_WARNINGS_SQL = " UNION ALL ".join(
    f"SELECT 'valid_{key}' AS rule, count({key}) AS passed, count(*) - count({key}) AS failed FROM raw_observations"
    for key in DATA_HEADER[:3]
)

TRIMMED_OBSERVATIONS_SQL = "SELECT trim(COLUMNS(*), ' ') FROM raw_observations"

TYPED_OBSERVATIONS_SQL = f"WITH {CLEANED} SELECT * FROM observations"

KEYED_OBSERVATIONS_SQL = f"{TYPED_OBSERVATIONS_SQL} WHERE {HAS_KEY}"

SURVIVING_VALUES_SQL = (
    f"WITH {CLEANED} SELECT series_id, year, period, value FROM facts"
)

CLEAN_FOLDER_LOOKUPS_SQL = f"""
SELECT folder_id, trim(code, ' ') AS sector_code, trim(code_text, ' ') AS sector_name
FROM {_lookup_rows_sql("landed_files")} WHERE list_name = 'sector'"""

POPULATION_REFERENCE_SQL = f"WITH {CLEANED} SELECT * FROM national"

SERIES_COLUMNS_SQL = """
SELECT series_id, sector_code, class_code, measure_code, duration_code, seasonal AS seasonal_code FROM raw_series"""

DECODED_SERIES_SQL = f"WITH {CLEANED} SELECT series_id, measure_text, sector_name, seasonal_text FROM dimension"

SERIES_LABELS_SQL = f"WITH {CLEANED} SELECT series_id, series_label FROM dimension"

LABELLED_CODES_SQL = f"WITH {CLEANED} SELECT * EXCLUDE (measure_text, sector_name, seasonal_text) FROM dimension"

POPULATION_IN_RANGE_SQL = (
    f"{POPULATION_REFERENCE_SQL} WHERE year >= 2013 AND year <= 2018"
)

MEAN_POPULATION_SQL = f"WITH {CLEANED} SELECT mean_population FROM {_POPULATION_STATS}"

POPULATION_DEVIATION_SQL = (
    f"WITH {CLEANED} SELECT stddev_population FROM {_POPULATION_STATS}"
)

QUARTERLY_VALUES_SQL = f"{SURVIVING_VALUES_SQL} WHERE {IS_QUARTER}"

YEARLY_SUMS_SQL = f"""WITH {CLEANED}
SELECT series_id, year, round(sum(value), 6) AS summed_value FROM facts WHERE {IS_QUARTER} GROUP BY ALL"""

RANKED_YEARS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY summed_value DESC NULLS LAST, year DESC)::INTEGER
          AS year_rank
FROM ({YEARLY_SUMS_SQL})"""

WINNING_YEARS_SQL = f"WITH {CLEANED} SELECT * FROM {best_years_sql('facts')}"

HEADLINE_FACTS_SQL = f"WITH {CLEANED} SELECT * FROM facts WHERE {_IS_HEADLINE}"

ANSWER_SIZES_SQL = f"WITH {CLEANED} SELECT * FROM {_ANSWER_SIZES}"
