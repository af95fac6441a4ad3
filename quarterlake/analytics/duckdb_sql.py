"""Independent DuckDB reference queries for the exact (non-approximate) reports, run against the source tables."""

from quarterlake.plans.duckdb_sql import CLEANED, IS_QUARTER

_INDEXES = "indexes AS (SELECT readings.* FROM readings JOIN codes USING (series_id) WHERE duration_code = '3')"

SERIES_YEAR_RANKING_SQL = f"""WITH {CLEANED}
SELECT series_id, year, count(value)::INTEGER AS quarter_count, round(sum(value), 6) AS summed_value,
       row_number() OVER (PARTITION BY series_id ORDER BY summed_value DESC NULLS LAST, year DESC)::INTEGER AS year_rank
FROM facts WHERE {IS_QUARTER} GROUP BY series_id, year"""

SERIES_RANGE_STATS_SQL = f"""WITH {CLEANED}
SELECT series_id, count(*) AS reading_count, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       min(value) AS min_value, max(value) AS max_value
FROM readings WHERE year BETWEEN 2013 AND 2018 GROUP BY series_id"""

GROWTH_RATES_SQL = f"""WITH {CLEANED}, {_INDEXES}
SELECT r.series_id, r.year, r.period, r.value, 100 * (r.value / q.value - 1) AS quarter_pct,
       100 * (pow(r.value / q.value, 4) - 1) AS annualised_pct, 100 * (r.value / y.value - 1) AS year_pct
FROM indexes AS r
LEFT JOIN (FROM indexes WHERE value > 0) AS q ON q.series_id = r.series_id AND q.quarter = r.quarter - 1
LEFT JOIN (FROM indexes WHERE value > 0) AS y ON y.series_id = r.series_id AND y.quarter = r.quarter - 4"""

TRAILING_YEAR_STATS_SQL = f"""WITH {CLEANED}
SELECT r.series_id, r.year, r.period, r.value, count(*)::INTEGER AS window_count, avg(e.value) AS trailing_mean,
       sum(e.value) FILTER (e.year = r.year) AS year_to_date
FROM (SELECT *, quarter - unnest([0, 1, 2, 3]) AS wanted FROM readings) AS r
JOIN readings AS e ON e.series_id = r.series_id AND e.quarter = r.wanted
GROUP BY r.series_id, r.year, r.period, r.value"""

REBASE_INDEXES_SQL = f"""WITH {CLEANED}, {_INDEXES},
bases AS (
    SELECT series_id, round(avg(value), 6) AS base_level
    FROM indexes WHERE year = 2020 GROUP BY 1 HAVING count(*) = 4)
SELECT series_id, year, period, base_level, 100 * value / base_level AS rebased_value
FROM facts JOIN bases USING (series_id) WHERE base_level > 0"""

LATEST_READINGS_SQL = f"""WITH {CLEANED}
SELECT series_id, year, period, value, lead(value) OVER backwards AS previous_value,
       round(value - lead(value) OVER backwards, 6) AS value_change, max(quarter) OVER () - quarter AS quarters_behind
FROM readings WINDOW backwards AS (PARTITION BY series_id ORDER BY quarter DESC)
QUALIFY row_number() OVER backwards = 1"""

FILL_SHORT_GAPS_SQL = f"""WITH {CLEANED},
neighbours AS (
    SELECT *, lead(quarter) OVER onwards AS next_quarter, lead(value) OVER onwards AS next_value
    FROM readings WINDOW onwards AS (PARTITION BY series_id ORDER BY quarter)),
holes AS (SELECT *, unnest(range(quarter + 1, next_quarter)) AS hole FROM neighbours WHERE next_quarter - quarter <= 5)
SELECT series_id, year, period, value, false AS is_filled FROM readings
UNION ALL
SELECT series_id, floor(hole / 4)::INTEGER, 'Q0' || ((hole % 4 + 4) % 4 + 1),
       (value * (next_quarter - hole) + next_value * (hole - quarter)) / (next_quarter - quarter), true
FROM holes"""

DECLINE_SPELLS_SQL = f"""WITH {CLEANED}, {_INDEXES},
falls AS (
    SELECT r.*, e.value AS fell_from,
           r.quarter - row_number() OVER (PARTITION BY r.series_id ORDER BY r.quarter) AS spell
    FROM indexes AS r
    JOIN indexes AS e ON e.series_id = r.series_id AND e.quarter = r.quarter - 1 AND e.value > r.value)
SELECT series_id, min(year) AS start_year, arg_min(period, quarter) AS start_period, count(*)::INTEGER AS quarter_count,
       arg_min(fell_from, quarter) AS peak_value, arg_max(value, quarter) AS trough_value
FROM falls GROUP BY series_id, spell HAVING count(*) >= 2"""

VALUE_OUTLIERS_SQL = f"""WITH {CLEANED},
medians AS (SELECT series_id, median(value) AS series_median FROM readings GROUP BY 1 HAVING count(*) >= 8),
spreads AS (
    SELECT series_id, series_median, median(abs(value - series_median)) AS mad
    FROM readings JOIN medians USING (series_id) GROUP BY ALL)
SELECT series_id, year, period, value, series_median, mad, 0.6745 * (value - series_median) / mad AS score
FROM readings JOIN spreads USING (series_id) WHERE mad > 0 AND abs(round(score, 6)) > 3.5"""

SEASONAL_DECOMPOSITION_SQL = f"""WITH {CLEANED},
trended AS (
    SELECT readings.*, if(count(*) OVER five = 5, (sum(value) OVER five + sum(value) OVER three) / 8, NULL) AS trend
    FROM readings JOIN codes USING (series_id) WHERE seasonal_code = 'U'
    WINDOW five AS (PARTITION BY series_id ORDER BY quarter RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING),
           three AS (PARTITION BY series_id ORDER BY quarter RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)),
means AS (SELECT series_id, period, avg(value - trend) AS mean FROM trended GROUP BY ALL),
effects AS (
    SELECT series_id, period, mean - avg(mean) OVER (PARTITION BY series_id) AS seasonal_effect
    FROM means QUALIFY count(mean) OVER (PARTITION BY series_id) = 4)
SELECT series_id, year, period, trend, seasonal_effect, value - seasonal_effect AS adjusted_value
FROM trended LEFT JOIN effects USING (series_id, period)"""

GROWTH_BREAK_DETECTION_SQL = f"""WITH {CLEANED},
splits AS (
    SELECT series_id, year AS break_year, period AS break_period,
           avg(value) OVER earlier AS mean_before, avg(value) OVER later AS mean_after,
           regr_sxx(value, value) OVER (PARTITION BY series_id)
               - regr_sxx(value, value) OVER earlier - regr_sxx(value, value) OVER later AS gain
    FROM readings JOIN codes USING (series_id) WHERE duration_code = '1'
    WINDOW earlier AS (PARTITION BY series_id ORDER BY quarter ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY series_id ORDER BY quarter ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 8 AND count(*) OVER later >= 8)
SELECT * FROM splits
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY round(gain, 6) DESC, break_year, break_period) = 1"""

QUARTERS_WIDE_EXPORT_SQL = f"""WITH {CLEANED}
SELECT series_id, year, max(value) FILTER (period = 'Q01') AS q1, max(value) FILTER (period = 'Q02') AS q2,
       max(value) FILTER (period = 'Q03') AS q3, max(value) FILTER (period = 'Q04') AS q4,
       max(value) FILTER (period = 'Q05') AS annual_average
FROM facts WHERE {IS_QUARTER} OR period = 'Q05' GROUP BY series_id, year"""

SECTOR_MEASURE_CUBE_SQL = f"""WITH {CLEANED}
SELECT duration_code, grouping(sector_code, measure_code, year)::INTEGER AS totalled, sector_code, measure_code, year,
       count(*) AS reading_count, count(DISTINCT series_id) AS series_count, avg(value) AS mean_value
FROM readings LEFT JOIN codes USING (series_id) GROUP BY duration_code, CUBE (sector_code, measure_code, year)"""

SECTOR_YEAR_LEADERS_SQL = f"""WITH {CLEANED},
sums AS (
    SELECT sector_code, duration_code, year, series_id, round(sum(value), 6) AS summed_value
    FROM readings JOIN codes USING (series_id) WHERE sector_code IS NOT NULL AND duration_code IS NOT NULL GROUP BY ALL)
SELECT sector_code, duration_code, year,
       row_number() OVER (peers ORDER BY summed_value DESC, series_id)::INTEGER AS place,
       series_id, summed_value, count(*) OVER peers AS peer_count, avg(summed_value) OVER peers AS peer_mean
FROM sums WINDOW peers AS (PARTITION BY sector_code, duration_code, year) QUALIFY place <= 3"""

SECTOR_TREE_ROLLUP_SQL = f"""WITH RECURSIVE {CLEANED},
sectors AS (
    SELECT trim(sector_code, ' ') AS code, min(trim(parent_code, ' ')) AS parent
    FROM raw_sectors WHERE sector_code IS NOT NULL GROUP BY 1),
covers(above, below) AS (
    SELECT code, code FROM sectors
    UNION SELECT above, code FROM covers JOIN sectors ON parent = below)
SELECT above AS sector_code, year, count(DISTINCT series_id) AS series_count, count(*) AS reading_count,
       avg(value) AS mean_value
FROM readings JOIN codes USING (series_id) JOIN covers ON below = codes.sector_code
WHERE duration_code = '1' GROUP BY above, year"""

NATION_POPULATION_STATS_SQL = f"""WITH {CLEANED}
SELECT nation, count(*)::INTEGER AS year_count, avg(population) AS mean_population,
       stddev_samp(population) AS stddev_population,
       CASE WHEN count(*) > 1 AND arg_min(population, year) > 0 AND arg_max(population, year) > 0
            THEN pow(arg_max(population, year) / arg_min(population, year), 1 / (max(year) - min(year)))
       END AS growth_factor
FROM nations WHERE year BETWEEN 2013 AND 2018 GROUP BY nation"""

POPULATION_CORRELATION_SQL = f"""WITH {CLEANED}
SELECT series_id, count(*)::INTEGER AS year_count, min(year) AS first_year, max(year) AS last_year,
       if(count(DISTINCT value) > 1 AND count(DISTINCT population) > 1, corr(value, population), NULL) AS correlation
FROM readings JOIN national USING (year) WHERE period = 'Q01' GROUP BY series_id HAVING count(*) >= 3"""

_LABEL_PARTS = ", ".join(
    f"(SELECT code_text FROM texts WHERE list_name = '{name}' AND code = {name}_code)"
    for name in ("measure", "sector", "seasonal", "class", "duration")
)

FULL_SERIES_LABELS_SQL = f"""WITH {CLEANED}
SELECT *, count(*) OVER (PARTITION BY full_label) AS shared_by
FROM (SELECT series_id, concat_ws(' - ', {_LABEL_PARTS}) AS full_label FROM codes)"""

FOOTNOTE_USAGE_SQL = f"""WITH {CLEANED},
marks AS (
    SELECT DISTINCT series_id, year, period, trim(unnest(string_split(footnote_codes, ',')), ' ') AS code
    FROM facts),
totals AS (SELECT year, count(*) AS total FROM facts GROUP BY year)
SELECT year, code AS footnote_code, code_text AS footnote_text, count(*) AS fact_count,
       count(DISTINCT series_id) AS series_count, count(*) / any_value(total) AS share
FROM marks JOIN totals USING (year) LEFT JOIN (FROM texts WHERE list_name = 'footnote') USING (code)
WHERE code <> '' GROUP BY year, code, code_text"""
