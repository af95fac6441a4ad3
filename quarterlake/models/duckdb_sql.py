"""Independent DuckDB SQL implementations of the closed-form models, run against the source tables."""

from quarterlake.plans.duckdb_sql import CLEANED

SERIES_TREND_FIT_SQL = f"""WITH {CLEANED},
points AS (SELECT series_id, value, quarter / 4 - 2000 AS years FROM readings)
SELECT series_id, count(*) AS reading_count, covar_pop(value, years) / var_pop(years) AS slope,
       avg(value) - slope * avg(years) AS intercept,
       if(min(value) < max(value), pow(corr(value, years), 2), NULL) AS r_squared
FROM points GROUP BY series_id HAVING count(*) >= 8"""
