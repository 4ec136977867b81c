"""DuckDB SQL reference queries used to test the Spark load jobs that need no archive extraction."""

LATEST_FILINGS_SQL = """
SELECT DISTINCT ON (year, month, unique_carrier, origin, dest, aircraft_type, service_class)
       year, month, unique_carrier, origin, dest, aircraft_type, service_class,
       seats, passengers, departures_performed, filed_at
FROM traffic_segments
ORDER BY filed_at DESC, seats DESC NULLS LAST, passengers DESC NULLS LAST,
         departures_performed DESC NULLS LAST
"""

INTEGER_RANGES_SQL = """
WITH cells AS (
    FROM (
        SELECT year, COLUMNS(
            '^(quarter|month|.*_city_market_id|seats|passengers|departures_.*)$'
        )::BIGINT
        FROM traffic_segments
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year))))
),
ranges AS (
    SELECT year, column_name, count(*) - count(value) AS n_null,
           min(value) AS min_value, max(value) AS max_value,
           max(CASE WHEN value IS NULL OR TRY_CAST(value AS TINYINT) IS NOT NULL THEN 1
                    WHEN TRY_CAST(value AS SMALLINT) IS NOT NULL THEN 2
                    WHEN TRY_CAST(value AS INT) IS NOT NULL THEN 3 ELSE 4 END) AS width
    FROM cells GROUP BY ALL
)
SELECT * EXCLUDE (width), ['tinyint', 'smallint', 'int', 'bigint'][width] AS year_type,
       ['tinyint', 'smallint', 'int', 'bigint'][max(width) OVER (PARTITION BY column_name)]
           AS table_type
FROM ranges
"""
