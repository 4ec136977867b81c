"""DuckDB reference queries for the market jobs, used by tests to verify the Spark output."""

from fareloom.plans.panel.sql import FARE_PANEL_SQL, FARE_ROWS_SQL, PRODUCT_KEY_SQL
from fareloom.plans.supporting.sql import (
    AIRPORT_COORDINATES_SQL,
    FLAT_FILE_OBSERVATIONS_SQL,
    METRO_DELINEATION_SQL,
    POPULATION_VINTAGES_SQL,
)

# Great-circle distance in miles between the coordinates of table aliases a and b.
HAVERSINE_MILES_SQL = """
2 * 3958.8 * asin(sqrt(
    sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
))
"""

CITY_PAIR_ROLLUP_SQL = """
WITH cities AS (
    SELECT DISTINCT ON (iata_code) iata_code, city_market_id
    FROM airports WHERE city_market_id IS NOT NULL ORDER BY ident
)
SELECT year, quarter, a.city_market_id AS origin_city, b.city_market_id AS dest_city,
       count(DISTINCT (origin, dest)) AS n_airport_pairs,
       10 * coalesce(sum(passengers), 0)::BIGINT AS quantity,
       10 * coalesce(sum(passengers) FILTER (mkt_coupons = 1), 0)::BIGINT AS nonstop_quantity
FROM survey_markets JOIN cities AS a ON a.iata_code = origin JOIN cities AS b ON b.iata_code = dest
GROUP BY ALL
"""

MARKET_SIZES_SQL = f"""
WITH people AS (
    SELECT city_market_id, year, max(population) AS population
    FROM (SELECT city_market_id, min(cbsa) AS cbsa_code FROM airports GROUP BY ALL)
    JOIN ({POPULATION_VINTAGES_SQL}) USING (cbsa_code) GROUP BY ALL
)
SELECT DISTINCT m.year, market_id, a.population AS origin_population,
       b.population AS dest_population, sqrt(a.population::DOUBLE * b.population) AS market_size
FROM ({FARE_ROWS_SQL}) AS m
LEFT JOIN people AS a ON a.city_market_id = origin_mkt_id AND a.year = m.year
LEFT JOIN people AS b ON b.city_market_id = dest_mkt_id AND b.year = m.year
"""

MARKET_BOUNDARIES_SQL = f"""
SELECT cbsa_code, min(cbsa_title) AS cbsa_title,
       list_sort(list_distinct(list(fips_state_code || fips_county_code))) AS counties,
       len(counties)::INT AS n_counties,
       coalesce((
           SELECT list_sort(list_distinct(list(iata_code))) FROM airports WHERE cbsa = cbsa_code
       ), []) AS airport_codes
FROM ({METRO_DELINEATION_SQL}) GROUP BY cbsa_code
"""

GREAT_CIRCLE_CHECK_SQL = f"""
WITH places AS (SELECT DISTINCT ON (iata) * FROM ({AIRPORT_COORDINATES_SQL}) ORDER BY icao)
SELECT origin, dest, count(*) AS n_rows, miles,
       count(*) FILTER (NOT isnan(nonstop_miles) AND abs(nonstop_miles - miles) > miles / 100)
           AS n_off
FROM (
    SELECT origin, dest, nonstop_miles, {HAVERSINE_MILES_SQL} AS miles
    FROM survey_markets
    LEFT JOIN places AS a ON a.iata = origin LEFT JOIN places AS b ON b.iata = dest
)
GROUP BY origin, dest, miles
"""

FOCUS_CARRIER_MARKETS_SQL = f"""
SELECT mkt_id, year, quarter, market_id, operating_carrier, passengers, market_fare,
       operating_carrier IN ('UA', 'AA') AS is_focus
FROM ({FARE_ROWS_SQL}) QUALIFY bool_or(is_focus) OVER (PARTITION BY market_id)
"""

MARKET_CONCENTRATION_SQL = f"""
WITH shares AS (
    SELECT year, quarter, market_id, op_carrier, sum(passengers) AS pax,
           100 * pax / sum(pax) OVER (PARTITION BY year, quarter, market_id) AS share
    FROM ({FARE_PANEL_SQL}) GROUP BY year, quarter, market_id, op_carrier
)
SELECT year, quarter, market_id, sum(pax)::BIGINT AS total_pax, count(*) AS n_carriers,
       first(op_carrier ORDER BY pax DESC, op_carrier) AS leader, sum(share * share) AS hhi,
       2 * sum(if(op_carrier = 'UA', share, 0)) * sum(if(op_carrier = 'AA', share, 0)) AS hhi_delta,
       hhi + hhi_delta AS hhi_combined
FROM shares GROUP BY year, quarter, market_id
"""

TOP_OVERLAP_MARKETS_SQL = f"""
SELECT year,
       (rank() OVER (PARTITION BY year ORDER BY ua_pax + aa_pax DESC, market_id))::INT AS place,
       * EXCLUDE (year)
FROM (
    SELECT year, market_id, (sum(passengers) FILTER (is_ua = 1))::BIGINT AS ua_pax,
           (sum(passengers) FILTER (is_aa = 1))::BIGINT AS aa_pax,
           (ua_pax + aa_pax) / sum(passengers) AS combined_share,
           count(DISTINCT op_carrier) - 2 AS n_rivals,
           bool_or(is_ua = 1 AND n_connections = 0) AND bool_or(is_aa = 1 AND n_connections = 0)
               AS both_nonstop
    FROM ({FARE_PANEL_SQL}) GROUP BY year, market_id HAVING ua_pax + aa_pax IS NOT NULL
)
QUALIFY place <= 20
"""

REAL_FARES_SQL = f"""
WITH months AS (
    SELECT year, month, avg(value) AS level FROM ({FLAT_FILE_OBSERVATIONS_SQL})
    WHERE series_id = 'CUSR0000SETG01' AND year BETWEEN 2010 AND 2024 GROUP BY ALL
),
quarters AS (
    SELECT year, (month + 2) // 3 AS quarter, avg(level) AS cpi,
           (SELECT avg(level) FROM months WHERE year = 2019) / nullif(avg(level), 0) AS deflator
    FROM months GROUP BY 1, 2
)
SELECT {PRODUCT_KEY_SQL}, wtd_median_fare, cpi, wtd_median_fare * deflator AS real_median_fare,
       avg_fare * deflator AS real_avg_fare
FROM ({FARE_PANEL_SQL}) LEFT JOIN quarters USING (year, quarter)
"""

FARE_DISPERSION_SQL = f"""
WITH fares AS (
    SELECT year, quarter, market_id, op_carrier, market_fare AS f, sum(passengers) AS w
    FROM ({FARE_ROWS_SQL}) GROUP BY ALL
),
compared AS (
    SELECT year, quarter, market_id, op_carrier, a.f, a.w,
           100 * sum(b.w) FILTER (b.f <= a.f) AS reached, sum(b.w) AS everyone,
           sum(a.w * b.w * abs(a.f - b.f)) AS gaps
    FROM fares AS a JOIN fares AS b USING (year, quarter, market_id, op_carrier) GROUP BY ALL
)
SELECT year, quarter, market_id, op_carrier, sum(w)::BIGINT AS passengers,
       min(f) FILTER (reached >= 10 * everyone) AS p10_fare,
       min(f) FILTER (reached >= 50 * everyone) AS p50_fare,
       min(f) FILTER (reached >= 90 * everyone) AS p90_fare,
       sum(gaps) / (2 * sum(w) * sum(w * f)) AS gini
FROM compared GROUP BY ALL
"""

YEARLY_FARE_CHANGE_SQL = f"""
WITH sales AS (SELECT *, wtd_median_fare AS p, passengers AS q FROM ({FARE_PANEL_SQL}))
SELECT b.year, quarter, op_carrier, count(*) AS n_products,
       sum(b.p * a.q) / sum(a.p * a.q) AS base_weighted,
       sum(b.p * b.q) / sum(a.p * b.q) AS current_weighted,
       sqrt(base_weighted * current_weighted) AS fare_index
FROM sales AS a JOIN sales AS b USING (quarter, market_id, op_carrier, n_connections)
WHERE b.year = a.year + 1 GROUP BY b.year, quarter, op_carrier
"""
