"""DuckDB reference queries for the panels, used by tests to verify the Spark jobs."""

from fareloom.carriers import CARRIER_HUBS
from fareloom.plans.supporting.sql import (
    AIRPORT_COORDINATES_SQL,
    FUEL_QUARTERLY_SQL,
    METRO_POPULATION_SQL,
)

PRODUCT_KEY_SQL = "year, quarter, market_id, op_carrier, n_connections"

FARE_ROWS_SQL = """
SELECT *, origin_city_market_id || '_' || dest_city_market_id AS market_id,
       origin_city_market_id AS origin_mkt_id, dest_city_market_id AS dest_mkt_id,
       operating_carrier AS op_carrier, num_changes AS n_connections
FROM survey_markets
WHERE origin_country = 'US' AND dest_country = 'US' AND NOT isnan(market_fare)
  AND market_fare BETWEEN 20 AND 5000 AND passengers >= 1 AND bulk_fare = 0 AND roundtrip = 1
  AND market_id IS NOT NULL AND operating_carrier IS NOT NULL AND num_changes IS NOT NULL
"""

CAPACITY_ROWS_SQL = """
SELECT *, unique_carrier AS carrier,
       origin_city_market_id || '_' || dest_city_market_id AS market_id,
       origin_city_market_id AS origin_mkt_id, dest_city_market_id AS dest_mkt_id
FROM traffic_segments
WHERE service_class IN ('F', 'G') AND unique_carrier IS NOT NULL AND market_id IS NOT NULL
"""

CAPACITY_PANEL_SQL = f"""
SELECT *, CASE WHEN seats <> 0 THEN least(greatest(passengers_t100 / seats, 0), 1) END
              AS load_factor,
       dep_performed / 13 AS weekly_freq
FROM (
    SELECT year, quarter, carrier, market_id, origin_mkt_id, dest_mkt_id,
           coalesce(sum(seats), 0)::BIGINT AS seats,
           coalesce(sum(passengers), 0)::BIGINT AS passengers_t100,
           coalesce(sum(departures_performed), 0)::BIGINT AS dep_performed,
           coalesce(sum(departures_scheduled), 0)::BIGINT AS dep_scheduled,
           avg(distance) FILTER (NOT isnan(distance)) AS distance_t100,
           avg(air_time) FILTER (NOT isnan(air_time)) AS air_time
    FROM ({CAPACITY_ROWS_SQL}) GROUP BY ALL
)
"""


def _build_fare_panel_sql(condition: str) -> str:
    return f"""
    SELECT year, quarter, market_id, origin_mkt_id, dest_mkt_id, op_carrier, n_connections,
           sum(passengers)::BIGINT AS passengers,
           min(market_fare) FILTER (2 * at_or_below >= everyone) AS wtd_median_fare,
           sum(market_fare * passengers) / sum(passengers) AS avg_fare,
           quantile_cont(market_fare, 0.1) AS p10_fare,
           median(market_miles_flown) FILTER (NOT isnan(market_miles_flown)) AS mkt_miles,
           median(nonstop_miles) FILTER (NOT isnan(nonstop_miles)) AS nonstop_miles,
           median(market_distance) FILTER (NOT isnan(market_distance)) AS mkt_distance,
           count(*) AS n_itineraries,
           (op_carrier IN ('WN', 'NK', 'F9', 'G4', 'SY', 'B6'))::TINYINT AS is_lcc,
           (op_carrier IN ('UA', 'AA', 'DL', 'AS'))::TINYINT AS is_legacy,
           (op_carrier = 'UA')::TINYINT AS is_ua, (op_carrier = 'AA')::TINYINT AS is_aa,
           (op_carrier = 'DL')::TINYINT AS is_dl, (op_carrier = 'WN')::TINYINT AS is_wn
    FROM (
        SELECT *, sum(passengers) OVER (PARTITION BY {PRODUCT_KEY_SQL} ORDER BY market_fare) AS at_or_below,
               sum(passengers) OVER (PARTITION BY {PRODUCT_KEY_SQL}) AS everyone
        FROM ({FARE_ROWS_SQL}) WHERE {condition}
    )
    GROUP BY {PRODUCT_KEY_SQL}, origin_mkt_id, dest_mkt_id
    """


def _build_analysis_panel_sql(condition: str) -> str:
    return f"""
    WITH fares AS ({_build_fare_panel_sql(condition)}),
    markets AS (
        SELECT market_id, list_has_all(list(op_carrier), ['UA', 'AA'])::TINYINT AS ua_aa_overlap
        FROM fares GROUP BY market_id
    ),
    quarters AS (
        SELECT year, quarter, market_id, count(DISTINCT op_carrier) AS n_carriers,
               sum(passengers)::BIGINT AS mkt_total_pax
        FROM fares GROUP BY ALL
    )
    SELECT fares.* REPLACE (
               wtd_median_fare::FLOAT AS wtd_median_fare, avg_fare::FLOAT AS avg_fare,
               p10_fare::FLOAT AS p10_fare, mkt_miles::FLOAT AS mkt_miles,
               nonstop_miles::FLOAT AS nonstop_miles, mkt_distance::FLOAT AS mkt_distance
           ),
           seats, dep_performed, flown.weekly_freq::FLOAT AS weekly_freq,
           load_factor::FLOAT AS load_factor, fuel.jet_fuel_qtr_avg::FLOAT AS jet_fuel_qtr_avg,
           (fuel.jet_fuel_qtr_avg * fares.mkt_distance)::FLOAT AS fuel_cost_iv,
           ua_aa_overlap, n_carriers, mkt_total_pax,
           (passengers / mkt_total_pax)::FLOAT AS share_inside,
           ln(if(fares.wtd_median_fare < 1, 1, fares.wtd_median_fare))::FLOAT AS ln_fare,
           ln(if(fares.mkt_distance < 1, 1, fares.mkt_distance))::FLOAT AS ln_distance,
           ln(if(flown.weekly_freq < 0.01, 0.01, flown.weekly_freq))::FLOAT AS ln_freq
    FROM fares
    JOIN markets USING (market_id)
    JOIN quarters USING (year, quarter, market_id)
    LEFT JOIN (SELECT *, carrier AS op_carrier FROM ({CAPACITY_PANEL_SQL})) AS flown
        USING (year, quarter, market_id, op_carrier)
    LEFT JOIN ({FUEL_QUARTERLY_SQL}) AS fuel USING (year, quarter)
    """


FARE_PANEL_SQL = _build_fare_panel_sql("true")

ANALYSIS_PANEL_SQL = _build_analysis_panel_sql("true")

UNIT_COSTS_SQL = """
SELECT * EXCLUDE (filed_at) RENAME (
           unique_carrier AS carrier, flying_ops AS cost_flying_ops,
           maintenance AS cost_maintenance, total_direct AS cost_direct,
           indirect_costs AS cost_indirect, total_cost AS cost_total,
           fuel_qty AS fuel_qty_gallons, trans_related AS cost_transport
       ),
       fuel_cost / nullif(asm, 0) AS fuel_cost_per_asm, total_cost / nullif(asm, 0) AS cost_per_asm,
       fuel_qty / nullif(asm, 0) AS fuel_gal_per_asm
FROM (SELECT if(COLUMNS(*)::VARCHAR = 'nan', NULL, COLUMNS(*)) FROM carrier_costs)
"""

_HUBS = [f"{carrier}:{hub}" for carrier, hubs in CARRIER_HUBS.items() for hub in hubs]

HUB_ROUTES_SQL = f"""
SELECT year, quarter, op_carrier, origin, dest, sum(passengers)::BIGINT AS passengers,
       list_contains({_HUBS}, op_carrier || ':' || origin)::TINYINT AS origin_is_hub,
       list_contains({_HUBS}, op_carrier || ':' || dest)::TINYINT AS dest_is_hub,
       origin_is_hub * dest_is_hub AS hub_to_hub
FROM ({FARE_ROWS_SQL}) GROUP BY year, quarter, op_carrier, origin, dest
"""

PRODUCT_HUB_SHARES_SQL = f"""
SELECT {PRODUCT_KEY_SQL}, weighted_avg(origin_is_hub, trips.passengers) AS origin_hub_share,
       weighted_avg(dest_is_hub, trips.passengers) AS dest_hub_share,
       weighted_avg(hub_to_hub, trips.passengers) AS hub_to_hub_share
FROM ({FARE_ROWS_SQL}) AS trips
JOIN ({HUB_ROUTES_SQL}) USING (year, quarter, op_carrier, origin, dest) GROUP BY ALL
"""

PANEL_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, 34 AS n_columns,
       coalesce(list_sort(list(DISTINCT year::INT)), []) AS years,
       coalesce(list_sort(list(DISTINCT quarter::INT)), []) AS quarters,
       count(DISTINCT market_id) AS n_markets,
       coalesce(list_sort(list(DISTINCT op_carrier)), []) AS carriers,
       count(DISTINCT market_id) FILTER (ua_aa_overlap = 1) AS n_overlap_markets
FROM ({ANALYSIS_PANEL_SQL})
"""

_BUILT_YEARS = "year IN (2018, 2019, 2022, 2023)"

PANEL_BUILD_REPORT_SQL = f"""
SELECT 'analysis_panel' AS output_name, count(*) AS n_rows,
       count(DISTINCT market_id) FILTER (ua_aa_overlap = 1) AS n_overlap_markets
FROM ({_build_analysis_panel_sql(_BUILT_YEARS)})
UNION ALL SELECT 'fare_panel', count(*), NULL FROM ({_build_fare_panel_sql(_BUILT_YEARS)})
UNION ALL SELECT 'capacity_panel', count(*), NULL FROM ({CAPACITY_PANEL_SQL}) WHERE {_BUILT_YEARS}
UNION ALL SELECT 'carrier_unit_costs', count(*), NULL FROM carrier_costs WHERE {_BUILT_YEARS}
UNION ALL SELECT 'fuel_quarterly', count(*), NULL FROM ({FUEL_QUARTERLY_SQL})
UNION ALL SELECT 'airport_coordinates', count(*), NULL FROM ({AIRPORT_COORDINATES_SQL})
UNION ALL SELECT 'metro_population', count(*), NULL FROM ({METRO_POPULATION_SQL})
UNION ALL SELECT 'carrier_hubs', 47, NULL
"""

PANEL_CHANGES_SQL = f"""
SELECT {PRODUCT_KEY_SQL}, if(earlier.passengers IS NULL, 'insert', 'update') AS change_kind,
       later.passengers, later.wtd_median_fare, later.n_carriers, later.mkt_total_pax,
       later.share_inside, later.ua_aa_overlap, earlier.ua_aa_overlap AS old_overlap
FROM ({ANALYSIS_PANEL_SQL}) AS later
LEFT JOIN ({_build_analysis_panel_sql("received_at < TIMESTAMPTZ '2023-07-01 00:00:00+00'")}) AS earlier
    USING ({PRODUCT_KEY_SQL})
WHERE earlier.passengers IS DISTINCT FROM later.passengers
   OR earlier.n_carriers <> later.n_carriers OR earlier.mkt_total_pax <> later.mkt_total_pax
   OR earlier.ua_aa_overlap <> later.ua_aa_overlap
"""
