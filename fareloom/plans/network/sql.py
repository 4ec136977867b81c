"""DuckDB reference queries that the tests use to validate the Spark network jobs."""

from fareloom.plans.markets.sql import HAVERSINE_MILES_SQL
from fareloom.plans.panel.sql import CAPACITY_PANEL_SQL, FARE_PANEL_SQL
from fareloom.plans.supporting.sql import AIRCRAFT_TYPES_SQL

AIRCRAFT_CAPACITY_SQL = f"""
WITH fleets AS (
    SELECT year, unique_carrier AS carrier, aircraft_type,
           coalesce(sum(seats), 0)::BIGINT AS seats,
           coalesce(sum(departures_performed), 0)::BIGINT AS departures
    FROM traffic_segments WHERE service_class IN ('F', 'G') AND unique_carrier IS NOT NULL
    GROUP BY ALL
),
names AS ({AIRCRAFT_TYPES_SQL})
SELECT year, carrier, aircraft_type,
       (SELECT min(description) FROM names WHERE code = aircraft_type) AS description,
       seats, departures, seats / nullif(departures, 0) AS seats_per_departure,
       seats / nullif(sum(seats) OVER (PARTITION BY year, carrier), 0) AS seat_share
FROM fleets
"""

AIRPORT_PRESENCE_SQL = """
WITH flown AS (
    SELECT year, quarter, origin AS airport, unique_carrier AS carrier, dest, seats
    FROM traffic_segments
    WHERE service_class IN ('F', 'G') AND unique_carrier IS NOT NULL
      AND seats > 0 AND departures_performed > 0
),
everyone AS (
    SELECT year, quarter, airport, count(DISTINCT dest) AS all_dests, sum(seats) AS all_seats
    FROM flown GROUP BY ALL
),
carriers AS (
    SELECT year, quarter, airport, carrier, count(DISTINCT dest) AS n_destinations,
           sum(seats)::BIGINT AS seats
    FROM flown GROUP BY ALL
)
SELECT carriers.*, n_destinations / all_dests AS destination_share, seats / all_seats AS seat_share,
       (rank() OVER (PARTITION BY year, quarter, airport ORDER BY seats DESC))::INT AS seat_rank
FROM carriers JOIN everyone USING (year, quarter, airport)
"""

SERVICE_SPELLS_SQL = f"""
WITH panel AS (SELECT *, year::INT * 4 + quarter AS period FROM ({CAPACITY_PANEL_SQL})),
marked AS (
    SELECT *, lag(period) OVER (PARTITION BY carrier, market_id ORDER BY period)
              IS DISTINCT FROM period - 1 AS starts
    FROM panel WHERE dep_performed > 0
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY carrier, market_id ORDER BY period) AS spell
    FROM marked
)
SELECT carrier, market_id, arg_min(year, period) AS start_year,
       arg_min(quarter, period) AS start_quarter, count(*)::INT AS n_quarters,
       sum(seats)::BIGINT AS seats, min(period) > (SELECT min(period) FROM panel) AS is_entry,
       max(period) < (SELECT max(period) FROM panel) AS is_exit
FROM numbered GROUP BY carrier, market_id, spell
"""

CONNECTING_FREQUENCY_SQL = f"""
WITH legs AS (FROM ({CAPACITY_PANEL_SQL}) WHERE dep_performed > 0),
connections AS (
    SELECT year, quarter, carrier AS op_carrier, a.origin_mkt_id, b.dest_mkt_id,
           a.dest_mkt_id AS via, least(a.dep_performed, b.dep_performed) AS departures
    FROM legs AS a JOIN legs AS b USING (year, quarter, carrier)
    WHERE a.dest_mkt_id = b.origin_mkt_id AND via NOT IN (a.origin_mkt_id, b.dest_mkt_id)
)
SELECT year, quarter, market_id, op_carrier, count(via) AS n_via,
       coalesce(sum(departures), 0) / 13 AS weekly_freq,
       first(via ORDER BY departures DESC, via) AS best_via
FROM ({FARE_PANEL_SQL})
LEFT JOIN connections USING (year, quarter, op_carrier, origin_mkt_id, dest_mkt_id)
WHERE n_connections = 1 GROUP BY ALL
"""

CARRIER_MIN_LEGS_SQL = f"""
WITH RECURSIVE legs AS (
    SELECT DISTINCT year, carrier, origin_mkt_id, dest_mkt_id FROM ({CAPACITY_PANEL_SQL})
    WHERE dep_performed > 0 AND origin_mkt_id <> dest_mkt_id
),
paths(year, carrier, origin_mkt_id, dest_mkt_id, min_legs)
USING KEY (year, carrier, origin_mkt_id, dest_mkt_id) AS (
    SELECT *, 1 FROM legs
    UNION ALL
    SELECT DISTINCT longer.* FROM (
        SELECT year, carrier, paths.origin_mkt_id, legs.dest_mkt_id, min_legs + 1
        FROM paths JOIN legs USING (year, carrier)
        WHERE legs.origin_mkt_id = paths.dest_mkt_id AND legs.dest_mkt_id <> paths.origin_mkt_id
    ) AS longer
    ANTI JOIN recurring.paths USING (year, carrier, origin_mkt_id, dest_mkt_id)
)
FROM paths
"""

AIRPORT_CATCHMENTS_SQL = f"""
WITH RECURSIVE places AS (
    SELECT DISTINCT ON (iata_code) iata_code, city_market_id,
           if(isnan(latitude_deg), NULL, latitude_deg) AS lat,
           if(isnan(longitude_deg), NULL, longitude_deg) AS lon
    FROM airports WHERE iata_code IS NOT NULL ORDER BY ident
),
links AS MATERIALIZED (
    SELECT a.iata_code AS here, b.iata_code AS there
    FROM places AS a JOIN places AS b
        ON a.city_market_id = b.city_market_id OR {HAVERSINE_MILES_SQL} <= 50
),
reach(iata_code, reached) AS (
    SELECT iata_code, iata_code FROM places
    UNION SELECT iata_code, there FROM reach JOIN links ON here = reached
),
members AS (
    SELECT iata_code, min(reached) AS catchment, count(*) AS n_airports,
           (SELECT coalesce(sum(passengers), 0)::BIGINT
            FROM survey_markets WHERE origin = iata_code) AS passengers
    FROM reach GROUP BY iata_code
)
SELECT *, (sum(passengers) OVER (PARTITION BY catchment))::BIGINT AS catchment_passengers
FROM members
"""
