"""DuckDB reference queries for shares and instruments, used by tests to validate the Spark jobs."""

from fareloom.plans.markets.sql import MARKET_SIZES_SQL
from fareloom.plans.panel.sql import FARE_PANEL_SQL, FARE_ROWS_SQL, PRODUCT_KEY_SQL

TICKETING_PRODUCTS_SQL = """
SELECT year, quarter, origin, dest, ticketing_carrier, mkt_coupons::INT - 1 AS n_connections,
       10 * sum(passengers)::BIGINT AS quantity,
       sum(market_fare * passengers) / sum(passengers) AS price,
       max(nonstop_miles) FILTER (NOT isnan(nonstop_miles)) AS nonstop_miles
FROM survey_markets
WHERE origin_country IN ('US', 'PR', 'VI') AND dest_country IN ('US', 'PR', 'VI')
  AND bulk_fare = 0 AND passengers >= 1 AND NOT isnan(market_fare)
  AND ticketing_carrier IS NOT NULL AND mkt_coupons IS NOT NULL
GROUP BY ALL
"""

DEMAND_SHARES_SQL = f"""
SELECT *, CASE WHEN outside_share > 0 THEN ln(share) - ln(outside_share) END AS mean_utility
FROM (
    SELECT {PRODUCT_KEY_SQL}, 10 * passengers AS quantity, quantity / market_size AS share,
           1 - sum(share) OVER market AS outside_share,
           passengers / sum(passengers) OVER market AS within_share
    FROM ({FARE_PANEL_SQL}) JOIN ({MARKET_SIZES_SQL}) USING (year, market_id)
    WHERE market_size > 0 WINDOW market AS (PARTITION BY year, quarter, market_id)
)
"""

DIVERSION_RATIOS_SQL = f"""
WITH products AS (
    FROM ({DEMAND_SHARES_SQL}) JOIN ({FARE_PANEL_SQL}) USING ({PRODUCT_KEY_SQL})
    WHERE op_carrier IN ('UA', 'AA') AND outside_share > 0
)
SELECT year, quarter, market_id, a.op_carrier, a.n_connections, a.avg_fare,
       sum(b.share / (1 - a.share)) AS to_partner, a.outside_share / (1 - a.share) AS to_outside,
       sum(b.avg_fare * b.share / (1 - a.share)) AS recaptured_fare
FROM products AS a JOIN products AS b USING (year, quarter, market_id)
WHERE a.op_carrier <> b.op_carrier GROUP BY ALL
"""

RIVAL_INSTRUMENTS_SQL = f"""
WITH products AS ({FARE_PANEL_SQL}),
pairs AS (
    SELECT year, quarter, market_id, a.op_carrier, a.n_connections,
           a.op_carrier <> b.op_carrier AS rival,
           NOT rival AND a.n_connections <> b.n_connections AS own,
           b.n_connections = 0 AS nonstop, b.is_lcc, b.mkt_miles,
           abs(a.mkt_miles - b.mkt_miles) AS gap
    FROM products AS a JOIN products AS b USING (year, quarter, market_id)
)
SELECT {PRODUCT_KEY_SQL}, count(*) FILTER (own) AS n_own_other, count(*) FILTER (rival) AS n_rival,
       count(*) FILTER (rival AND nonstop) AS n_rival_nonstop,
       count(*) FILTER (rival AND is_lcc = 1) AS n_rival_lcc,
       coalesce(sum(mkt_miles) FILTER (own), 0) AS own_other_miles,
       coalesce(sum(mkt_miles) FILTER (rival), 0) AS rival_miles,
       min(gap) FILTER (rival) AS nearest_rival_gap
FROM pairs GROUP BY ALL
"""

OTHER_MARKET_FARES_SQL = f"""
WITH markets AS (
    SELECT year, quarter, market_id, op_carrier, [origin_mkt_id, dest_mkt_id] AS cities,
           sum(passengers) AS pax, sum(market_fare * passengers) AS revenue
    FROM ({FARE_ROWS_SQL}) GROUP BY ALL
)
SELECT a.year, a.quarter, a.market_id, a.op_carrier, a.revenue / a.pax AS own_fare,
       count(b.pax) AS n_other_markets, coalesce(sum(b.pax), 0)::BIGINT AS other_pax,
       sum(b.revenue) / sum(b.pax) AS other_fare
FROM markets AS a LEFT JOIN markets AS b
    ON a.year = b.year AND a.quarter = b.quarter AND a.op_carrier = b.op_carrier
   AND NOT list_has_any(a.cities, b.cities)
GROUP BY ALL
"""

COST_SHIFTERS_SQL = f"""
WITH costs AS (
    SELECT unique_carrier, year::INT * 4 + quarter AS filed,
           sum(total_cost) / sum(asm) AS cost_per_asm,
           sum(fuel_cost) / sum(asm) AS fuel_cost_per_asm
    FROM carrier_costs WHERE asm > 0 AND NOT isnan(asm + total_cost + fuel_cost) GROUP BY ALL
)
SELECT {PRODUCT_KEY_SQL}, period - filed AS quarters_old, cost_per_asm, fuel_cost_per_asm,
       cost_per_asm * mkt_distance AS seat_cost
FROM (SELECT *, year::INT * 4 + quarter AS period FROM ({FARE_PANEL_SQL}))
ASOF LEFT JOIN costs ON op_carrier = unique_carrier AND period >= filed
"""

ROUTE_FUEL_COST_SQL = f"""
WITH months AS (
    SELECT unique_carrier AS op_carrier, year, (month + 2) // 3 AS quarter,
           sum(tdomt_cost) / sum(tdomt_gallons) AS price
    FROM fuel_filings WHERE tdomt_gallons > 0 AND NOT isnan(tdomt_cost + tdomt_gallons)
    GROUP BY unique_carrier, year, month
)
SELECT {PRODUCT_KEY_SQL}, count(price)::INT AS n_months, avg(price) AS carrier_fuel_price,
       avg(price) * mkt_distance AS carrier_fuel_iv
FROM ({FARE_PANEL_SQL}) LEFT JOIN months USING (year, quarter, op_carrier)
GROUP BY {PRODUCT_KEY_SQL}, mkt_distance
"""
