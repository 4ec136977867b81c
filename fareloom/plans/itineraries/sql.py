"""DuckDB SQL reference queries used to test the Spark itinerary jobs."""

_DEDUPLICATED_CTES = """
WITH tickets AS (SELECT DISTINCT * FROM survey_tickets),
markets AS (SELECT DISTINCT * FROM survey_markets),
legs AS (SELECT DISTINCT * FROM survey_coupons)
"""

LINKED_COUPONS_SQL = f"""
{_DEDUPLICATED_CTES}
SELECT c.itin_id, c.seq_num, c.mkt_id, c.year, c.quarter, c.origin, c.dest, c.operating_carrier,
       m.origin AS market_origin, m.dest AS market_dest,
       if(isnan(m.market_fare), NULL, m.market_fare) AS market_fare,
       m.mkt_coupons::INT - 1 AS n_connections,
       if(isnan(t.itin_fare), NULL, t.itin_fare) AS itin_fare, t.roundtrip, t.dollar_cred,
       m.mkt_id IS NOT NULL AS has_market, t.itin_id IS NOT NULL AS has_ticket
FROM legs AS c
LEFT JOIN markets AS m ON m.itin_id = c.itin_id AND m.mkt_id = c.mkt_id
LEFT JOIN tickets AS t ON t.itin_id = c.itin_id
"""

CREDIBLE_MARKET_FARES_SQL = f"""
{_DEDUPLICATED_CTES},
eligible AS (
    FROM tickets
    WHERE dollar_cred = 1 AND bulk_fare = 0 AND itin_yield > 0 AND NOT isnan(itin_yield)
),
bounds AS (
    SELECT year, quarter, list_sort(list(itin_yield))[(count(*) + 99) // 100] AS lowest,
           list_sort(list(itin_yield))[(99 * count(*) + 99) // 100] AS highest
    FROM eligible GROUP BY year, quarter
)
SELECT m.mkt_id, m.itin_id, m.year, m.quarter, m.origin, m.dest, m.ticketing_carrier, m.passengers,
       if(isnan(m.market_fare), NULL, m.market_fare) AS market_fare, t.itin_yield
FROM eligible AS t JOIN bounds USING (year, quarter) JOIN markets AS m ON m.itin_id = t.itin_id
WHERE m.bulk_fare = 0 AND t.itin_yield BETWEEN lowest AND highest
"""

ITINERARY_ROUTINGS_SQL = f"""
{_DEDUPLICATED_CTES}
SELECT itin_id, mkt_id, count(*)::INT - 1 AS n_connections,
       string_agg(if(origin = last_dest, dest, origin || ':' || dest), ':' ORDER BY seq_num)
           AS routing,
       string_agg(coalesce(operating_carrier, '--'), ':' ORDER BY seq_num) AS carriers,
       if(count(*) FILTER (NOT isnan(distance)) = count(*), sum(distance), NULL) AS miles,
       coalesce(bool_or(seq_num - last_seq > 1 OR origin <> last_dest), false) AS has_gap
FROM (
    SELECT *, lag(dest) OVER trip AS last_dest, lag(seq_num::INT) OVER trip AS last_seq
    FROM legs WINDOW trip AS (PARTITION BY itin_id, mkt_id ORDER BY seq_num)
)
GROUP BY itin_id, mkt_id
"""

CONNECTING_TRAFFIC_SQL = f"""
{_DEDUPLICATED_CTES}
SELECT c.year, c.quarter, c.origin AS airport, c.ticketing_carrier,
       10 * sum(c.passengers)::BIGINT AS boardings,
       10 * sum(if(inbound.itin_id IS NULL, 0, c.passengers))::BIGINT AS connecting,
       connecting / boardings AS connecting_share
FROM legs AS c LEFT JOIN legs AS inbound
    ON inbound.itin_id = c.itin_id AND inbound.mkt_id = c.mkt_id
   AND inbound.seq_num::INT + 1 = c.seq_num AND inbound.dest = c.origin
WHERE c.passengers >= 1 AND c.ticketing_carrier IS NOT NULL
GROUP BY c.year, c.quarter, c.origin, c.ticketing_carrier
"""

CODESHARE_MATRIX_SQL = f"""
{_DEDUPLICATED_CTES},
pairs AS (
    SELECT year, operating_carrier, ticketing_carrier, sum(passengers)::BIGINT AS passengers
    FROM legs
    WHERE passengers >= 1 AND operating_carrier IS NOT NULL AND ticketing_carrier IS NOT NULL
    GROUP BY ALL
)
SELECT *, passengers / sum(passengers) OVER flown AS share_of_operator,
       passengers / sum(passengers) OVER sold AS share_of_seller,
       rank() OVER (flown ORDER BY passengers DESC, ticketing_carrier) = 1 AS is_main_seller
FROM pairs
WINDOW flown AS (PARTITION BY year, operating_carrier),
       sold AS (PARTITION BY year, ticketing_carrier)
"""
