"""DuckDB reference queries used by tests to verify the final output of the streaming jobs."""

from fareloom.plans.manifest.sql import LATEST_EVENTS_SQL
from fareloom.plans.panel.sql import (
    CAPACITY_PANEL_SQL,
    CAPACITY_ROWS_SQL,
    FARE_ROWS_SQL,
)

MANIFEST_STATE_SQL = f"""
SELECT url, log_id AS last_log_id, logged_at AS last_logged_at,
       event_kind = 'record' AND coalesce(events.sha256, '') <> '' AS is_cached,
       if(is_cached, events.sha256, NULL) AS sha256, n_events
FROM ({LATEST_EVENTS_SQL}) AS events
JOIN (SELECT url, count(DISTINCT log_id) AS n_events FROM manifest_log GROUP BY url) USING (url)
"""

MARKET_TOTALS_SQL = f"""
SELECT year, quarter, market_id, count(*) AS n_records, sum(passengers)::BIGINT AS passengers,
       sum(market_fare * passengers) / sum(passengers) AS avg_fare,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM ({FARE_ROWS_SQL})) GROUP BY ALL
"""

LIVE_CAPACITY_PANEL_SQL = f"""
FROM ({CAPACITY_PANEL_SQL})
JOIN (
    SELECT year, quarter, carrier, market_id, count(DISTINCT month)::INT AS n_months,
           count(*) FILTER (
               make_timestamp(epoch_us(filed_at)) >= make_date(year, month, 1) + INTERVAL 4 MONTH
           ) AS n_late,
           max(filed_at) AS last_filed_at
    FROM ({CAPACITY_ROWS_SQL}) GROUP BY ALL
) USING (year, quarter, carrier, market_id)
"""

OVERLAP_ALERTS_SQL = f"""
SELECT market_id, min(received_at) FILTER (op_carrier = 'UA') AS ua_first_at,
       min(received_at) FILTER (op_carrier = 'AA') AS aa_first_at,
       greatest(ua_first_at, aa_first_at) AS overlap_since
FROM ({FARE_ROWS_SQL}) GROUP BY market_id
HAVING ua_first_at IS NOT NULL AND aa_first_at IS NOT NULL
"""

TICKET_PAIRS_SQL = """
SELECT m.mkt_id, m.itin_id, m.year, m.quarter,
       if(isnan(m.market_fare), NULL, m.market_fare) AS market_fare,
       t.itin_id IS NOT NULL AS is_paired,
       if(isnan(t.itin_fare), NULL, t.itin_fare) AS itin_fare, t.dollar_cred,
       trunc((epoch_us(t.received_at) - epoch_us(m.received_at)) / 1e6)::BIGINT AS lag_seconds
FROM (SELECT DISTINCT * FROM survey_markets) AS m
LEFT JOIN (SELECT DISTINCT * FROM survey_tickets) AS t
    ON t.itin_id = m.itin_id
   AND abs(epoch_us(t.received_at) - epoch_us(m.received_at)) <= 30 * 86400e6
"""
