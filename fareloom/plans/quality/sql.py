"""DuckDB reference queries for the data quality checks, used by tests to verify the Spark jobs."""

from fareloom.plans.panel.sql import ANALYSIS_PANEL_SQL

COVERAGE_GAPS_SQL = r"""
WITH schedule(dataset, last_year, quarters) AS (
    SELECT unnest(['coupon', 'market', 'ticket']), 2024, [1, 2, 3, 4]
    UNION ALL SELECT unnest(['segment', 'traffic']), 2024, [NULL]
    UNION ALL SELECT unnest(['p12', 'p52', 'p7', 'p1']), 2023, [NULL]
),
due AS (
    SELECT dataset, year, unnest(quarters) AS quarter
    FROM (SELECT *, unnest(generate_series(2019, last_year)) AS year FROM schedule)
)
SELECT due.dataset, concat_ws('_Q', due.year, due.quarter) AS period, count(fetch_id) AS n_fetches,
       count(*) FILTER (content[1:4] = 'PK\x03\x04'::BLOB) AS n_zips,
       CASE WHEN n_fetches = 0 THEN 'missing' WHEN n_zips = 0 THEN 'failed' ELSE 'present' END
           AS status
FROM due LEFT JOIN source_archives AS got
    ON got.dataset = due.dataset AND got.year = due.year
   AND (due.quarter IS NULL OR got.quarter = due.quarter)
WHERE due.year < 2024 OR coalesce(due.quarter, 0) <= 2
GROUP BY due.dataset, due.year, due.quarter
"""

FUEL_PRICE_CHECK_SQL = """
SELECT year, count(*) AS n_filings, count(price) AS n_priced, median(price) AS median_price,
       NOT coalesce(median_price > 0.5 AND median_price < 10, false) AS suspicious
FROM (
    SELECT year, tdomt_cost / nullif(tdomt_gallons, 0) AS ratio,
           if(isnan(ratio), NULL, ratio) AS price
    FROM fuel_filings
)
GROUP BY year
"""

FILTER_AUDIT_SQL = """
SELECT year, quarter, outcome, count(*) AS n_rows,
       coalesce(sum(passengers), 0)::BIGINT AS passengers,
       count(*) / sum(count(*)) OVER (PARTITION BY year, quarter) AS row_share
FROM (
    SELECT *, CASE
        WHEN (origin_country = 'US' AND dest_country = 'US') IS NOT TRUE THEN 'country'
        WHEN (market_fare BETWEEN 20 AND 5000) IS NOT TRUE OR isnan(market_fare) THEN 'fare'
        WHEN (passengers >= 1) IS NOT TRUE THEN 'passengers'
        WHEN bulk_fare IS DISTINCT FROM 0 THEN 'bulk'
        WHEN roundtrip IS DISTINCT FROM 1 THEN 'roundtrip'
        WHEN origin_city_market_id IS NULL OR dest_city_market_id IS NULL
          OR operating_carrier IS NULL OR num_changes IS NULL THEN 'null_key'
        ELSE 'kept' END AS outcome
    FROM survey_markets
)
GROUP BY year, quarter, outcome
"""

INTEGRITY_VIOLATIONS_SQL = """
WITH tickets AS (SELECT DISTINCT * FROM survey_tickets),
markets AS (SELECT DISTINCT itin_id, mkt_id FROM survey_markets),
trips AS (SELECT DISTINCT itin_id, mkt_id FROM survey_coupons),
copies AS (
    SELECT itin_id, count(*) - 1 AS surplus FROM survey_tickets GROUP BY itin_id
    UNION ALL SELECT itin_id, count(*) - 1 FROM survey_markets GROUP BY itin_id, mkt_id
    UNION ALL SELECT itin_id, count(*) - 1 FROM survey_coupons GROUP BY itin_id, seq_num
)
SELECT itin_id, problem, n::BIGINT AS n
FROM (
    SELECT DISTINCT itin_id, 'no_ticket' AS problem, 1 AS n
    FROM copies ANTI JOIN tickets USING (itin_id)
    UNION ALL SELECT itin_id, 'no_market', count(*)
              FROM (FROM trips EXCEPT FROM markets) GROUP BY 1
    UNION ALL SELECT itin_id, 'no_coupons', count(*)
              FROM (FROM markets EXCEPT FROM trips) GROUP BY 1
    UNION ALL SELECT itin_id, 'coupon_count', coupons - (
        SELECT count(DISTINCT seq_num) FROM survey_coupons AS c WHERE c.itin_id = tickets.itin_id
    ) FROM tickets
    UNION ALL SELECT itin_id, 'repeated', sum(surplus) FROM copies GROUP BY 1
)
WHERE n <> 0
"""

TRAFFIC_RECONCILIATION_SQL = """
WITH sampled AS (
    SELECT year, quarter, operating_carrier AS carrier, origin, dest,
           10 * coalesce(sum(passengers), 0)::BIGINT AS survey_pax
    FROM (SELECT DISTINCT * FROM survey_coupons) WHERE operating_carrier IS NOT NULL GROUP BY ALL
),
reported AS (
    SELECT year, quarter, unique_carrier AS carrier, origin, dest,
           coalesce(sum(passengers), 0)::BIGINT AS traffic_pax
    FROM traffic_segments WHERE service_class IN ('F', 'G') AND unique_carrier IS NOT NULL
    GROUP BY ALL
)
SELECT year, quarter, carrier, origin, dest, survey_pax, traffic_pax,
       CASE WHEN survey_pax IS NULL THEN 'traffic' WHEN traffic_pax IS NULL THEN 'survey'
            ELSE 'both' END AS found_in,
       survey_pax / nullif(traffic_pax, 0) AS ratio
FROM sampled FULL JOIN reported USING (year, quarter, carrier, origin, dest)
"""

PANEL_MATCH_RATES_SQL = f"""
SELECT year, quarter, op_carrier, count(*) AS n_products, sum(passengers)::BIGINT AS passengers,
       weighted_avg((seats IS NOT NULL)::INT, if(n_connections = 0, passengers, NULL))
           AS capacity_share,
       weighted_avg((fuel_cost_iv IS NOT NULL)::INT, passengers) AS fuel_cost_share
FROM ({ANALYSIS_PANEL_SQL}) GROUP BY ALL
"""
