"""DuckDB reference queries for the supporting tables, used by tests to validate the Spark jobs."""

# Decode a file's bytes as Latin-1 text.
FILE_TEXT_SQL = """
array_to_string(
    list_transform(regexp_extract_all(hex(content), '..'), lambda b: chr(('0x' || b)::INT)), ''
)
"""


def _lines_sql(files_sql: str) -> str:
    """Build SQL that splits the files selected from ``support_files`` into numbered lines."""
    return f"""
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_name, dataset, vintage,
               string_split(replace({FILE_TEXT_SQL}, chr(13), ''), chr(10)) AS lines
        FROM ({files_sql})
    )
    """


def _records_sql(files_sql: str, header_line: int = 1) -> str:
    """Build SQL that returns each record's ``cells`` with its file's trimmed, uppercase ``header``."""
    return f"""
    WITH lines AS ({_lines_sql(files_sql)}),
    separators AS (
        SELECT file_name, if(contains(line, ','), ',', chr(9)) AS sep
        FROM lines WHERE line_no = {header_line}
    ),
    split AS (
        SELECT file_name, dataset, vintage, line_no, list_transform(
            regexp_extract_all(line || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)' || sep, 1),
            lambda c: nullif(if(c LIKE '"%', replace(c[2:-2], '""', '"'), c), '')
        ) AS cells
        FROM lines JOIN separators USING (file_name) WHERE line <> ''
    )
    SELECT r.*, list_transform(h.cells, lambda c: upper(trim(c))) AS header
    FROM split r JOIN split h ON h.file_name = r.file_name AND h.line_no = {header_line}
    WHERE r.line_no > {header_line}
    """


def _cell_sql(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


def _dated_values_sql(file_names_sql: str) -> str:
    return rf"""
    SELECT replace(file_name, '.txt', '') AS series_id, TRY_CAST(fields[1] AS DATE) AS price_date,
           TRY_CAST(fields[2] AS DOUBLE) AS value
    FROM (
        SELECT file_name, regexp_extract_all(line, '\S+') AS fields
        FROM ({_lines_sql(f"FROM support_files WHERE file_name IN ({file_names_sql})")})
    )
    WHERE regexp_full_match(fields[1], '\d\d\d\d-\d\d-\d\d') AND price_date IS NOT NULL
    """


def _population(start_year: int, end_year: int) -> str:
    vintages_sql = f"""
    FROM support_files
    WHERE dataset = 'population' AND content IS NOT NULL AND vintage BETWEEN 2019 AND {end_year}
    QUALIFY row_number() OVER (PARTITION BY vintage = 2019 ORDER BY vintage DESC, file_name) = 1
    """
    return rf"""
    SELECT cbsa_code, cbsa_name, TRY_CAST(heading[12:] AS SMALLINT) AS year,
           TRY_CAST(figure AS BIGINT) AS population
    FROM (
        SELECT vintage, {_cell_sql("CBSA")} AS cbsa_code, {_cell_sql("NAME")} AS cbsa_name,
               unnest(header) AS heading, unnest(cells) AS figure
        FROM ({_records_sql(vintages_sql)})
        WHERE {_cell_sql("LSAD")} IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
    )
    WHERE regexp_full_match(heading, 'POPESTIMATE\d+') AND year BETWEEN {start_year} AND {end_year}
      AND (year < 2020) = (vintage = 2019)
    """


def _energy_prices_sql(start_year: int, end_year: int) -> str:
    return f"""
    SELECT *, year(price_date)::SMALLINT AS year, month(price_date)::TINYINT AS month,
           quarter(price_date)::TINYINT AS quarter
    FROM ({_dated_values_sql("'WJFUELUSGULF.txt', 'DCOILBRENTEU.txt'")})
    WHERE year(price_date) BETWEEN {start_year} AND {end_year}
    """


def _lookups_sql(datasets_sql: str) -> str:
    sources_sql = f"""
    FROM support_files WHERE dataset IN ({datasets_sql}) AND content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY source_rank, file_name) = 1
    """
    return f"""
    SELECT dataset AS lookup_name, {_cell_sql("CODE")} AS code, {_cell_sql("DESCRIPTION")} AS description
    FROM ({_records_sql(sources_sql)})
    """


FLAT_FILE_OBSERVATIONS_SQL = r"""
SELECT fields[1] AS series_id, TRY_CAST(fields[2] AS SMALLINT) AS year,
       TRY_CAST(fields[3][2:] AS TINYINT) AS month, TRY_CAST(fields[4] AS DOUBLE) AS value
FROM (
    SELECT regexp_extract_all(line_text, '\S+') AS fields FROM price_index_lines WHERE line_no <> 1
)
WHERE series_id IN ('CUUR0000SA0', 'CUSR0000SA0', 'CUSR0000SETG01')
  AND regexp_full_match(fields[2], '\d+') AND regexp_full_match(fields[3], 'M\d+')
  AND month BETWEEN 1 AND 12 AND isfinite(value)
"""


def _price_indexes_sql(start_year: int, end_year: int) -> str:
    return f"""
    SELECT year::SMALLINT AS year, month::TINYINT AS month,
           (avg(value) FILTER (series_id = 'CPIAUCSL'))::FLOAT AS cpi_all_items_fred,
           (avg(value) FILTER (series_id = 'CUUR0000SA0'))::FLOAT AS cpi_all_items,
           (avg(value) FILTER (series_id = 'CUSR0000SA0'))::FLOAT AS cpi_all_items_sa,
           (avg(value) FILTER (series_id = 'CUSR0000SETG01'))::FLOAT AS cpi_air_transport
    FROM (
        {FLAT_FILE_OBSERVATIONS_SQL}
        UNION ALL
        SELECT series_id, year(price_date), month(price_date), value
        FROM ({_dated_values_sql("'CPIAUCSL.txt'")})
    )
    WHERE year BETWEEN {start_year} AND {end_year} GROUP BY year, month
    """


AIRPORT_COORDINATES_SQL = """
SELECT ident AS icao, airport_name, latitude_deg AS lat, longitude_deg AS lon,
       municipality AS city, iata_code AS iata
FROM airports
WHERE airport_type IN ('large_airport', 'medium_airport') AND iso_country = 'US'
  AND iata_code IS NOT NULL AND NOT isnan(latitude_deg) AND NOT isnan(longitude_deg)
"""

FUEL_QUARTERLY_SQL = f"""
SELECT year(day)::SMALLINT AS year, quarter(day)::TINYINT AS quarter, avg(price) AS jet_fuel_qtr_avg
FROM (
    SELECT TRY_CAST(cells[1] AS DATE) AS day, TRY_CAST(cells[2] AS DOUBLE) AS price
    FROM ({_records_sql("FROM support_files WHERE file_name = 'jet_fuel_weekly.csv'", 3)})
)
WHERE day IS NOT NULL AND isfinite(price) GROUP BY ALL
"""

METRO_POPULATION_SQL = rf"""
SELECT TRY_CAST(code AS INT) AS cbsa, name,
       TRY_CAST(regexp_extract(heading, '\d\d\d\d') AS SMALLINT) AS year,
       TRY_CAST(figure AS BIGINT) AS population
FROM (
    SELECT {_cell_sql("CBSA")} AS code, {_cell_sql("NAME")} AS name,
           unnest(header) AS heading, unnest(cells) AS figure
    FROM ({_records_sql("FROM support_files WHERE file_name = 'metro_pop.csv'")})
    WHERE {_cell_sql("LSAD")} = 'M1'
)
WHERE heading LIKE 'POPESTIMATE%' AND population IS NOT NULL
"""

POPULATION_VINTAGES_SQL = _population(2010, 2024)

ENERGY_PRICES_SQL = _energy_prices_sql(2010, 2024)

CPI_MONTHLY_SQL = _price_indexes_sql(2010, 2024)

CODE_LOOKUPS_SQL = _lookups_sql("'airport_id', 'city_market_id', 'carrier', 'state'")

AIRCRAFT_TYPES_SQL = (
    f"""SELECT code, description FROM ({_lookups_sql("'aircraft_type'")})"""
)

_LATEST_DELINEATION_SQL = """
FROM support_files WHERE dataset = 'delineation' AND octet_length(content) >= 10000
ORDER BY vintage DESC NULLS LAST, file_name LIMIT 1
"""

METRO_DELINEATION_SQL = f"""
SELECT {_cell_sql("CBSA CODE")} AS cbsa_code,
       {_cell_sql("METROPOLITAN DIVISION CODE")} AS metropolitan_division_code,
       {_cell_sql("CBSA TITLE")} AS cbsa_title,
       {_cell_sql("METROPOLITAN/MICROPOLITAN STATISTICAL AREA")}
           AS metropolitan_micropolitan_statistical_area,
       {_cell_sql("COUNTY/COUNTY EQUIVALENT")} AS county_county_equivalent,
       {_cell_sql("STATE NAME")} AS state_name,
       {_cell_sql("FIPS STATE CODE")} AS fips_state_code,
       {_cell_sql("FIPS COUNTY CODE")} AS fips_county_code,
       {_cell_sql("CENTRAL-OUTLYING COUNTY")} AS central_outlying_county
FROM ({_records_sql(_LATEST_DELINEATION_SQL, 3)})
WHERE cells[1] NOT LIKE 'Source%' AND cells[1] NOT LIKE 'Notes%'
"""

SUPPORTING_REPORT_SQL = f"""
WITH prices AS ({_energy_prices_sql(2019, 2022)}), codes AS ({CODE_LOOKUPS_SQL})
SELECT *, n_rows > 0 AS ok
FROM (
    SELECT 'msa_population', 'msa', count(*) FROM ({_population(2019, 2022)})
    UNION ALL SELECT 'energy_prices_full', 'fuel', count(*) FROM prices
    UNION ALL SELECT 'jet_fuel_prices', 'fuel', count(*) FROM prices WHERE series_id LIKE 'WJ%'
    UNION ALL SELECT name, 'airport', (SELECT count(*) FROM codes WHERE lookup_name = name)
              FROM unnest(['airport_id', 'city_market_id', 'carrier', 'state']) AS lookups(name)
    UNION ALL SELECT 'aircraft_type_lookup', 'aircraft', count(*) FROM ({AIRCRAFT_TYPES_SQL})
    UNION ALL SELECT 'cpi', 'cpi', count(*) FROM ({_price_indexes_sql(2019, 2022)})
    UNION ALL SELECT 'cbsa_delineation', 'cbsa', count(*) FROM ({METRO_DELINEATION_SQL})
) AS report(output_name, dataset, n_rows)
"""
