"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

from pyspark.sql.types import StructType

_FETCH_SCHEMA = """
    fetch_id bigint, url string, dataset string, year smallint, quarter tinyint,
    fetched_at timestamp, content_type string, content binary
"""

TABLE_SCHEMAS = {
    "survey_tickets": """
        itin_id bigint, coupons tinyint, year smallint, quarter tinyint, origin string,
        origin_city_market_id bigint, origin_state_abr string, roundtrip tinyint,
        on_line tinyint, dollar_cred tinyint, itin_yield double, reporting_carrier string,
        passengers int, itin_fare double, bulk_fare tinyint, distance double,
        miles_flown double, received_at timestamp
    """,
    "survey_markets": """
        mkt_id bigint, itin_id bigint, year smallint, quarter tinyint,
        origin string, origin_airport_id bigint, origin_city_market_id bigint,
        origin_country string, origin_state_abr string,
        dest string, dest_airport_id bigint, dest_city_market_id bigint,
        dest_country string, dest_state_abr string,
        ticketing_carrier string, operating_carrier string, passengers int, market_fare double,
        mkt_coupons tinyint, num_changes tinyint, roundtrip tinyint, bulk_fare tinyint,
        market_distance double, market_miles_flown double, nonstop_miles double,
        received_at timestamp
    """,
    "survey_coupons": """
        itin_id bigint, mkt_id bigint, seq_num tinyint, coupons tinyint,
        year smallint, quarter tinyint,
        origin string, origin_city_market_id bigint, origin_state_abr string, origin_wac smallint,
        dest string, dest_city_market_id bigint, dest_state_abr string, dest_wac smallint,
        trip_break string, coupon_type string, ticketing_carrier string, operating_carrier string,
        reporting_carrier string, passengers int, fare_class string, distance double,
        distance_group tinyint, gateway tinyint, received_at timestamp
    """,
    "traffic_segments": """
        year smallint, quarter tinyint, month tinyint, unique_carrier string, carrier_name string,
        origin string, origin_city_market_id bigint, dest string, dest_city_market_id bigint,
        aircraft_type string, service_class string, seats int, passengers int,
        departures_scheduled int, departures_performed int, freight double, mail double,
        payload double, distance double, ramp_to_ramp double, air_time double, filed_at timestamp
    """,
    "carrier_costs": """
        year smallint, quarter tinyint, unique_carrier string, carrier_name string,
        aircraft_type string, aircraft_group tinyint, carrier_group tinyint, flying_ops double,
        maintenance double, total_direct double, indirect_costs double, total_cost double,
        asm double, rpm double, fuel_cost double, fuel_qty double, salaries_mgmt double,
        salaries_flight double, trans_related double, filed_at timestamp
    """,
    "fuel_filings": """
        year smallint, month tinyint, unique_carrier string, unique_carrier_name string,
        carrier_group_new tinyint, filing_region string,
        tdomt_cost double, tdomt_gallons double, tdomt_cpc double,
        tint_cost double, tint_gallons double, tint_cpc double,
        sysdoms_cost double, sysdoms_gallons double, filed_at timestamp
    """,
    "source_archives": _FETCH_SCHEMA,
    "cost_archives": _FETCH_SCHEMA,
    "manifest_log": """
        log_id bigint, url string, event_kind string, local_path string, size_bytes bigint,
        sha256 string, logged_at timestamp
    """,
    "form_pages": "form_id bigint, url string, fetched_at timestamp, html string",
    "price_index_lines": "file_name string, line_no bigint, line_text string",
    "airports": """
        ident string, airport_type string, airport_name string, latitude_deg double,
        longitude_deg double, iso_country string, municipality string, iata_code string,
        airport_id bigint, city_market_id bigint, cbsa string
    """,
    "support_files": """
        file_name string, dataset string, vintage smallint, source_rank tinyint, content binary
    """,
}


def get_column_types(schema: str) -> dict[str, str]:
    """Map each column in a DDL schema to its SQL type, preserving column order."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
