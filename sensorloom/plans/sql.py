"""DuckDB fragments shared by the ``sql`` modules, which define reference queries for the tests.

The queries favour readability over performance and share no logic with the Spark code.
"""

from __future__ import annotations

GUID_PATTERN = "'[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'"
IS_PARTICLE_MESSAGE = "coalesce(plot_labels = '?g/m^3|PM1|PM2.5|PM10', false)"
IS_LISTED_SENSOR = """coalesce(regexp_matches(
    translate(sensor_name, 'ACEGHILOQRTUVY', 'aceghiloqrtuvy'),
    '^(air quality|air velocity|co2|light)'), false)"""


def parse_decimal(expr: str) -> str:
    """Return SQL that casts ``expr`` to a double if it is a plain decimal string."""
    return rf"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?') THEN ({expr})::DOUBLE END"


def parse_integer(
    expr: str, data_type: str = "INTEGER", pattern: str = "-?[0-9]+"
) -> str:
    """Return SQL that casts ``expr`` to ``data_type`` if it matches ``pattern`` and is in range."""
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN try_cast({expr} AS {data_type}) END"""


def parse_vendor_id(expr: str) -> str:
    """Return SQL that casts ``expr`` to a BIGINT if it consists of 1 to 18 digits."""
    return parse_integer(expr, "BIGINT", "[0-9]{1,18}")


def parse_timestamp(expr: str, separator: str = " ") -> str:
    """Return SQL that parses ``expr`` as a timestamp if it round-trips to the same string."""
    timestamp_format = f"'%Y-%m-%d{separator}%H:%M:%S'"
    parsed = f"try_strptime({expr}, {timestamp_format})"
    return f"""CASE WHEN strftime({parsed}, {timestamp_format}) = {expr} AND year({parsed}) > 0
        THEN {parsed} END"""


def split_packed_text(expr: str) -> str:
    """Return SQL that splits a delimited string into a list."""
    return f"string_split(replace(replace(coalesce({expr}, ''), '%2c', '|'), '%7c', '|'), '|')"


def strip_trailing_values(relation: str) -> str:
    """Return a subquery that strips the trailing value from the listed sensors' ``raw_data``."""
    return f"""(
    SELECT * REPLACE (
        CASE WHEN {IS_LISTED_SENSOR} THEN left(raw_data, greatest(length(raw_data) - 4, 0))
             ELSE raw_data END AS raw_data)
    FROM {relation})"""


def repair_air_quality(relation: str) -> str:
    """Return a subquery that pads and reorders the values of particle messages."""
    parts = "string_split(raw_data, '%7c')"
    return f"""(
    SELECT * REPLACE (
        CASE WHEN {IS_PARTICLE_MESSAGE} AND len({parts}) >= 3
             THEN '0%7c' || {parts}[3] || '%7c' || {parts}[1] || '%7c' || {parts}[2]
             ELSE raw_data END AS raw_data,
        CASE WHEN {IS_PARTICLE_MESSAGE} THEN '0|' || data_value ELSE data_value END AS data_value,
        CASE WHEN data_type = 'Micrograms|Micrograms|Micrograms' THEN data_type || '|Micrograms'
             ELSE data_type END AS data_type)
    FROM {relation})"""


def split(relation: str) -> str:
    """Return a subquery that explodes ``relation`` into one row per measurand."""
    return f"""(
    SELECT * EXCLUDE (raws, vals, types, plots, labels, place),
           (place - 1)::INTEGER AS measurand_pos,
           coalesce(raws[place], '') AS raw_data, coalesce(vals[place], '') AS data_value,
           coalesce(types[place], '') AS data_type, coalesce(plots[place], '') AS plot_value,
           coalesce(labels[place], '') AS plot_label
    FROM (
        SELECT *, unnest(generate_series(
            1, greatest(len(raws), len(vals), len(types), len(plots), len(labels)))) AS place
        FROM (
            SELECT * EXCLUDE (raw_data, data_value, data_type, plot_values, plot_labels),
                   {split_packed_text("raw_data")} AS raws, {split_packed_text("data_value")} AS vals,
                   {split_packed_text("data_type")} AS types, {split_packed_text("plot_values")} AS plots,
                   {split_packed_text("plot_labels")} AS labels
            FROM {relation})))"""


def to_stored_readings(measurands: str, pending_change_expr: str) -> str:
    """Return a query that formats measurand rows as they are read back from the star store."""
    return f"""
    SELECT lower(data_message_guid) AS data_message_guid, measurand_pos,
           {normalise_name("sensor_name")} AS sensor_key, {normalise_name("left(data_type, 20)")} AS type_key,
           {normalise_name("left(plot_label, 20)")} AS label_key, message_date,
           left(raw_data, 10) AS raw_data, left(data_value, 10) AS data_value,
           left(plot_value, 10) AS plot_value, signal_strength, battery_level,
           {pending_change_expr} AS pending_change, voltage
    FROM {measurands}"""


def normalise_name(expr: str) -> str:
    """Return SQL that lowercases ``expr`` and trims leading and trailing spaces."""
    return f"lower(trim({expr}, ' '))"


def documents(table: str) -> str:
    """Return a subquery that parses ``payload`` into ``doc``, or null if it is not a JSON object.

    DuckDB only accepts double-quoted JSON strings, so each single-quoted string is requoted first.
    """
    return rf"""(
    SELECT * EXCLUDE (requoted),
           CASE WHEN json_type(try_cast(requoted AS JSON)) = 'OBJECT' THEN requoted::JSON END AS doc
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE array_to_string(list_transform(
            regexp_extract_all(payload, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|.$$),
            lambda token: CASE WHEN token LIKE $$'%'$$
                THEN '"' || replace(regexp_replace(token[2:-2], '\\?"', '\\"', 'g'), $$\'$$, $$'$$)
                    || '"'
                ELSE token END), '') END AS requoted
        FROM {table}))"""


def connected_components_ctes(pairs_query: str) -> str:
    """Return CTEs ending in ``grouped``, which labels each (member, link) with its component id."""
    return f"""
    WITH RECURSIVE pairs(member, link) AS ({pairs_query}),
    neighbours AS (
        SELECT DISTINCT a.member, b.member AS other FROM pairs a JOIN pairs b USING (link)),
    reach(member, other) AS (
        FROM neighbours
        UNION SELECT r.member, n.other FROM reach r JOIN neighbours n ON n.member = r.other),
    grouped AS (
        FROM pairs
        JOIN (SELECT member, min(other) AS group_id FROM reach GROUP BY 1) USING (member))"""


STRICT_FLAG = "CASE pending_change WHEN 'True' THEN true WHEN 'False' THEN false END"

NOT_STORED = "lower(data_message_guid) NOT IN (SELECT lower(r.data_message_guid) FROM readings r)"

PARSED_POLLS = f"""(
    SELECT *, {parse_timestamp("poll_time_stamp", "T")} AS poll_time,
           CASE WHEN isfinite(var_value) THEN var_value END AS value
    FROM weather_polls)"""

VALID_POLLS = f"(FROM {PARSED_POLLS} WHERE poll_time IS NOT NULL AND value IS NOT NULL)"

SITE_POLLS = (
    f"(FROM {VALID_POLLS} WHERE device_guid = '5E1F0C7A9B3D4E26A8C4D07B61F3E952')"
)

NUMERIC_VALUES = f"""(
    FROM (
        SELECT *, {parse_decimal("plot_value")} AS value
        FROM readings JOIN plot_labels USING (plot_label_id))
    WHERE value IS NOT NULL)"""

DISTINCT_VALUES = f"""(
    SELECT * EXCLUDE (reading_id), min(reading_id) AS reading_id
    FROM {NUMERIC_VALUES} GROUP BY ALL)"""

MATCHED_STATUS = """(
    SELECT reading_id, data_message_guid, sensor_id, message_date, battery_level, pending_change,
           CASE WHEN isfinite(signal_strength) THEN signal_strength END AS signal_strength,
           CASE WHEN isfinite(voltage) THEN voltage END AS voltage
    FROM reading_status JOIN readings USING (reading_id, data_message_guid))"""
