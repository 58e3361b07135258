"""DuckDB reference queries that compute the expected results for the webhook job tests."""

from __future__ import annotations

from sensorloom.plans import sql

USABLE_POSTS = f"""(
    FROM {sql.documents("webhook_posts")}
    WHERE json_type(doc, 'gatewayMessage') = 'OBJECT'
        AND json_type(doc, 'sensorMessages') = 'ARRAY')"""

_RAW_MESSAGES = f"""(
    SELECT post_id, received_at, gateway_id, (place - 1)::INTEGER AS message_pos,
           m->>'sensorID' AS vendor_sensor_id, m->>'sensorName' AS sensor_name,
           m->>'applicationID' AS application_id, m->>'networkID' AS network_id,
           m->>'dataMessageGUID' AS data_message_guid, m->>'state' AS sensor_state,
           m->>'messageDate' AS message_date, m->>'rawData' AS raw_data,
           m->>'dataType' AS data_type, m->>'dataValue' AS data_value,
           m->>'plotValues' AS plot_values, m->>'plotLabels' AS plot_labels,
           m->>'batteryLevel' AS battery_level, m->>'signalStrength' AS signal_strength,
           m->>'pendingChange' AS pending_change, m->>'voltage' AS voltage
    FROM (
        SELECT * EXCLUDE (messages), unnest(messages) AS m,
               generate_subscripts(messages, 1) AS place
        FROM (
            SELECT post_id, received_at, doc->>'$.gatewayMessage.gatewayID' AS gateway_id,
                   json_extract(doc, '$.sensorMessages[*]') AS messages
            FROM {USABLE_POSTS})))"""

TYPED_MESSAGES = f"""(
    SELECT * REPLACE (
        {sql.parse_vendor_id("vendor_sensor_id")} AS vendor_sensor_id,
        {sql.parse_vendor_id("application_id")} AS application_id,
        {sql.parse_timestamp("message_date")} AS message_date,
        {sql.parse_integer("sensor_state")} AS sensor_state, {sql.parse_integer("battery_level")} AS battery_level,
        {sql.parse_decimal("signal_strength")} AS signal_strength, {sql.parse_decimal("voltage")} AS voltage,
        {sql.STRICT_FLAG} AS pending_change)
    FROM {_RAW_MESSAGES})"""

IS_FIRST_OCCURRENCE = """row_number() OVER (
    PARTITION BY lower(data_message_guid) ORDER BY received_at, post_id, message_pos) = 1"""

RAW_SENSOR_MESSAGES = f"SELECT * EXCLUDE (received_at, gateway_id) FROM {_RAW_MESSAGES}"

POST_VALIDATION_RESULTS = f"""
    WITH kept AS (
        SELECT post_id, count(*) AS kept_count,
               bool_or(regexp_full_match(data_message_guid, {sql.GUID_PATTERN}) IS NOT TRUE)
                   AS bad_guid,
               bool_or(message_date IS NULL) AS bad_date, bool_or(sensor_name IS NULL) AS no_name,
               bool_or(application_id IS NULL) AS bad_application
        FROM {TYPED_MESSAGES} WHERE network_id = '4100' GROUP BY post_id),
    shapes AS (
        SELECT post_id, json_array_length(doc, 'sensorMessages') AS messages,
               CASE WHEN doc IS NULL THEN 'not_json'
                    WHEN json_type(doc, 'gatewayMessage') IS DISTINCT FROM 'OBJECT'
                        THEN 'no_gateway'
                    WHEN json_type(doc, 'sensorMessages') IS DISTINCT FROM 'ARRAY'
                        THEN 'no_messages'
               END AS fault
        FROM {sql.documents("webhook_posts")})
    SELECT post_id,
           CASE WHEN fault IS NOT NULL THEN fault WHEN bad_guid THEN 'bad_guid'
                WHEN bad_date THEN 'bad_date' WHEN no_name THEN 'no_name'
                WHEN bad_application THEN 'bad_application' ELSE 'ok' END AS verdict,
           (CASE WHEN fault IS NULL THEN messages END)::INTEGER AS message_count,
           (CASE WHEN fault IS NULL THEN coalesce(kept_count, 0) END)::INTEGER AS kept_count
    FROM shapes LEFT JOIN kept USING (post_id)"""

ACCEPTED_MESSAGES = f"""(
    FROM {TYPED_MESSAGES}
    WHERE network_id = '4100' AND {sql.NOT_STORED}
      AND post_id IN (SELECT post_id FROM ({POST_VALIDATION_RESULTS}) WHERE verdict = 'ok')
    QUALIFY {IS_FIRST_OCCURRENCE})"""

INGESTED_READINGS = sql.to_stored_readings(
    sql.split(sql.repair_air_quality(sql.strip_trailing_values(ACCEPTED_MESSAGES))),
    "pending_change",
)

POST_CELLS = f"""
    WITH posts AS (
        SELECT post_id, doc->'gatewayMessage' AS gateway,
               json_extract(doc, '$.sensorMessages[*]') AS messages
        FROM {USABLE_POSTS}),
    parts AS (
        SELECT post_id, 'gatewayMessage' AS prefix, gateway AS part,
               ['gatewayID', 'gatewayName', 'accountID', 'networkID', 'messageType', 'power',
                'batteryLevel', 'date', 'count', 'signalStrength', 'pendingChange'] AS fields
        FROM posts
        UNION ALL
        SELECT post_id,
               concat_ws('_', 'sensorMessages', nullif(generate_subscripts(messages, 1) - 1, 0)),
               unnest(messages),
               ['sensorID', 'sensorName', 'applicationID', 'networkID', 'dataMessageGUID', 'state',
                'messageDate', 'rawData', 'dataType', 'dataValue', 'plotValues', 'plotLabels',
                'batteryLevel', 'signalStrength', 'pendingChange', 'voltage']
        FROM posts)
    SELECT post_id, prefix || '_' || field AS column_name, part->>field AS cell_value
    FROM (SELECT *, unnest(fields) AS field FROM parts)
    WHERE cell_value IS NOT NULL"""

GATEWAY_LOG = f"""
    SELECT post_id, {sql.parse_integer("(g->>'gatewayID')", "BIGINT")} AS gateway_id,
           g->>'gatewayName' AS gateway_name,
           {sql.parse_integer("(g->>'accountID')", "BIGINT")} AS account_id,
           {sql.parse_integer("(g->>'networkID')", "BIGINT")} AS network_id,
           {sql.parse_integer("(g->>'messageType')")} AS message_type,
           {sql.parse_integer("(g->>'power')")} AS power,
           {sql.parse_integer("(g->>'batteryLevel')")} AS battery_level,
           {sql.parse_timestamp("(g->>'date')")} AS gateway_date,
           {sql.parse_integer("(g->>'count')")} AS announced_count,
           {sql.parse_integer("(g->>'signalStrength')")} AS signal_strength,
           CASE g->>'pendingChange' WHEN 'True' THEN true WHEN 'False' THEN false END
               AS pending_change,
           message_count, message_count = announced_count AS count_matches
    FROM (
        SELECT post_id, doc->'gatewayMessage' AS g,
               json_array_length(doc, 'sensorMessages')::INTEGER AS message_count
        FROM {USABLE_POSTS})"""

DAILY_DELIVERY_LAGS = f"""
    SELECT gateway_id, received_at::DATE AS received_day, count(*) AS messages,
           count(*) FILTER (lag > 3600) AS late_messages,
           count(*) FILTER (lag < 0) AS future_messages,
           median(lag)::DOUBLE AS median_lag, max(lag) AS max_lag
    FROM (
        SELECT *, date_diff('second', message_date, date_trunc('second', received_at)) AS lag
        FROM {TYPED_MESSAGES}
        WHERE data_message_guid IS NOT NULL AND message_date IS NOT NULL
        QUALIFY {IS_FIRST_OCCURRENCE})
    GROUP BY ALL"""

_ALL_PAYLOADS = """(
    SELECT 'webhook_posts' AS source_table, post_id AS payload_id, payload FROM webhook_posts
    UNION ALL SELECT 'history_pages', page_id, payload FROM history_pages
    UNION ALL SELECT 'device_lists', list_page_id, payload FROM device_lists)"""

FIELD_PROFILE = f"""
    WITH RECURSIVE nested(source_table, payload_id, place, field_path, is_member, content) AS (
        SELECT source_table, payload_id, '', NULL::VARCHAR, false, doc
        FROM {sql.documents(_ALL_PAYLOADS)} WHERE doc IS NOT NULL
        UNION ALL
        SELECT source_table, payload_id, place || '/' || child.id,
               if(json_type(content) = 'OBJECT', concat_ws('.', field_path, child.key), field_path),
               json_type(content) = 'OBJECT', child.value
        FROM (FROM nested WHERE json_type(content) IN ('OBJECT', 'ARRAY')), json_each(content) child
        QUALIFY child.id = max(child.id) OVER (
            PARTITION BY source_table, payload_id, place, child.key))
    SELECT source_table, field_path,
           CASE WHEN json_type(content) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL')
                    THEN lower(json_type(content))
                WHEN json_type(content) = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
           count(*) AS occurrences,
           count(*) FILTER (content::VARCHAR IN ('""', '{{}}', '[]')) AS empty_values,
           count(DISTINCT payload_id) AS payloads,
           min(payload_id) AS first_id, max(payload_id) AS last_id
    FROM nested WHERE is_member GROUP BY ALL"""
