"""DuckDB reference queries used to test the logon jobs."""

from __future__ import annotations

LOGON_VERDICTS = """
    WITH entries AS (SELECT rtrim(lower(ip_address), ' ') FROM ip_allowlist),
    logons AS (
        SELECT logon_id, rtrim(lower(left(client_host, 15)), ' ') AS client_ip,
               nullif(regexp_extract(client_ip, '(?s)^.*[.]'), '') || '*' AS address_range
        FROM logon_events)
    SELECT *, CASE WHEN client_ip IN (FROM entries) THEN 'exact'
                   WHEN address_range IN (FROM entries) THEN 'range' ELSE 'blocked' END AS verdict
    FROM logons"""

BLOCKED_LOGONS = f"""(
    FROM ({LOGON_VERDICTS}) JOIN logon_events USING (logon_id)
    WHERE verdict = 'blocked' AND client_ip IS NOT NULL)"""

ATTEMPTS_AFTER_TWO_LOADS = f"""
    SELECT client_ip, count(*) FILTER (logon_at < '2021-09-05') AS attempts_before,
           count(*) AS attempts
    FROM {BLOCKED_LOGONS} GROUP BY ALL"""
