"""DuckDB SQL batch queries that compute the final results of the streaming queries."""

from sitelens.queries import corpus_sql, graph_sql
from sitelens.queries.requests_sql import REQUEST_LOGGING, REQUESTS, STATUSES


def _json_string_field_sql(name: str) -> str:
    """Build SQL that extracts the last top-level JSON field called ``name``, or NULL if it is not a string."""
    reverse_index = f"list_position(list_reverse(json_keys(value)), '{name}')"
    field_value = f"list_reverse(json_extract(value, '$.*'))[{reverse_index}]"
    return (
        f"CASE WHEN json_type({field_value}) = 'VARCHAR' THEN {field_value} ->> '$' END"
    )


# DuckDB's parser also accepts trailing commas, NaN and Infinity, which are not valid JSON.
_STRICT = r"""
json_valid(text) AND NOT regexp_matches(
    regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
"""

MESSAGES = rf"""
messages AS (
    SELECT *, {_json_string_field_sql("country")} AS country, {_json_string_field_sql("path")} AS path,
           {_json_string_field_sql("method")} AS method, {_json_string_field_sql("timestamp")} AS time_text,
           TRY_CAST(regexp_extract(time_text,
                                   '^\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?$')
                    AS TIMESTAMP) AS event_time
    FROM (SELECT *, CASE WHEN {_STRICT} THEN text END AS value
          FROM (SELECT message_id, publish_time, payload, try(decode(payload)) AS text,
                       count(*) AS deliveries
                FROM forbidden_messages GROUP BY ALL)))
"""

REQUEST_LOGGING_STREAM = f"""{STATUSES}
SELECT day, country, count(*) AS requests, count(*) FILTER (logged_status <> 200) AS failed,
       count(*) FILTER (logged_status = 400) AS messages
FROM statuses WHERE logged GROUP BY ALL
"""

REQUEST_DATABASE_STREAM = REQUEST_LOGGING

OBJECT_LOOKUP_STREAM = f"""{STATUSES}
SELECT request_id, object_key, size_bytes IS NOT NULL AS found, size_bytes AS content_bytes
FROM statuses WHERE method = 'GET'
"""

FORBIDDEN_MESSAGE_TABLE = f"""
WITH {MESSAGES}
SELECT message_id, publish_time, country, path, method, event_time
FROM messages WHERE value IS NOT NULL
"""

BAD_MESSAGE_QUARANTINE = f"""
WITH {MESSAGES}
SELECT message_id, publish_time, payload, if(text IS NULL, 'not_utf8', 'not_json') AS reason,
       deliveries
FROM messages WHERE value IS NULL
"""

FORBIDDEN_HOURLY_COUNTS = f"""
WITH {MESSAGES}
SELECT date_trunc('hour', make_timestamp(micros)) AS hour_start, country, count(*) AS messages,
       count(*) FILTER (epoch_us(publish_time) - micros > 600000000) AS late
FROM (SELECT *, coalesce(epoch_us(event_time), epoch_us(publish_time)) AS micros FROM messages)
WHERE country IS NOT NULL GROUP BY ALL
"""

FORBIDDEN_DELIVERY_CHECK = f"""{REQUESTS}, {MESSAGES}
SELECT request_id, requests.country, target, count(message_id) AS messages,
       min(message_id) AS first_message_id
FROM requests LEFT JOIN messages ON messages.country = requests.country AND messages.path = target
     AND event_time BETWEEN utc AND utc + INTERVAL 1 SECOND
WHERE denied GROUP BY ALL
"""

STORAGE_ERROR_WINDOWS = f"""{REQUESTS}
SELECT time_bucket(INTERVAL 5 MINUTE, utc) - to_minutes(back) AS window_start, zone,
       count(*) AS requests, count(*) FILTER (failing) AS errors, avg(failing::INT) AS error_rate
FROM (SELECT *, unnest([0, 5]) AS back FROM requests)
WHERE epoch_us(logged_at) - epoch_us(ts) <= 600000000 GROUP BY ALL
"""

REPEAT_OFFENDER_ALERTS = f"""{REQUESTS}
SELECT client_ip, day, request_id AS alert_request_id, ts AS alert_time,
       count(*) OVER (PARTITION BY client_ip, day) AS denied
FROM requests WHERE requests.denied
QUALIFY row_number() OVER (PARTITION BY client_ip, day ORDER BY ts, request_id) = 5
"""

VISITOR_SESSIONS_STREAM = f"""{REQUESTS}
SELECT client_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(DISTINCT path) AS paths
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY client_ip ORDER BY ts) AS visit
      FROM (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY client_ip ORDER BY ts) AS pause
            FROM requests))
GROUP BY client_ip, visit
"""

CORPUS_COUNTS_STREAM = f"""
SELECT 'link' AS kind, link AS item, n FROM ({corpus_sql.LINK_COUNTS})
UNION ALL SELECT 'bigram', bigram, n FROM ({corpus_sql.BIGRAM_COUNTS})
"""

LINK_GRAPH_STREAM = f"""
SELECT name, out_degree, in_degree, count(DISTINCT dst) AS waiting_links
FROM ({graph_sql.PAGE_DEGREES})
LEFT JOIN (FROM ({graph_sql.PAGE_LINKS})
           WHERE starts_with(dst, 'graph/') AND ends_with(dst, '.html')
                 AND dst NOT IN (SELECT name FROM web_pages)) ON src = name
GROUP BY ALL
"""
