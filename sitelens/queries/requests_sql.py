"""Straightforward DuckDB SQL equivalents of the request queries."""

_DENIED_COUNTRIES = "['North Korea', 'Iran', 'Cuba', 'Myanmar', 'Syria', 'Iraq', 'Libya', 'Zimbabwe', 'Sudan']"


def _trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def _parse_integer_sql(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({_trim_sql(expr)}, '^[+-]?[0-9]+$') AS BIGINT)"


def _url_decode_sql(expr: str) -> str:
    """Build SQL that percent-decodes ``expr``, replacing each invalid UTF-8 sequence with U+FFFD."""
    continuation_byte = "%[89ab][0-9a-f]"
    token_pattern = (
        f"(?is)%(?:c[2-9a-f]|d[0-9a-f]){continuation_byte}"
        f"|%(?:e0%[ab]|ed%[89]|e[1-9a-cef]%[89ab])[0-9a-f](?:{continuation_byte})?"
        f"|%(?:f0%[9ab]|f4%8|f[1-3]%[89ab])[0-9a-f](?:{continuation_byte}){{0,2}}"
        "|%[0-9a-f]{2}|%|[^%]+"
    )
    tokens = f"regexp_extract_all({expr}, '{token_pattern}')"
    decoded = f"[coalesce(try(url_decode(piece)), chr(65533)) FOR piece IN {tokens}]"
    return f"CASE WHEN contains({expr}, '%') THEN array_to_string({decoded}, '') ELSE {expr} END"


def iso_timestamp_sql(expr: str) -> str:
    """Build SQL that formats a timestamp as ISO 8601 in UTC, omitting fractional seconds when zero."""
    formatted = f"strftime(make_timestamp(epoch_us({expr})), '%Y-%m-%dT%H:%M:%S.%f')"
    return f"replace({formatted}, '.000000', '')"


REQUESTS = f"""
WITH requests AS (
    SELECT *, make_timestamp(epoch_us(ts)) AS utc, utc::DATE AS day,
           coalesce({_trim_sql("x_country")}, '') AS country, coalesce({_trim_sql("x_gender")}, '') AS gender,
           coalesce({_parse_integer_sql("x_age")}, 0) AS age, coalesce({_parse_integer_sql("x_income")}, 0) AS income,
           path || coalesce('?' || query, '') AS target, ltrim(target, '/') AS object_key,
           coalesce(string_split(zone_path, '/')[-1], 'unknown') AS zone,
           method IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'OPTIONS', 'CONNECT', 'TRACE') AS logged,
           method = 'GET' AND country IN {_DENIED_COUNTRIES} AS denied,
           method = 'GET' AND coalesce(x_country, '') IN {_DENIED_COUNTRIES} AS denied_untrimmed,
           coalesce(storage_error, false) AS failing
    FROM (SELECT DISTINCT * FROM request_log))
"""

INCOME_RANGE = """
(SELECT min(income_range_id) FROM income_ranges
 WHERE income <> 0 AND coalesce(income >= min_income, true) AND coalesce(income <= max_income, true))
"""

_PARSED_REQUESTS = f"""{REQUESTS},
arguments AS (
    SELECT *, [regexp_extract(argument, '(?s)=(.*)', 1)
               FOR argument IN string_split(replace(query, '+', ' '), '&')
               IF try(url_decode(split_part(argument, '=', 1))) = 'file'][1] AS raw_file
    FROM requests),
parsed AS (
    SELECT *, {_url_decode_sql("path")} AS decoded_path,
           CASE WHEN decoded_path IN ('/', '') THEN 'webdir/' || nullif({_url_decode_sql("raw_file")}, '')
                ELSE ltrim(decoded_path, '/') END AS function_key
    FROM arguments)
"""

STATUSES = f"""{_PARSED_REQUESTS},
objects AS (
    SELECT name, octet_length(content) AS size_bytes, try(decode(content)) IS NOT NULL AS is_text
    FROM bucket_objects),
statuses AS (
    SELECT parsed.*, raw.size_bytes,
           CASE WHEN method <> 'GET' THEN 501 WHEN denied_untrimmed OR function_key IS NULL THEN 400
                WHEN failing OR NOT decoded.is_text THEN 500 WHEN decoded.name IS NULL THEN 404
                ELSE 200 END AS function_status,
           CASE WHEN method <> 'GET' THEN 501 WHEN denied_untrimmed THEN 400 WHEN failing THEN 0
                WHEN raw.name IS NULL THEN 404 ELSE 200 END AS basic_status,
           CASE WHEN method <> 'GET' THEN 501 WHEN denied THEN 400 WHEN failing THEN 500
                WHEN raw.name IS NULL THEN 404 ELSE 200 END AS logged_status,
           CASE WHEN method <> 'GET' THEN 501 WHEN target IN ('/', '') THEN 200
                WHEN denied_untrimmed THEN 403 WHEN failing THEN 500
                WHEN raw.name IS NULL THEN 404 ELSE 200 END AS zonal_status
    FROM parsed LEFT JOIN objects raw ON raw.name = object_key
                LEFT JOIN objects decoded ON decoded.name = function_key)
"""

FUNCTION_REQUEST_HANDLING = f"""{STATUSES}
SELECT request_id, function_key AS object_key, function_status AS status,
       CASE function_status WHEN 501 THEN '501 Not Implemented' WHEN 500 THEN 'Internal Server Error'
            WHEN 400 THEN if(denied_untrimmed, 'Permission Denied', 'No file specified')
            WHEN 404 THEN '404 Not Found: ' || function_key END AS reason
FROM statuses
"""

BASIC_REQUEST_HANDLING = f"""{STATUSES}
SELECT request_id, object_key, nullif(basic_status, 0) AS status,
       CASE basic_status WHEN 501 THEN '501 Not Implemented' WHEN 400 THEN 'Permission Denied'
            WHEN 404 THEN '404 Not Found' END AS reason,
       CASE basic_status WHEN 200 THEN size_bytes END AS content_bytes
FROM statuses
"""

ZONAL_REQUEST_HANDLING = f"""{STATUSES}
SELECT request_id, zone, zonal_status AS status,
       CASE zonal_status WHEN 501 THEN '501 Not Implemented' WHEN 403 THEN 'Permission Denied'
            WHEN 500 THEN 'Internal Server Error' WHEN 404 THEN '404 Not Found'
            ELSE if(target IN ('/', ''), 'OK', NULL) END AS reason
FROM statuses
"""

REQUEST_LOGGING = f"""{STATUSES}
SELECT request_id, country, client_ip, gender, age, income, denied AS is_banned, ts AS time_of_day,
       target AS requested_file, nullif(logged_status, 200) AS error_code
FROM statuses WHERE logged
"""

FAILED_REQUEST_ROWS = f"""{STATUSES}
SELECT ts AS time_of_request, target AS requested_file, logged_status AS error_code, request_id
FROM statuses WHERE logged AND logged_status <> 200
"""

FORBIDDEN_EVENTS = f"""{_PARSED_REQUESTS},
denials AS (
    SELECT 'function' AS profile, request_id, country, decoded_path AS path, method, ts
    FROM parsed WHERE denied_untrimmed
    UNION ALL SELECT 'basic', request_id, country, target, NULL, ts FROM parsed WHERE denied_untrimmed
    UNION ALL SELECT 'logged', request_id, country, target, NULL, ts FROM parsed WHERE denied
    UNION ALL SELECT 'zonal', request_id, country, target, NULL, ts
    FROM parsed WHERE denied_untrimmed AND target NOT IN ('/', ''))
SELECT * EXCLUDE (ts), {iso_timestamp_sql("ts")} AS "timestamp",
       replace(to_json(struct_pack(country, path, method, "timestamp" := {iso_timestamp_sql("ts")}))::VARCHAR,
               ',"method":null', '') AS message
FROM denials
"""

HANDLER_STATUS_COMPARISON = f"""{STATUSES}
SELECT function_status, basic_status, logged_status, zonal_status, count(*) AS requests
FROM statuses GROUP BY ALL
"""

HEADER_QUALITY_REPORT = f"""
SELECT header,
       CASE WHEN value IS NULL THEN 'absent' WHEN {_trim_sql("value")} = '' THEN 'blank'
            WHEN header IN ('x_age', 'x_income') AND {_parse_integer_sql("value")} IS NULL THEN 'not_integer'
            WHEN {_trim_sql("value")} <> value THEN 'padded' ELSE 'ok' END AS verdict,
       count(DISTINCT request_id) AS requests, count(DISTINCT value) AS distinct_values
FROM request_log UNPIVOT INCLUDE NULLS (value FOR header IN (x_country, x_gender, x_age, x_income))
GROUP BY ALL
"""

DENY_LIST_NEAR_MISSES = f"""{REQUESTS}
SELECT x_country, listed_country, country = listed_country AS caught_by_trimming,
       count(*) AS requests, count(DISTINCT client_ip) AS addresses
FROM requests JOIN (SELECT unnest({_DENIED_COUNTRIES}) AS listed_country)
     ON lower(country) = lower(listed_country) AND strlen(country) = length(country)
WHERE method = 'GET' AND NOT denied_untrimmed GROUP BY ALL
"""

DENY_LIST_EVASION = f"""{REQUESTS}
SELECT passed.request_id, passed.client_ip, passed.country, denial.request_id AS denied_request_id,
       denial.country AS denied_country,
       (epoch_us(passed.ts) - epoch_us(denial.ts)) / 1e6 AS gap_seconds
FROM requests passed JOIN requests denial ON passed.client_ip = denial.client_ip
     AND epoch_us(passed.ts) - epoch_us(denial.ts) BETWEEN 1 AND 600000000
WHERE passed.method = 'GET' AND NOT passed.denied AND denial.denied
QUALIFY row_number() OVER (
    PARTITION BY passed.request_id ORDER BY denial.ts DESC, denial.request_id DESC) = 1
"""

ZONE_HOURLY_HEALTH = f"""{REQUESTS}
SELECT *, requests / sum(requests) OVER (PARTITION BY hour_start) AS load_share
FROM (SELECT date_trunc('hour', utc) AS hour_start, zone, count(*) AS requests,
             count(*) FILTER (method = 'GET' AND target IN ('/', '')) AS health_checks,
             count(*) FILTER (method = 'GET' AND target NOT IN ('/', '') AND failing
                              AND NOT denied_untrimmed) AS server_errors
      FROM requests GROUP BY ALL)
"""

ZONE_OUTAGES = f"""{REQUESTS},
answered AS (SELECT zone, ts FROM requests WHERE zone_path IS NOT NULL)
SELECT *, (SELECT count(*) FROM answered WHERE ts > last_seen AND ts < back_at) AS other_requests
FROM (SELECT zone, lag(ts) OVER (PARTITION BY zone ORDER BY ts) AS last_seen, ts AS back_at,
             (epoch_us(back_at) - epoch_us(last_seen)) / 1e6 AS silent_seconds
      FROM answered QUALIFY silent_seconds > 600)
"""

DAY_PART_TRAFFIC = f"""{REQUESTS}
SELECT day, CASE WHEN hour(utc) < 12 THEN 'morning' WHEN hour(utc) < 18 THEN 'afternoon'
                 ELSE 'evening' END AS day_part,
       count(*) AS requests, count(*) FILTER (denied) AS denied,
       count(DISTINCT client_ip) AS addresses
FROM requests GROUP BY ALL
"""

DAILY_STATUS_REPORT = f"""{STATUSES}
SELECT day, logged_status AS status, count(*) AS requests, count(DISTINCT target) AS targets,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM statuses WHERE logged GROUP BY day, logged_status
"""

DAILY_TRAFFIC_UPSERT = f"""{REQUESTS}
SELECT day, country, count(*) AS requests, count(*) FILTER (denied) AS denied,
       count(*) FILTER (load_day > day) AS late, max(load_day) AS last_load
FROM (SELECT *, make_timestamp(epoch_us(logged_at))::DATE AS load_day FROM requests) GROUP BY ALL
"""

AUDIENCE_BREAKDOWN = f"""{REQUESTS}
SELECT dimension, value, count(*) AS requests, count(*) FILTER (denied) AS denied,
       count(DISTINCT client_ip) AS addresses
FROM (SELECT client_ip, denied, country, gender,
             if(age > 0, (age // 10 * 10)::VARCHAR, 'unknown') AS age_decade,
             coalesce({INCOME_RANGE}::VARCHAR, 'unknown') AS income_range
      FROM requests)
UNPIVOT (value FOR dimension IN (country, gender, age_decade, income_range))
GROUP BY ALL
"""

OBJECT_TRAFFIC = f"""{STATUSES}
SELECT name, objects.size_bytes, count(ts) AS served, count(ts) * objects.size_bytes AS bytes_served,
       count(DISTINCT client_ip) AS addresses, max(ts) AS last_served
FROM objects LEFT JOIN (FROM statuses WHERE logged_status = 200) ON object_key = name
GROUP BY name, objects.size_bytes
"""

MISSING_OBJECTS = f"""{STATUSES}
SELECT object_key, count(*) AS requests, count(DISTINCT client_ip) AS addresses,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM statuses WHERE logged_status = 404 GROUP BY object_key
"""

TOP_FILES_PER_COUNTRY = f"""{STATUSES}
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, object_key)::INT AS position,
       object_key, count(*) AS served
FROM statuses WHERE logged_status = 200 GROUP BY country, object_key QUALIFY position <= 5
"""

REQUEST_ARCHIVE = """
SELECT DISTINCT request_id, make_timestamp(epoch_us(ts))::DATE AS day, * EXCLUDE request_id FROM request_log
"""

CLICK_PATHS = f"""{REQUESTS},
steps AS (
    SELECT if(epoch_us(ts) - epoch_us(lag(ts) OVER visit) <= 1800000000, lag(name) OVER visit, '') AS src,
           name AS dst
    FROM requests JOIN bucket_objects ON name = object_key
    WHERE method = 'GET' AND NOT denied AND NOT failing AND ends_with(name, '.html')
    WINDOW visit AS (PARTITION BY client_ip ORDER BY ts, request_id)),
moves AS (SELECT src, dst, count(*) AS views FROM steps GROUP BY ALL),
pages AS (
    SELECT name AS src, regexp_extract_all(try(decode(content)), '(?i)href="([^"]+)"', 1) AS links
    FROM bucket_objects)
SELECT src, dst,
       CASE WHEN src = '' THEN 'entry' WHEN src = dst THEN 'reload'
            WHEN list_contains(links, dst) THEN 'link' ELSE 'jump' END AS kind,
       views, views / sum(views) OVER (PARTITION BY src) AS share
FROM moves LEFT JOIN pages USING (src)
"""

ADDRESS_PEAK_RATES = f"""{REQUESTS}
SELECT client_ip, count(*) OVER (PARTITION BY client_ip) AS requests, peak_start, peak_requests, peak_paths
FROM (SELECT client_ip, ts AS peak_start, count(*) OVER span AS peak_requests,
             count(DISTINCT path) OVER span AS peak_paths
      FROM requests
      WINDOW span AS (PARTITION BY client_ip ORDER BY epoch_us(ts)
                      RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING))
QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY peak_requests DESC, peak_start) = 1
"""
