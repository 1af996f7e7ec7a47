"""DuckDB reference SQL for the client queries. Uses brute-force k-NN search on dense vectors."""

CLIENT_PROFILES = """
SELECT client_id, gender, age, income_range_id, client_ip, country
FROM site_clients LEFT JOIN ips USING (ip_id)
"""

REQUESTS_PER_CLIENT = (
    "SELECT client_id, count(*) AS total_requests FROM client_requests GROUP BY ALL"
)

CLIENT_INTEGRITY_REPORT = """
SELECT 'client_without_ip' AS rule, count(*) AS checked,
       count(*) FILTER (ip_id IS NULL OR ip_id NOT IN (SELECT ip_id FROM ips)) AS violations
FROM site_clients
UNION ALL SELECT 'client_without_label', count(*), count(*) - count(income_range_id) FROM site_clients
UNION ALL SELECT 'client_unknown_label', count(*), count(income_range_id) FILTER (
    income_range_id NOT IN (SELECT income_range_id FROM income_ranges)) FROM site_clients
UNION ALL SELECT 'request_without_client', count(*), count(*) FILTER (
    client_id IS NULL OR client_id NOT IN (SELECT client_id FROM site_clients)) FROM client_requests
UNION ALL SELECT 'ip_without_address', count(*), count(*) - count(client_ip) FROM ips
UNION ALL SELECT 'ip_without_country', count(*), count(*) - count(nullif(country, '')) FROM ips
UNION ALL SELECT 'ip_conflicting_country', count(*), count(*) FILTER (client_ip IN (
    SELECT client_ip FROM ips GROUP BY client_ip HAVING count(DISTINCT country) > 1)) FROM ips
"""

IP_COUNTRY_CODES = f"""
SELECT client_id, client_ip, country, dense_rank() OVER (ORDER BY client_ip) - 1 AS ip_code,
       dense_rank() OVER (ORDER BY country) - 1 AS country_code
FROM ({CLIENT_PROFILES}) WHERE client_ip IS NOT NULL AND country IS NOT NULL
"""


def _one_hot_levels_sql(column: str) -> str:
    levels = f"coalesce(list(DISTINCT {column} ORDER BY {column}) FILTER ({column} IS NOT NULL), [])"
    return f"(SELECT {levels}[2:] FROM clients WHERE income_range_id IS NOT NULL)"


_FEATURES = f"""
WITH clients AS (FROM ({CLIENT_PROFILES}) LEFT JOIN ({REQUESTS_PER_CLIENT}) USING (client_id)),
unscaled AS (
    SELECT client_id, income_range_id,
           [if(level = country, 1, 0)::DOUBLE FOR level IN countries]
           || [if(level = gender, 1, 0)::DOUBLE FOR level IN genders]
           || [coalesce(total_requests, 0)::DOUBLE] AS features
    FROM (SELECT *, {_one_hot_levels_sql("country")} AS countries, {_one_hot_levels_sql("gender")} AS genders
          FROM clients)),
entries AS (
    SELECT client_id, income_range_id, generate_subscripts(features, 1) AS slot,
           unnest(features) AS value
    FROM unscaled),
moments AS (
    SELECT slot, avg(value) AS mean, stddev_pop(value) AS deviation
    FROM entries WHERE income_range_id IS NOT NULL GROUP BY slot),
scaled AS MATERIALIZED (
    SELECT client_id, income_range_id,
           list(if(deviation = 0, 0, (value - mean) / deviation) ORDER BY slot) AS features
    FROM entries JOIN moments USING (slot) GROUP BY ALL)
"""


def _neighbours_sql(label_predicate: str, k: int) -> str:
    return f"""{_FEATURES},
    neighbours AS (
        SELECT client_id, truth, row_number() OVER (
                   PARTITION BY client_id ORDER BY round(distance, 9), neighbour_id)::INT AS position,
               neighbour_id, neighbour_label, distance
        FROM (SELECT own.client_id, own.income_range_id AS truth, other.client_id AS neighbour_id,
                     other.income_range_id AS neighbour_label,
                     list_distance(own.features, other.features) AS distance
              FROM scaled own JOIN scaled other ON other.client_id <> own.client_id
              WHERE other.income_range_id IS NOT NULL AND own.income_range_id {label_predicate})
        QUALIFY position <= {k})
    """


INCOME_ONE_HOT_FEATURES = (
    f"{_FEATURES} SELECT * FROM unscaled WHERE income_range_id IS NOT NULL"
)

INCOME_SCALED_FEATURES = (
    f"{_FEATURES} SELECT * FROM scaled WHERE income_range_id IS NOT NULL"
)

INCOME_NEAREST_NEIGHBOURS = (
    f"{_neighbours_sql('IS NULL', 7)} SELECT * EXCLUDE (truth) FROM neighbours"
)

INCOME_FILL_UNLABELLED = f"""{_neighbours_sql("IS NULL", 7)}
SELECT client_id, neighbour_label AS pred_income_range_id, count(*)::INT AS votes
FROM neighbours GROUP BY client_id, neighbour_label
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, neighbour_label) = 1
"""

INCOME_K_SELECTION = f"""{_neighbours_sql("IS NOT NULL", 15)},
predictions AS (
    SELECT k::INT AS k, truth = neighbour_label AS hit
    FROM neighbours JOIN range(1, 16, 2) sizes(k) ON position <= k
    GROUP BY k, client_id, truth, neighbour_label
    QUALIFY row_number() OVER (PARTITION BY k, client_id ORDER BY count(*) DESC, neighbour_label) = 1)
SELECT k, count(*) AS clients, count(*) FILTER (hit) AS correct, avg(hit::INT) AS accuracy,
       row_number() OVER (ORDER BY correct DESC, k) = 1 AS is_best
FROM predictions GROUP BY k
"""
