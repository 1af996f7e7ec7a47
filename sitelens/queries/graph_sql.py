"""DuckDB reference SQL for the link graph queries, kept as simple as possible."""

_GRAPH = """
WITH RECURSIVE
nodes AS (SELECT * FROM web_pages WHERE starts_with(name, 'graph/') AND ends_with(name, '.html')),
links AS (
    SELECT name AS src, unnest(regexp_extract_all(html, '(?i)href="([^"]+)"', 1)) AS dst FROM nodes),
edges AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM links WHERE src <> dst AND dst IN (SELECT name FROM nodes)),
degrees AS MATERIALIZED (
    SELECT name, (SELECT count(*) FROM edges WHERE src = name) AS out_degree,
                 (SELECT count(*) FROM edges WHERE dst = name) AS in_degree
    FROM nodes),
directed AS (
    SELECT 'out' AS direction, out_degree AS degree FROM degrees
    UNION ALL SELECT 'in', in_degree FROM degrees)
"""

_VISITS = """
visits AS MATERIALIZED (
    SELECT name, count(DISTINCT request_id) AS requests
    FROM nodes LEFT JOIN (FROM request_log WHERE method = 'GET') ON ltrim(path, '/') = name
    GROUP BY name)
"""

_EVEN_WEIGHTS = (
    "weights AS MATERIALIZED (SELECT name, 1 / count(*) OVER () AS weight FROM nodes)"
)

_ITERATIONS = """
iterations AS (
    SELECT 0 AS iteration, name, weight, weight AS rank, 1::DOUBLE AS total_change FROM weights
    UNION ALL
    SELECT iteration + 1, name, weight, next_rank, sum(abs(next_rank - rank)) OVER ()
    FROM (SELECT page.*, 0.15 * weight + 0.85 * coalesce(inflow, 0) AS next_rank
          FROM iterations page
          LEFT JOIN (SELECT dst, sum(rank / out_degree) AS inflow
                     FROM iterations JOIN degrees USING (name) JOIN edges ON src = name
                     GROUP BY dst) ON dst = page.name
          WHERE total_change >= 0.005)),
ranks AS (FROM iterations WHERE total_change < 0.005)
"""

_RANKS = f"{_GRAPH}, {_EVEN_WEIGHTS}, {_ITERATIONS}"

PAGE_LINKS = """
SELECT name AS src, generate_subscripts(found, 1)::INT AS position, unnest(found) AS dst
FROM (SELECT name, regexp_extract_all(html, '(?i)href="([^"]+)"', 1) AS found FROM web_pages)
"""

LINK_EDGES = f"{_GRAPH} SELECT src, dst FROM edges"

PAGE_ADJACENCY = f"""{_GRAPH}
SELECT name,
       coalesce((SELECT list(dst ORDER BY dst) FROM edges WHERE src = name), []) AS outgoing,
       coalesce((SELECT list(src ORDER BY src) FROM edges WHERE dst = name), []) AS incoming
FROM nodes
"""

PAGE_ADJACENCY_CHUNKS = f"""{_GRAPH}
SELECT name, direction, chunk, list(neighbour ORDER BY neighbour) AS neighbours
FROM (SELECT *, (row_number() OVER (PARTITION BY name, direction ORDER BY neighbour) - 1) // 1000
                AS chunk
      FROM (SELECT src AS name, 'out' AS direction, dst AS neighbour FROM edges
            UNION ALL SELECT dst, 'in', src FROM edges))
GROUP BY ALL
"""

PAGE_DEGREES = f"{_GRAPH} SELECT name, out_degree, in_degree FROM degrees"

DEGREE_STATS = f"""{_GRAPH}
SELECT direction, min(degree) AS min, max(degree) AS max, avg(degree) AS mean,
       median(degree) AS median, quantile_cont(degree, 0.2) AS q20, quantile_cont(degree, 0.4) AS q40,
       quantile_cont(degree, 0.6) AS q60, quantile_cont(degree, 0.8) AS q80
FROM directed GROUP BY direction
"""

DEGREE_DISTRIBUTION = f"""{_GRAPH}
SELECT DISTINCT direction, degree, count(*) OVER (PARTITION BY direction, degree) AS pages,
       cume_dist() OVER (PARTITION BY direction ORDER BY degree) AS cumulative_share
FROM directed
"""

LINK_AUDIT = f"""{_GRAPH}
SELECT name, count(dst) AS links, count(*) FILTER (dst = name) AS self_links,
       count(*) FILTER (NOT known) AS unknown_links,
       count(*) FILTER (known AND dst <> name) - out_degree AS repeat_links, out_degree AS edges
FROM degrees LEFT JOIN (SELECT *, dst IN (SELECT name FROM nodes) AS known FROM links) ON src = name
GROUP BY name, out_degree
"""

BROKEN_LINK_TARGETS = f"""{_GRAPH}
SELECT dst AS target, count(*) AS n, count(DISTINCT src) AS pages, min(src) AS first_page
FROM links WHERE starts_with(dst, 'graph/') AND dst NOT IN (SELECT name FROM web_pages)
GROUP BY dst
"""

PAGERANK = f"{_RANKS} SELECT name, rank FROM ranks"

TOP_PAGES = f"""{_RANKS}
SELECT row_number() OVER (ORDER BY round(rank, 14) DESC, name)::INT AS position, name, rank
FROM ranks QUALIFY position <= 10
"""

PAGERANK_RESUMABLE_TRACE = f"""{_RANKS}
SELECT iteration, max(total_change) AS total_change, sum(rank) AS rank_sum
FROM iterations WHERE iteration > 0 GROUP BY iteration
"""

TRAFFIC_WEIGHTED_PAGERANK = f"""{_GRAPH}, {_VISITS},
weights AS MATERIALIZED (
    SELECT name, coalesce(requests / nullif(sum(requests) OVER (), 0), 1 / count(*) OVER ()) AS weight
    FROM visits),
{_ITERATIONS}
SELECT name, weight, rank FROM ranks
"""

RANK_VERSUS_TRAFFIC = f"""{_RANKS}, {_VISITS}
SELECT name, rank, requests,
       (requests / nullif(sum(requests) OVER (), 0)) / (rank / sum(rank) OVER ()) AS traffic_ratio
FROM ranks JOIN visits USING (name)
"""

LINK_COMPONENTS = f"""{_GRAPH},
ties AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
joined AS (
    SELECT name, name AS other FROM nodes
    WHERE NOT EXISTS (FROM ties WHERE src = name AND dst < name)
    UNION SELECT dst, other FROM joined JOIN ties ON src = name WHERE other < dst)
SELECT name, min(other) AS component, count(*) OVER (PARTITION BY min(other)) AS component_size
FROM joined GROUP BY name
"""

RANK_TRAPS = f"""{_GRAPH},
reach AS (
    SELECT name AS origin, name AS reached FROM nodes
    UNION SELECT origin, dst FROM reach JOIN edges ON src = reached)
SELECT there.origin AS name, min(back.origin) AS component, count(back.origin) AS component_size,
       count(back.origin) > 1 AND count(back.origin) = count(*) AS is_trap
FROM reach there LEFT JOIN reach back ON back.origin = there.reached AND back.reached = there.origin
GROUP BY there.origin
"""

LINK_DEPTH = f"""{_GRAPH}, {_VISITS},
search AS (
    SELECT name, CASE WHEN requests > 0 THEN 0 END AS depth,
           CASE WHEN requests > 0 THEN name END AS entry_page, 0 AS level
    FROM visits
    UNION ALL
    SELECT name, coalesce(depth, CASE WHEN offer IS NOT NULL THEN level + 1 END),
           coalesce(entry_page, offer), level + 1
    FROM search page
    LEFT JOIN (SELECT dst, min(entry_page) AS offer FROM search JOIN edges ON src = name
               WHERE depth = level GROUP BY dst) ON dst = page.name
    QUALIFY bool_or(depth = level) OVER ())
SELECT name, depth, entry_page FROM search QUALIFY level = max(level) OVER ()
"""
