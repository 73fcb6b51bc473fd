"""Reference SQL (DuckDB dialect) stating what the click log analyses return.

Each constant is one complete query over a ``click_log`` view (``log_file``,
``line_no``, ``line``, ``ingested_at``).  They are written independently of
the Spark code, straight from the rules, and serve as its test oracle: the
tests run both and compare the results.
"""

# Parsing rules shared by every query: drop trailing tabs, split on tabs,
# keep lines with at least two fields; host is the raw URL authority; click
# time is a third field of the exact form YYYY-MM-DDTHH:MM:SSZ.
_FIELDS = r"""
fields AS (
    SELECT log_file, line_no, line, ingested_at,
           string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
    FROM click_log
),
clicks AS (
    SELECT log_file, line_no, ingested_at,
           f[1] AS query,
           f[2] AS url,
           regexp_extract(f[2], '^(?:[^:/?#]+:)?/?/?([^/?#]*)', 1) AS host,
           CASE WHEN regexp_matches(coalesce(f[3], ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
                THEN try_strptime(f[3], '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP END AS click_time
    FROM fields
    WHERE len(f) >= 2
),
counts AS (
    SELECT host, query, count(*) AS clicks FROM clicks GROUP BY host, query
)
"""

WITH_CLICKS = "WITH " + _FIELDS.strip() + "\n"

READ_CLICK_LOG = "SELECT log_file, line_no, line AS value FROM click_log"

PARSE_CLICKS = WITH_CLICKS + "SELECT log_file, line_no, query, url FROM clicks"

MALFORMED_CLICK_LINES = WITH_CLICKS + "SELECT log_file, line_no, line FROM fields WHERE len(f) < 2"

CLICK_HOSTS = WITH_CLICKS + "SELECT log_file, line_no, url, host FROM clicks"

HOST_QUERY_CLICKS = WITH_CLICKS + "SELECT host, query, clicks FROM counts"

BEST_QUERY_PER_HOST = WITH_CLICKS + """
SELECT host, query, clicks FROM counts
QUALIFY row_number() OVER (PARTITION BY host ORDER BY clicks DESC, query) = 1 AND clicks >= 1
"""

FILTER_MIN_CLICKS = WITH_CLICKS + """
SELECT host, query, clicks FROM counts
QUALIFY row_number() OVER (PARTITION BY host ORDER BY clicks DESC, query) = 1 AND clicks >= 5
"""

_COMPAT = """
compat AS (
    SELECT host, CASE WHEN score > 0 THEN q ELSE '' END AS query, score AS clicks
    FROM (SELECT host, query AS q,
                 CASE WHEN query = max(query) OVER (PARTITION BY host) THEN 0
                      WHEN query = '' THEN clicks
                      ELSE clicks - 1 END AS score
          FROM counts)
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY score DESC, q) = 1
)
"""

BEST_QUERY_PER_HOST_COMPAT = WITH_CLICKS + "," + _COMPAT + "SELECT host, query, clicks FROM compat WHERE clicks >= 1"

BEST_QUERY_COMPAT_DIFF = WITH_CLICKS + "," + _COMPAT + """,
best AS (
    SELECT host, query, clicks FROM counts
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY clicks DESC, query) = 1
)
SELECT b.host, b.query AS best_query, b.clicks AS best_clicks,
       c.query AS compat_query, c.clicks AS compat_clicks
FROM best b LEFT JOIN (SELECT * FROM compat WHERE clicks >= 1) c ON b.host = c.host
WHERE c.host IS NULL OR c.query <> b.query
"""

CLUSTER_BY_HOST = WITH_CLICKS + """
SELECT host, query, row_number() OVER (PARTITION BY host ORDER BY query) AS pos FROM clicks
"""

HOST_CLICK_SUMMARY = WITH_CLICKS + """
SELECT host, sum(clicks)::BIGINT AS clicks, count(*) AS distinct_queries,
       max(clicks) / sum(clicks) AS best_share
FROM counts GROUP BY host
"""

TOP_HOSTS = WITH_CLICKS + """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, host) AS INTEGER) AS rank, host, clicks
FROM (SELECT host, sum(clicks)::BIGINT AS clicks FROM counts GROUP BY host)
QUALIFY rank <= 100
"""

TOP_QUERIES = WITH_CLICKS + """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, query) AS INTEGER) AS rank, query, clicks, hosts
FROM (SELECT query, sum(clicks)::BIGINT AS clicks, count(*) AS hosts FROM counts GROUP BY query)
QUALIFY rank <= 100
"""

BEST_HOST_PER_QUERY = WITH_CLICKS + """
SELECT query, host, clicks FROM counts
QUALIFY row_number() OVER (PARTITION BY query ORDER BY clicks DESC, host) = 1 AND clicks >= 1
"""

TOP_QUERIES_PER_HOST = WITH_CLICKS + """
SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY clicks DESC, query) AS INTEGER) AS rank,
       query, clicks
FROM counts
QUALIFY rank <= 10
"""

_DAILY = """
daily AS (
    SELECT CAST(click_time AS DATE) AS day, host, query, count(*) AS clicks
    FROM clicks WHERE click_time IS NOT NULL GROUP BY 1, 2, 3
)
"""

HOST_QUERY_CLICKS_DAILY = WITH_CLICKS + "," + _DAILY + "SELECT day, host, query, clicks FROM daily"

BEST_QUERY_PER_HOST_DAILY = WITH_CLICKS + "," + _DAILY + """
SELECT day, host, query, clicks FROM daily
QUALIFY row_number() OVER (PARTITION BY day, host ORDER BY clicks DESC, query) = 1 AND clicks >= 1
"""

HOST_HOURLY_CLICKS = WITH_CLICKS + """
SELECT host, date_trunc('hour', click_time) AS hour, count(*) AS clicks
FROM clicks WHERE click_time IS NOT NULL GROUP BY 1, 2
"""

RELATED_HOSTS = WITH_CLICKS + """
SELECT a.host AS host_a, b.host AS host_b, count(*) AS shared_queries
FROM counts a JOIN counts b ON a.query = b.query AND a.host < b.host
GROUP BY 1, 2 HAVING count(*) >= 3
"""

CLICK_LOG_VALIDATION = WITH_CLICKS + """
SELECT fl.log_file, count(*) AS rows,
       count(*) FILTER (WHERE len(fl.f) < 2) AS malformed,
       count(*) FILTER (WHERE len(fl.f) >= 2 AND fl.f[1] = '') AS empty_query,
       count(*) FILTER (WHERE len(fl.f) >= 2
                        AND regexp_extract(fl.f[2], '^(?:[^:/?#]+:)?/?/?([^/?#]*)', 1) = '') AS empty_host,
       count(*) FILTER (WHERE len(fl.f) >= 2 AND NOT (
                        regexp_matches(coalesce(fl.f[3], ''),
                                       '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
                        AND try_strptime(fl.f[3], '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS untimed
FROM fields fl GROUP BY fl.log_file
"""

DUPLICATE_LOG_DELIVERIES = """
SELECT log_file, count(*) AS distinct_lines, sum(n)::BIGINT AS rows
FROM (SELECT log_file, line_no, count(*) AS n FROM click_log GROUP BY 1, 2)
GROUP BY log_file HAVING max(n) > 1
"""

LATE_CLICKS_REPORT = WITH_CLICKS + """
SELECT log_file, file_hour, count(*) AS timed,
       count(*) FILTER (WHERE click_time < file_hour) AS late,
       CASE WHEN count(*) FILTER (WHERE click_time < file_hour) > 0
            THEN CAST(epoch(file_hour) - epoch(min(click_time)) AS BIGINT) END AS max_lateness_seconds
FROM (SELECT *, strptime(regexp_extract(log_file, '([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2})/[^/]*$', 1),
                         '%Y-%m-%d/%H')::TIMESTAMP AS file_hour
      FROM clicks WHERE click_time IS NOT NULL)
GROUP BY log_file, file_hour
"""

WRITE_TSV = WITH_CLICKS + """
SELECT concat_ws(chr(9), host, query, CAST(clicks AS VARCHAR)) AS value FROM counts
"""

CLICK_LOG_INGEST = WITH_CLICKS + """
SELECT log_file, line_no, query, url, host, click_time, ingested_at FROM clicks
"""

# Terms of queries: maximal letter runs, lower-cased; each row counts a term once.
QUERY_TERM_CLICKS = WITH_CLICKS + r"""
SELECT term, count(*) AS clicks, count(DISTINCT query) AS queries
FROM (SELECT DISTINCT rid, query, lower(tok) AS term
      FROM (SELECT row_number() OVER () AS rid, query,
                   unnest(regexp_extract_all(query, '\p{L}+')) AS tok
            FROM clicks))
GROUP BY term
"""

# Components of the host-query graph by plain reachability between hosts that
# share a query.  Quadratic in component size: a test oracle, not a method.
CLICK_GRAPH_COMPONENTS = "WITH RECURSIVE " + _FIELDS.strip() + """,
pairs AS (SELECT DISTINCT host, query FROM counts),
links AS (SELECT DISTINCT a.host AS h, b.host AS g FROM pairs a JOIN pairs b ON a.query = b.query),
reach(h, r) AS (
    SELECT DISTINCT host, host FROM pairs
    UNION
    SELECT l.g, x.r FROM reach x JOIN links l ON l.h = x.h
),
labels AS (SELECT h AS host, min(r) AS component FROM reach GROUP BY h)
SELECT host, component, count(*) OVER (PARTITION BY component) AS hosts_in_component FROM labels
"""
