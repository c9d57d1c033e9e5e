"""Plain SQL statements of some jobs, for checking them with another engine.

Each constant computes the same rows as the job of the same name in
:mod:`clicklens.plans.jobs`, written as straightforward SQL (DuckDB dialect)
over the input tables registered as views: one global sort per client for
sessions, no buckets, no staging.  The tests run them in DuckDB and compare
the rows with the Spark jobs.
"""

# Distinct lines, their tokens, typed fields and reject reason; accepted hits.
ACCEPTED_HITS_CTE = """
lines AS (
  SELECT source_file, line_no, min(value) AS value, min(ingested_at) AS first_ingested_at, count(*) AS copies
  FROM access_log GROUP BY source_file, line_no
),
toks AS (
  SELECT *, string_split(rtrim(value, ' '), ' ') AS t FROM lines
),
typed AS (
  SELECT *, len(t) AS n,
    CAST(try_strptime(substr(t[4], 2), '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP) AS pts,
    CASE WHEN t[9] = '' THEN 0 WHEN regexp_full_match(t[9], '[0-9]+') THEN try_cast(t[9] AS INTEGER) END AS pstatus,
    CASE WHEN t[10] = '' THEN 0 WHEN regexp_full_match(t[10], '[0-9]+') THEN try_cast(t[10] AS INTEGER) END AS pbytes,
    array_to_string(t[12:], '') AS agent
  FROM toks
),
parsed AS (
  SELECT *,
    CASE WHEN n < 12 THEN 'short_line'
         WHEN pts IS NULL THEN 'bad_time'
         WHEN pstatus IS NULL THEN 'bad_status'
         WHEN pbytes IS NULL THEN 'bad_bytes'
         WHEN t[6] = '' OR length(t[11]) = 1 OR length(agent) = 1 THEN 'bad_field'
    END AS reject_reason
  FROM typed
),
hits AS (
  SELECT source_file, line_no, pts AS ts, t[1] AS ip, substr(t[6], 2) AS method,
    CASE WHEN t[8] = '' THEN 'HTTP/1.1' ELSE substr(t[8], 1, length(t[8]) - 1) END AS protocol,
    pstatus AS status, pbytes AS bytes,
    CASE WHEN length(agent) >= 2 THEN substr(agent, 2, length(agent) - 2) ELSE '' END AS user_agent,
    t[7] AS request_url,
    CASE WHEN length(t[11]) >= 2 THEN substr(t[11], 2, length(t[11]) - 2) ELSE '' END AS from_url,
    first_ingested_at
  FROM parsed WHERE reject_reason IS NULL
)
"""

DEDUPE_ACCESS_LOG_SQL = """
SELECT source_file, line_no, min(value) AS value, min(ingested_at) AS first_ingested_at, count(*) AS copies
FROM access_log GROUP BY source_file, line_no
"""

CLEAN_ACCESS_LOG_SQL = f"""
WITH {ACCEPTED_HITS_CTE}
SELECT source_file, line_no, ts, ip, method, protocol, status, bytes, user_agent, request_url, from_url FROM hits
"""

ACCESS_LOG_REJECTS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}
SELECT source_file, line_no, value, reject_reason FROM parsed WHERE reject_reason IS NOT NULL
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}
SELECT reject_reason, lines, lines / total AS share FROM (
  SELECT reject_reason, CAST(count(*) AS BIGINT) AS lines, CAST(sum(count(*)) OVER () AS DOUBLE) AS total
  FROM parsed GROUP BY reject_reason
) WHERE reject_reason IS NOT NULL
"""

STATUS_CODES_DAILY_SQL = f"""
WITH {ACCEPTED_HITS_CTE}
SELECT datestr, status, hits, hits / sum(hits) OVER (PARTITION BY datestr) AS share FROM (
  SELECT strftime(ts, '%Y-%m-%d') AS datestr, status, CAST(count(*) AS BIGINT) AS hits FROM hits GROUP BY 1, 2
)
"""

BYTES_SERVED_HOURLY_SQL = f"""
WITH {ACCEPTED_HITS_CTE}
SELECT strftime(ts, '%Y-%m-%d') AS daystr, strftime(ts, '%H') AS hour, CAST(count(*) AS BIGINT) AS hits,
  CAST(sum(bytes) AS BIGINT) AS total_bytes, sum(bytes) / count(*) AS avg_bytes
FROM hits GROUP BY 1, 2
"""

CRAWLER_SHARE_DAILY_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, flagged AS (
  SELECT *, (lower(user_agent) LIKE '%bot%' OR lower(user_agent) LIKE '%spider%' OR lower(user_agent) LIKE '%crawl%') AS crawler
  FROM hits
)
SELECT strftime(ts, '%Y-%m-%d') AS datestr, CAST(count(*) AS BIGINT) AS hits,
  CAST(count(*) FILTER (WHERE crawler) AS BIGINT) AS crawler_hits,
  count(*) FILTER (WHERE crawler) / count(*) AS crawler_share,
  CAST(count(DISTINCT ip) FILTER (WHERE crawler) AS BIGINT) AS crawler_ips
FROM flagged GROUP BY 1
"""

TOP_ADDRESSES_DAILY_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, counted AS (
  SELECT strftime(ts, '%Y-%m-%d') AS datestr, ip, CAST(count(*) AS BIGINT) AS hits FROM hits GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY datestr ORDER BY hits DESC, ip ASC) AS INTEGER) AS rank,
    hits / sum(hits) OVER (PARTITION BY datestr) AS share
  FROM counted
)
SELECT datestr, rank, ip, hits, share FROM ranked WHERE rank <= 20
"""

DIM_TIME_SQL = f"""
WITH {ACCEPTED_HITS_CTE}
SELECT DISTINCT strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day, strftime(ts, '%H') AS hour
FROM hits
"""

CLASSIFY_CLIENTS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, agents AS (
  SELECT user_agent, CAST(count(*) AS BIGINT) AS hits FROM hits GROUP BY user_agent
)
SELECT user_agent,
  CASE WHEN regexp_matches(user_agent, '/[^/]') THEN split_part(user_agent, '/', 1) ELSE 'others' END AS browser,
  CASE WHEN NOT regexp_matches(user_agent, '/[^/]') THEN 'others'
       WHEN contains(lower(replace(user_agent, ' ', '')), 'windows') THEN 'Windows'
       WHEN contains(lower(replace(user_agent, ' ', '')), 'macos') THEN 'macos'
       WHEN contains(lower(replace(user_agent, ' ', '')), 'linux') THEN 'linux'
       ELSE 'others' END AS os,
  hits
FROM agents
"""

SESSIONIZE_HITS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS is_new
  FROM hits WINDOW w AS (PARTITION BY ip ORDER BY ts, source_file, line_no)
), grouped AS (
  SELECT *, sum(is_new) OVER (PARTITION BY ip ORDER BY ts, source_file, line_no ROWS UNBOUNDED PRECEDING) AS grp FROM gaps
)
SELECT source_file, line_no, ip, ts,
  ip || '@' || strftime(min(ts) OVER (PARTITION BY ip, grp), '%Y-%m-%d %H:%M:%S') AS session
FROM grouped
"""

VISITS_FROM_HITS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS is_new
  FROM hits WINDOW w AS (PARTITION BY ip ORDER BY ts, source_file, line_no)
), grouped AS (
  SELECT *, sum(is_new) OVER (PARTITION BY ip ORDER BY ts, source_file, line_no ROWS UNBOUNDED PRECEDING) AS grp FROM gaps
)
SELECT source_file, line_no,
  ip || '@' || strftime(min(ts) OVER (PARTITION BY ip, grp), '%Y-%m-%d %H:%M:%S') AS session,
  CAST(row_number() OVER v AS INTEGER) AS step,
  CAST(epoch(lead(ts) OVER v) - epoch(ts) AS BIGINT) AS stay_seconds,
  strftime(ts, '%Y-%m-%d') AS datestr
FROM grouped WINDOW v AS (PARTITION BY ip, grp ORDER BY ts, source_file, line_no)
"""

FILE_ARRIVAL_LAG_SQL = """
WITH per_line AS (
  SELECT source_file, line_no, count(*) AS copies, min(ingested_at) AS arrived FROM access_log GROUP BY 1, 2
), per_file AS (
  SELECT source_file, CAST(count(*) AS BIGINT) AS lines, min(arrived) AS first_arrival,
    CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS redelivered
  FROM per_line GROUP BY 1
)
SELECT source_file, CAST(strptime(regexp_extract(source_file, '([0-9]{10})$', 1), '%Y%m%d%H') AS TIMESTAMP) AS file_hour,
  lines, first_arrival,
  CAST(epoch(first_arrival) - epoch(strptime(regexp_extract(source_file, '([0-9]{10})$', 1), '%Y%m%d%H') + INTERVAL 1 HOUR) AS BIGINT) AS lag_seconds,
  redelivered
FROM per_file
"""

WITH_TIME_PARTS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}
SELECT source_file, line_no, strftime(ts, '%Y-%m-%d') AS daystr, strftime(ts, '%H:%M:%S') AS timestr,
  strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day,
  strftime(ts, '%H') AS hour, strftime(ts, '%M') AS min
FROM hits
"""

STATIC_ASSET_SHARE_DAILY_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, paged AS (
  SELECT *, lower(split_part(request_url, '?', 1)) AS p FROM hits
), flagged AS (
  SELECT *, (p LIKE '%.css' OR p LIKE '%.js' OR p LIKE '%.png' OR p LIKE '%.gif' OR p LIKE '%.jpg'
             OR p LIKE '%.jpeg' OR p LIKE '%.ico' OR p LIKE '%.txt') AS static FROM paged
)
SELECT strftime(ts, '%Y-%m-%d') AS datestr, CAST(count(*) AS BIGINT) AS hits,
  CAST(count(*) FILTER (WHERE static) AS BIGINT) AS static_hits,
  count(*) FILTER (WHERE static) / count(*) AS static_share
FROM flagged GROUP BY 1
"""

PEAK_HOUR_DAILY_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, counted AS (
  SELECT strftime(ts, '%Y-%m-%d') AS datestr, strftime(ts, '%H') AS hour, CAST(count(*) AS BIGINT) AS pvs
  FROM hits GROUP BY 1, 2
)
SELECT datestr, hour, pvs FROM (
  SELECT *, row_number() OVER (PARTITION BY datestr ORDER BY pvs DESC, hour ASC) AS r FROM counted
) WHERE r = 1
"""

# Sessions per address (30-minute gap), steps, stays and pages, by one
# ordering of each address's hits.
VISITS_CTE = ACCEPTED_HITS_CTE + """,
gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS is_new
  FROM hits WINDOW w AS (PARTITION BY ip ORDER BY ts, source_file, line_no)
),
grouped AS (
  SELECT *, sum(is_new) OVER (PARTITION BY ip ORDER BY ts, source_file, line_no ROWS UNBOUNDED PRECEDING) AS grp FROM gaps
),
visits AS (
  SELECT *,
    ip || '@' || strftime(min(ts) OVER (PARTITION BY ip, grp), '%Y-%m-%d %H:%M:%S') AS session,
    min(ts) OVER (PARTITION BY ip, grp) AS session_start,
    row_number() OVER v AS step,
    CAST(epoch(lead(ts) OVER v) - epoch(ts) AS BIGINT) AS stay_seconds,
    split_part(request_url, '?', 1) AS page,
    lead(split_part(request_url, '?', 1)) OVER v AS next_page
  FROM grouped WINDOW v AS (PARTITION BY ip, grp ORDER BY ts, source_file, line_no)
)
"""

ENTRY_PAGES_DAILY_SQL = f"""
WITH {VISITS_CTE}
SELECT strftime(ts, '%Y-%m-%d') AS datestr, page, CAST(count(*) AS BIGINT) AS sessions FROM visits WHERE step = 1 GROUP BY 1, 2
"""

EXIT_PAGES_DAILY_SQL = f"""
WITH {VISITS_CTE}
SELECT strftime(session_start, '%Y-%m-%d') AS datestr, page, CAST(count(*) AS BIGINT) AS sessions
FROM visits WHERE stay_seconds IS NULL GROUP BY 1, 2
"""

BOUNCE_RATE_DAILY_SQL = f"""
WITH {VISITS_CTE}, per AS (
  SELECT session, min(session_start) AS s, count(*) AS n FROM visits GROUP BY session
)
SELECT strftime(s, '%Y-%m-%d') AS datestr, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS bounces, count(*) FILTER (WHERE n = 1) / count(*) AS bounce_rate
FROM per GROUP BY 1
"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH {VISITS_CTE}, per AS (
  SELECT session, count(*) AS n FROM visits GROUP BY session
), labelled AS (
  SELECT n, CASE WHEN n <= 5 THEN CAST(n AS VARCHAR) WHEN n <= 10 THEN '6-10' WHEN n <= 20 THEN '11-20'
                 WHEN n <= 50 THEN '21-50' ELSE '51+' END AS bucket FROM per
), buckets(bucket) AS (VALUES ('1'), ('2'), ('3'), ('4'), ('5'), ('6-10'), ('11-20'), ('21-50'), ('51+'))
SELECT b.bucket, CAST(count(l.n) AS BIGINT) AS sessions, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS hits
FROM buckets b LEFT JOIN labelled l ON l.bucket = b.bucket GROUP BY b.bucket
"""

SESSION_DURATION_DAILY_SQL = f"""
WITH {VISITS_CTE}, per AS (
  SELECT session, min(ts) AS s, count(*) AS n, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS d FROM visits GROUP BY session
)
SELECT strftime(s, '%Y-%m-%d') AS datestr, CAST(count(*) AS BIGINT) AS sessions, avg(n) AS avg_hits,
  avg(d) AS avg_duration_seconds, max(d) AS max_duration_seconds
FROM per GROUP BY 1
"""

PAGE_TRANSITIONS_SQL = f"""
WITH {VISITS_CTE}
SELECT page AS from_page, next_page AS to_page, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT session) AS BIGINT) AS sessions
FROM visits WHERE next_page IS NOT NULL GROUP BY 1, 2
"""

PAGE_DWELL_TIME_SQL = f"""
WITH {VISITS_CTE}
SELECT page, CAST(count(*) AS BIGINT) AS views, avg(stay_seconds) AS avg_stay_seconds, max(stay_seconds) AS max_stay_seconds
FROM visits WHERE stay_seconds IS NOT NULL GROUP BY page
"""

SESSION_SUMMARY_SQL = f"""
WITH {VISITS_CTE}
SELECT session, min(ip) AS ip, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS BIGINT) AS hits,
  CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_seconds,
  arg_min(page, step) AS entry_page, arg_max(page, step) AS exit_page, strftime(min(ts), '%Y-%m-%d') AS datestr
FROM visits GROUP BY session
"""

REFERER_LANDING_FLOWS_SQL = f"""
WITH {VISITS_CTE}
SELECT coalesce(lower(CASE WHEN regexp_full_match(from_url,
    '(?i:https?|ftp)://(?:[^/?#@]*@)?(\\[[^\\]]*\\]|[^/?#:]*)(?::[0-9]*)?(/[^?#]*)?(\\?[^#]*)?(?:#.*)?')
    THEN regexp_extract(from_url, '^(?i:https?|ftp)://(?:[^/?#@]*@)?(\\[[^\\]]*\\]|[^/?#:]*)', 1) END), '(none)') AS source,
  page, CAST(count(*) AS BIGINT) AS sessions
FROM visits WHERE step = 1 GROUP BY 1, 2
"""


# Valid IP range lines and each hit's address as a number.
RANGES_CTE = r"""
range_fields AS (
  SELECT string_split(regexp_replace(value, '\r$', ''), '|') AS f, value FROM ip_range_lines
),
ranges AS (
  SELECT CAST(f[3] AS BIGINT) AS ip_start, CAST(f[4] AS BIGINT) AS ip_end, f[7] AS province, f[8] AS city
  FROM range_fields
  WHERE NOT starts_with(value, '#') AND len(f) >= 8
    AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND try_cast(f[3] AS BIGINT) <= try_cast(f[4] AS BIGINT) AND try_cast(f[4] AS BIGINT) <= 4294967295
)
"""

_QUAD = r"0*([0-9]{1,3})\.0*([0-9]{1,3})\.0*([0-9]{1,3})\.0*([0-9]{1,3})"

LOCATED_CTE = ACCEPTED_HITS_CTE + "," + RANGES_CTE + f""",
octets AS (
  SELECT *, regexp_full_match(ip, '{_QUAD}') AS quad,
    try_cast(regexp_extract(ip, '{_QUAD}', 1) AS BIGINT) AS o1, try_cast(regexp_extract(ip, '{_QUAD}', 2) AS BIGINT) AS o2,
    try_cast(regexp_extract(ip, '{_QUAD}', 3) AS BIGINT) AS o3, try_cast(regexp_extract(ip, '{_QUAD}', 4) AS BIGINT) AS o4
  FROM hits
),
numbered AS (
  SELECT *, CASE WHEN quad AND o1 <= 255 AND o2 <= 255 AND o3 <= 255 AND o4 <= 255
                 THEN o1 * 16777216 + o2 * 65536 + o3 * 256 + o4 END AS ip_number
  FROM octets
),
located AS (
  SELECT n.*, coalesce(r.province, '未知') AS province, coalesce(r.city, '未知') AS city
  FROM numbered n LEFT JOIN ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end
)
"""

GEO_LOOKUP_SQL = f"""
WITH {LOCATED_CTE}
SELECT source_file, line_no, ip, ip_number, province, city FROM located
"""

UNMATCHED_ADDRESSES_SQL = f"""
WITH {LOCATED_CTE}
SELECT ip, CASE WHEN bool_or(ip_number IS NULL) THEN 'invalid' ELSE 'no_range' END AS reason,
  CAST(count(*) AS BIGINT) AS hits, min(ts) AS first_seen, max(ts) AS last_seen
FROM located WHERE province = '未知' GROUP BY ip
"""

_REFERER_URL = r"(?i:https?|ftp)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[0-9]*)?(/[^?#]*)?(\?[^#]*)?(?:#.*)?"

# The weblog detail: sessions, time parts, page, referer parts, client, geography.
DETAIL_CTE = VISITS_CTE + "," + RANGES_CTE + f""",
octets AS (
  SELECT *, regexp_full_match(ip, '{_QUAD}') AS quad,
    try_cast(regexp_extract(ip, '{_QUAD}', 1) AS BIGINT) AS o1, try_cast(regexp_extract(ip, '{_QUAD}', 2) AS BIGINT) AS o2,
    try_cast(regexp_extract(ip, '{_QUAD}', 3) AS BIGINT) AS o3, try_cast(regexp_extract(ip, '{_QUAD}', 4) AS BIGINT) AS o4
  FROM visits
),
numbered AS (
  SELECT *, CASE WHEN quad AND o1 <= 255 AND o2 <= 255 AND o3 <= 255 AND o4 <= 255
                 THEN o1 * 16777216 + o2 * 65536 + o3 * 256 + o4 END AS ip_number
  FROM octets
),
detail AS (
  SELECT n.source_file, n.line_no, n.ip AS remote_addr, n.session AS remote_user, n.ts AS time_local,
    strftime(n.ts, '%Y-%m-%d') AS daystr, strftime(n.ts, '%H:%M:%S') AS timestr,
    strftime(n.ts, '%Y') AS year, strftime(n.ts, '%m') AS month, strftime(n.ts, '%d') AS day, strftime(n.ts, '%H') AS hour,
    n.page AS request, n.status, n.bytes AS body_bytes_sent, n.from_url AS http_referer,
    CASE WHEN regexp_full_match(n.from_url, '{_REFERER_URL}') THEN regexp_extract(n.from_url, '^{_REFERER_URL}$', 1) END AS ref_host,
    CASE WHEN regexp_full_match(n.from_url, '{_REFERER_URL}') THEN regexp_extract(n.from_url, '^{_REFERER_URL}$', 2) END AS ref_path,
    CASE WHEN regexp_full_match(n.from_url, '{_REFERER_URL}') AND regexp_extract(n.from_url, '^{_REFERER_URL}$', 3) <> ''
         THEN substr(regexp_extract(n.from_url, '^{_REFERER_URL}$', 3), 2) END AS ref_query,
    CASE WHEN regexp_matches(n.user_agent, '/[^/]') THEN split_part(n.user_agent, '/', 1) ELSE 'others' END AS browser,
    CASE WHEN NOT regexp_matches(n.user_agent, '/[^/]') THEN 'others'
         WHEN contains(lower(replace(n.user_agent, ' ', '')), 'windows') THEN 'Windows'
         WHEN contains(lower(replace(n.user_agent, ' ', '')), 'macos') THEN 'macos'
         WHEN contains(lower(replace(n.user_agent, ' ', '')), 'linux') THEN 'linux'
         ELSE 'others' END AS os,
    coalesce(r.province, '未知') AS province, coalesce(r.city, '未知') AS city,
    strftime(n.ts, '%Y-%m-%d') AS datestr
  FROM numbered n LEFT JOIN ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end
)
"""

PVS_BY_HOUR_SQL = f"""
WITH {DETAIL_CTE}
SELECT year, month, day, hour, CAST(count(*) AS BIGINT) AS pvs FROM detail GROUP BY 1, 2, 3, 4
"""

PVS_BY_DAY_SQL = f"""
WITH {DETAIL_CTE}
SELECT CAST(count(*) AS BIGINT) AS pvs, year, month, day FROM detail GROUP BY 2, 3, 4
"""

PVS_BY_BROWSER_SQL = f"""
WITH {DETAIL_CTE}
SELECT CAST(count(*) AS BIGINT) AS pvs, browser, year, month, day FROM detail GROUP BY 2, 3, 4, 5
"""

PVS_BY_OS_SQL = f"""
WITH {DETAIL_CTE}
SELECT CAST(count(*) AS BIGINT) AS pvs, os, year, month, day FROM detail GROUP BY 2, 3, 4, 5
"""

PVS_BY_REGION_SQL = f"""
WITH {DETAIL_CTE}
SELECT CAST(count(*) AS BIGINT) AS pvs, province, city, year, month, day FROM detail GROUP BY 2, 3, 4, 5, 6
"""

DAILY_VISITORS_SQL = f"""
WITH {DETAIL_CTE}
SELECT CAST(count(*) AS BIGINT) AS uv, year, month, day FROM (SELECT DISTINCT remote_user, year, month, day FROM detail) GROUP BY 2, 3, 4
"""

DAILY_IPS_SQL = f"""
WITH {DETAIL_CTE}
SELECT CAST(count(*) AS BIGINT) AS ip, year, month, day FROM (SELECT DISTINCT remote_addr, year, month, day FROM detail) GROUP BY 2, 3, 4
"""

AVG_PVS_PER_VISITOR_SQL = f"""
WITH {DETAIL_CTE}
SELECT datestr AS day, CAST(count(*) AS DOUBLE) / count(DISTINCT remote_user) AS avgpv FROM detail GROUP BY datestr
"""

PVS_BY_REFERER_HOUR_SQL = f"""
WITH {DETAIL_CTE}
SELECT split_part(http_referer, '?', 1) AS referer_url, ref_host AS referer_host, year, month, day, hour,
  CAST(count(*) AS BIGINT) AS pv_referer_cnt
FROM detail GROUP BY http_referer, ref_host, year, month, day, hour HAVING ref_host IS NOT NULL
"""

PVS_BY_REFERER_HOUR_MERGED_SQL = f"""
WITH {DETAIL_CTE}
SELECT split_part(http_referer, '?', 1) AS referer_url, ref_host AS referer_host, year, month, day, hour,
  CAST(count(*) AS BIGINT) AS pv_referer_cnt
FROM detail WHERE ref_host IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
"""

DIM_REGION_SQL = f"""
WITH {LOCATED_CTE}
SELECT DISTINCT province, city FROM located WHERE province IS NOT NULL
"""

VISITORS_BY_PROVINCE_DAILY_SQL = f"""
WITH {DETAIL_CTE}
SELECT datestr, province, CAST(count(*) AS BIGINT) AS pvs, CAST(count(DISTINCT remote_user) AS BIGINT) AS sessions,
  CAST(count(DISTINCT remote_addr) AS BIGINT) AS ips
FROM detail GROUP BY 1, 2
"""

BROKEN_LINKS_DAILY_SQL = f"""
WITH {DETAIL_CTE}
SELECT datestr, request, http_referer, CAST(count(*) AS BIGINT) AS hits FROM detail WHERE status = 404 GROUP BY 1, 2, 3
"""

REFERER_HOSTS_DAILY_SQL = f"""
WITH {DETAIL_CTE}
SELECT datestr, lower(ref_host) AS host, CAST(count(*) AS BIGINT) AS pvs, CAST(count(DISTINCT remote_user) AS BIGINT) AS sessions
FROM detail WHERE ref_host IS NOT NULL GROUP BY 1, 2
"""

TOP_PAGES_DAILY_SQL = f"""
WITH {DETAIL_CTE}, counted AS (
  SELECT datestr, request AS page, CAST(count(*) AS BIGINT) AS pvs FROM detail GROUP BY 1, 2
)
SELECT datestr, rank, page, pvs FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY datestr ORDER BY pvs DESC, page ASC) AS INTEGER) AS rank FROM counted
) WHERE rank <= 10
"""

DAILY_KPIS_SQL = f"""
WITH {DETAIL_CTE}
SELECT datestr, CAST(count(*) AS BIGINT) AS pvs, CAST(count(DISTINCT remote_user) AS BIGINT) AS uv,
  CAST(count(DISTINCT remote_addr) AS BIGINT) AS ips, CAST(count(*) AS DOUBLE) / count(DISTINCT remote_user) AS avgpv,
  CAST(sum(body_bytes_sent) AS BIGINT) AS bytes, CAST(count(*) FILTER (WHERE status >= 500) AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE province = '未知') AS BIGINT) AS unknown_region
FROM detail GROUP BY datestr
"""

REGION_ROLLUP_DAILY_SQL = f"""
WITH {DETAIL_CTE}
SELECT datestr, 'city' AS level, province, city, CAST(count(*) AS BIGINT) AS pvs FROM detail GROUP BY 1, 3, 4
UNION ALL
SELECT datestr, 'province', province, NULL, CAST(count(*) AS BIGINT) FROM detail GROUP BY 1, 3
UNION ALL
SELECT datestr, 'total', NULL, NULL, CAST(count(*) AS BIGINT) FROM detail GROUP BY 1
"""

_IP_DAYS = """, pairs AS (SELECT DISTINCT ip, CAST(ts AS DATE) AS d FROM hits),
first_days AS (SELECT ip, min(d) AS first_d FROM pairs GROUP BY ip)"""

NEW_VS_RETURNING_IPS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}{_IP_DAYS}
SELECT strftime(d, '%Y-%m-%d') AS datestr, CAST(count(*) FILTER (WHERE d = first_d) AS BIGINT) AS new_ips,
  CAST(count(*) FILTER (WHERE d > first_d) AS BIGINT) AS returning_ips
FROM pairs JOIN first_days USING (ip) GROUP BY d
"""

ROLLING_7DAY_IPS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}{_IP_DAYS}, days AS (SELECT DISTINCT d FROM pairs)
SELECT strftime(a.d, '%Y-%m-%d') AS datestr, CAST(count(DISTINCT p.ip) FILTER (WHERE p.d = a.d) AS BIGINT) AS ips_1d,
  CAST(count(DISTINCT p.ip) AS BIGINT) AS ips_7d
FROM days a JOIN pairs p ON p.d BETWEEN a.d - INTERVAL 6 DAY AND a.d GROUP BY a.d
"""

IP_RETENTION_COHORTS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}{_IP_DAYS},
sizes AS (SELECT first_d AS cohort_date, count(*) AS size FROM first_days GROUP BY 1),
grid AS (
  SELECT cohort_date, size, CAST(unnest(range(0, date_diff('day', cohort_date, (SELECT max(d) FROM pairs)) + 1)) AS INTEGER) AS day_offset
  FROM sizes
),
counts AS (
  SELECT first_d AS cohort_date, CAST(date_diff('day', first_d, d) AS INTEGER) AS day_offset, count(*) AS ips
  FROM pairs JOIN first_days USING (ip) GROUP BY 1, 2
)
SELECT g.cohort_date, g.day_offset, CAST(coalesce(c.ips, 0) AS BIGINT) AS ips, coalesce(c.ips, 0) / g.size AS share
FROM grid g LEFT JOIN counts c USING (cohort_date, day_offset)
"""

BROWSER_OS_CUBE_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, clients AS (
  SELECT CASE WHEN regexp_matches(user_agent, '/[^/]') THEN split_part(user_agent, '/', 1) ELSE 'others' END AS browser,
    CASE WHEN NOT regexp_matches(user_agent, '/[^/]') THEN 'others'
         WHEN contains(lower(replace(user_agent, ' ', '')), 'windows') THEN 'Windows'
         WHEN contains(lower(replace(user_agent, ' ', '')), 'macos') THEN 'macos'
         WHEN contains(lower(replace(user_agent, ' ', '')), 'linux') THEN 'linux'
         ELSE 'others' END AS os
  FROM hits
)
SELECT browser, os, GROUPING(browser) = 1 AS all_browsers, GROUPING(os) = 1 AS all_os, CAST(count(*) AS BIGINT) AS pvs
FROM clients GROUP BY CUBE (browser, os)
"""

HOURLY_CHANGE_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, counts AS (
  SELECT date_trunc('hour', ts) AS hour_start, count(*) AS pvs FROM hits GROUP BY 1
), hours AS (
  SELECT unnest(generate_series((SELECT min(hour_start) FROM counts), (SELECT max(hour_start) FROM counts), INTERVAL 1 HOUR)) AS hour_start
), filled AS (
  SELECT h.hour_start, CAST(coalesce(c.pvs, 0) AS BIGINT) AS pvs FROM hours h LEFT JOIN counts c USING (hour_start)
)
SELECT hour_start, pvs, lag(pvs) OVER (ORDER BY hour_start) AS prev_pvs, pvs - lag(pvs) OVER (ORDER BY hour_start) AS change
FROM filled
"""

CLOCK_SKEW_LINES_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, f AS (
  SELECT source_file, line_no, ts, CAST(strptime(regexp_extract(source_file, '([0-9]{{10}})$', 1), '%Y%m%d%H') AS TIMESTAMP) AS file_hour
  FROM hits
)
SELECT source_file, line_no, ts, file_hour, CAST(epoch(ts) - epoch(file_hour) AS BIGINT) AS skew_seconds
FROM f WHERE ts < file_hour - INTERVAL 1 HOUR OR ts >= file_hour + INTERVAL 2 HOUR
"""


PARSE_ACCESS_LOG_SQL = f"""
WITH {ACCEPTED_HITS_CTE}
SELECT p.source_file, p.line_no, h.ts, h.ip, h.method, h.protocol, h.status, h.bytes, h.user_agent, h.request_url,
  h.from_url, p.reject_reason
FROM parsed p LEFT JOIN hits h USING (source_file, line_no)
"""

REFERER_PARTS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, refs AS (SELECT from_url, CAST(count(*) AS BIGINT) AS hits FROM hits GROUP BY from_url)
SELECT from_url,
  CASE WHEN regexp_full_match(from_url, '{_REFERER_URL}') THEN regexp_extract(from_url, '^{_REFERER_URL}$', 1) END AS ref_host,
  CASE WHEN regexp_full_match(from_url, '{_REFERER_URL}') THEN regexp_extract(from_url, '^{_REFERER_URL}$', 2) END AS ref_path,
  CASE WHEN regexp_full_match(from_url, '{_REFERER_URL}') AND regexp_extract(from_url, '^{_REFERER_URL}$', 3) <> ''
       THEN substr(regexp_extract(from_url, '^{_REFERER_URL}$', 3), 2) END AS ref_query,
  hits
FROM refs
"""

_CLOCK_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

CLEANED_HITS_CTE = f"""
cleaned AS (
  SELECT source_file, line_no, min(value) AS value FROM hit_lines GROUP BY source_file, line_no
),
cleaned_fields AS (
  SELECT *, string_split(value, ',') AS f, len(string_split(value, ',')) AS fields FROM cleaned
),
cleaned_typed AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '{_CLOCK_TEXT}') THEN CAST(try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS pts,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS pstatus,
    CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN try_cast(f[6] AS INTEGER) END AS pbytes
  FROM cleaned_fields
),
cleaned_checked AS (
  SELECT *, CASE WHEN fields <> 9 THEN 'wrong_field_count' WHEN pts IS NULL THEN 'bad_time'
                 WHEN pstatus IS NULL OR pbytes IS NULL THEN 'bad_number' END AS reason
  FROM cleaned_typed
)
"""

READ_CLEANED_HITS_SQL = f"""
WITH {CLEANED_HITS_CTE}
SELECT source_file, line_no, pts AS ts, f[2] AS ip, f[3] AS method, f[4] AS protocol, pstatus AS status, pbytes AS bytes,
  f[7] AS user_agent, f[8] AS request_url, f[9] AS from_url
FROM cleaned_checked WHERE reason IS NULL
"""

MALFORMED_HIT_LINES_SQL = f"""
WITH {CLEANED_HITS_CTE}
SELECT source_file, line_no, value, CAST(fields AS INTEGER) AS fields, reason FROM cleaned_checked WHERE reason IS NOT NULL
"""

LOAD_VISIT_FILES_SQL = f"""
WITH visit AS (
  SELECT source_file, line_no, min(value) AS value FROM visit_lines GROUP BY source_file, line_no
), vf AS (
  SELECT *, string_split(value, ',') AS f, len(string_split(value, ',')) AS fields FROM visit
), vt AS (
  SELECT *, CASE WHEN regexp_full_match(f[3], '{_CLOCK_TEXT}') THEN CAST(try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS pts,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS pstep,
    CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN try_cast(f[6] AS BIGINT) END AS pstay,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN try_cast(f[9] AS INTEGER) END AS pbytes,
    CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN try_cast(f[10] AS INTEGER) END AS pstatus
  FROM vf
)
SELECT source_file, line_no, f[1] AS session, f[2] AS remote_addr, pts AS time_local, f[4] AS request, pstatus AS status,
  pbytes AS body_bytes_sent, f[7] AS http_referer, f[8] AS http_user_agent, pstep AS step, pstay AS stay_seconds,
  regexp_extract(source_file, '([^/]+)/[^/]*$', 1) AS datestr
FROM vt
WHERE fields = 10 AND pts IS NOT NULL AND pstep IS NOT NULL AND pstay IS NOT NULL AND pbytes IS NOT NULL AND pstatus IS NOT NULL
"""

LOAD_IP_RANGES_SQL = f"""
WITH {RANGES_CTE}
SELECT ip_start, ip_end, province, city FROM ranges
"""

NEXT_PAGE_PROBABILITIES_SQL = f"""
WITH {VISITS_CTE}, moves AS (
  SELECT page AS from_page, next_page AS to_page, CAST(count(*) AS BIGINT) AS moves FROM visits WHERE next_page IS NOT NULL GROUP BY 1, 2
)
SELECT from_page, to_page, moves, moves / sum(moves) OVER (PARTITION BY from_page) AS probability FROM moves
"""

SESSIONIZE_BY_ADDRESS_AND_AGENT_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS is_new
  FROM hits WINDOW w AS (PARTITION BY ip, user_agent ORDER BY ts, source_file, line_no)
), grouped AS (
  SELECT *, sum(is_new) OVER (PARTITION BY ip, user_agent ORDER BY ts, source_file, line_no ROWS UNBOUNDED PRECEDING) AS grp FROM gaps
)
SELECT source_file, line_no, ip, user_agent, ts,
  ip || '@' || user_agent || '@' || strftime(min(ts) OVER (PARTITION BY ip, user_agent, grp), '%Y-%m-%d %H:%M:%S') AS session
FROM grouped
"""

SESSION_GAP_SWEEP_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, g AS (
  SELECT epoch(ts) - epoch(lag(ts) OVER w) AS before, epoch(lead(ts) OVER w) - epoch(ts) AS after
  FROM hits WINDOW w AS (PARTITION BY ip ORDER BY ts, source_file, line_no)
), limits(gap_seconds) AS (VALUES (300), (600), (900), (1200), (1800), (2700), (3600), (7200))
SELECT CAST(l.gap_seconds AS INTEGER) AS gap_seconds,
  CAST(count(*) FILTER (WHERE before IS NULL OR before > l.gap_seconds) AS BIGINT) AS sessions,
  count(*) / count(*) FILTER (WHERE before IS NULL OR before > l.gap_seconds) AS avg_hits,
  CAST(count(*) FILTER (WHERE (before IS NULL OR before > l.gap_seconds) AND (after IS NULL OR after > l.gap_seconds)) AS BIGINT) AS bounce_sessions
FROM g, limits l GROUP BY l.gap_seconds
"""

HOURLY_TRAFFIC_ANOMALIES_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, counts AS (
  SELECT date_trunc('hour', ts) AS hour_start, count(*) AS pvs FROM hits GROUP BY 1
), grid AS (
  SELECT unnest(generate_series(
    CAST(CAST((SELECT min(hour_start) FROM counts) AS DATE) AS TIMESTAMP),
    CAST(CAST((SELECT max(hour_start) FROM counts) AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour_start
), filled AS (
  SELECT g.hour_start, hour(g.hour_start) AS h, CAST(coalesce(c.pvs, 0) AS BIGINT) AS pvs FROM grid g LEFT JOIN counts c USING (hour_start)
), stats AS (
  SELECT *, avg(pvs) OVER (PARTITION BY h) AS mean_pvs, stddev_pop(pvs) OVER (PARTITION BY h) AS std_pvs FROM filled
)
SELECT hour_start, pvs, mean_pvs, std_pvs, (pvs - mean_pvs) / std_pvs AS z
FROM stats WHERE std_pvs > 0 AND abs(pvs - mean_pvs) > 2 * std_pvs
"""

PAGE_FUNNEL_SQL = f"""
WITH {VISITS_CTE},
s1 AS (SELECT session, min(step) AS st FROM visits WHERE starts_with(page, '/forum-') GROUP BY session),
s2 AS (SELECT v.session, min(v.step) AS st FROM visits v JOIN s1 USING (session) WHERE starts_with(v.page, '/thread-') AND v.step > s1.st GROUP BY v.session),
s3 AS (SELECT v.session, min(v.step) AS st FROM visits v JOIN s2 USING (session) WHERE starts_with(v.page, '/member.php') AND v.step > s2.st GROUP BY v.session),
counts AS (
  SELECT 1 AS step, '/forum-' AS prefix, (SELECT count(*) FROM s1) AS sessions
  UNION ALL SELECT 2, '/thread-', (SELECT count(*) FROM s2)
  UNION ALL SELECT 3, '/member.php', (SELECT count(*) FROM s3)
)
SELECT CAST(step AS INTEGER) AS step, prefix, CAST(sessions AS BIGINT) AS sessions,
  CASE WHEN (SELECT sessions FROM counts WHERE step = 1) = 0 THEN NULL
       ELSE sessions / (SELECT sessions FROM counts WHERE step = 1) END AS rate
FROM counts
"""

PAGE_PAIR_RULES_SQL = f"""
WITH {VISITS_CTE}, sp AS (SELECT DISTINCT session, page FROM visits),
n AS (SELECT count(DISTINCT session) AS n FROM sp),
pc AS (SELECT page, count(*) AS c FROM sp GROUP BY page),
pairs AS (
  SELECT a.page AS page_a, b.page AS page_b, count(*) AS both_n FROM sp a JOIN sp b ON a.session = b.session AND a.page <> b.page
  GROUP BY 1, 2
)
SELECT p.page_a, p.page_b, CAST(p.both_n AS BIGINT) AS both, p.both_n / n.n AS support, p.both_n / ca.c AS confidence,
  (p.both_n / ca.c) / (cb.c / n.n) AS lift
FROM pairs p, n JOIN pc ca ON ca.page = p.page_a JOIN pc cb ON cb.page = p.page_b
WHERE p.both_n >= 0.001 * n.n AND p.both_n >= 2
"""

BUILD_WEBLOG_DETAIL_SQL = f"""
WITH {DETAIL_CTE}
SELECT source_file, line_no, remote_addr, remote_user, time_local, daystr, timestr, year, month, day, hour, request, status,
  body_bytes_sent, http_referer, ref_host, ref_path, ref_query, browser, os, province, city, datestr
FROM detail
"""

DIM_BROWSER_SQL = f"""
WITH {ACCEPTED_HITS_CTE}
SELECT DISTINCT CASE WHEN regexp_matches(user_agent, '/[^/]') THEN split_part(user_agent, '/', 1) ELSE 'others' END AS browser
FROM hits
"""

DIM_OS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}
SELECT DISTINCT CASE WHEN NOT regexp_matches(user_agent, '/[^/]') THEN 'others'
       WHEN contains(lower(replace(user_agent, ' ', '')), 'windows') THEN 'Windows'
       WHEN contains(lower(replace(user_agent, ' ', '')), 'macos') THEN 'macos'
       WHEN contains(lower(replace(user_agent, ' ', '')), 'linux') THEN 'linux'
       ELSE 'others' END AS os
FROM hits
"""

# A late rerun ends equal to a full build, and resumed ingest equals one clean.
RERUN_LATE_DATES_SQL = f"""
WITH {DETAIL_CTE}
SELECT datestr, CAST(count(*) AS BIGINT) AS rows FROM detail GROUP BY datestr
"""

RESUME_LOG_INGEST_SQL = CLEAN_ACCESS_LOG_SQL

VISIT_FILE_CHECKS_SQL = f"""
WITH pv AS ({LOAD_VISIT_FILES_SQL}),
ordered AS (
  SELECT *, lead(time_local) OVER (PARTITION BY session ORDER BY step, time_local, source_file, line_no) AS next_time FROM pv
),
per AS (
  SELECT session, CAST(count(*) AS BIGINT) AS rows, count(DISTINCT step) AS steps, min(step) AS mn, max(step) AS mx,
    count(DISTINCT remote_addr) AS ips,
    bool_or(next_time IS NOT NULL AND (stay_seconds IS NULL OR stay_seconds <> epoch(next_time) - epoch(time_local))) AS stay_bad
  FROM ordered GROUP BY session
),
flagged AS (
  SELECT session, rows, list_sort(list_filter([
      CASE WHEN stay_bad THEN 'stay_mismatch' END,
      CASE WHEN NOT (mn = 1 AND mx = rows AND steps = rows) THEN 'step_gap' END,
      CASE WHEN ips > 1 THEN 'multi_ip' END], lambda x: x IS NOT NULL)) AS problems
  FROM per
)
SELECT session, rows, problems FROM flagged WHERE len(problems) > 0
"""


_REPORT_COUNTS = [
    ("dw_pvs_hour", "PVS_BY_HOUR_SQL"), ("dw_pvs_day", "PVS_BY_DAY_SQL"), ("dw_pvs_browser", "PVS_BY_BROWSER_SQL"),
    ("dw_pvs_os", "PVS_BY_OS_SQL"), ("dw_pvs_region", "PVS_BY_REGION_SQL"), ("dw_uv", "DAILY_VISITORS_SQL"),
    ("dw_ip", "DAILY_IPS_SQL"), ("dw_avgpv_user_d", "AVG_PVS_PER_VISITOR_SQL"), ("dw_pvs_referer_h", "PVS_BY_REFERER_HOUR_SQL"),
]


def _counts(pairs, column):
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS {column} FROM ({globals()[sql]})" for name, sql in pairs
    )


# Rows per stored table after a warehouse run, a text export or a late merge.
MERGE_LATE_REPORT_ROWS_SQL = _counts(_REPORT_COUNTS, "row_count")
EXPORT_REPORTS_DELIMITED_SQL = _counts(_REPORT_COUNTS, "lines")
WAREHOUSE_REFRESH_SQL = _counts(
    [("weblog_detail", "BUILD_WEBLOG_DETAIL_SQL"), ("dim_time", "DIM_TIME_SQL"), ("dim_browser", "DIM_BROWSER_SQL"),
     ("dim_os", "DIM_OS_SQL"), ("dim_region", "DIM_REGION_SQL"), *_REPORT_COUNTS],
    "row_count",
)


CRAWLER_SESSIONS_DAILY_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS is_new
  FROM hits WINDOW w AS (PARTITION BY ip, user_agent ORDER BY ts, source_file, line_no)
), grouped AS (
  SELECT *, sum(is_new) OVER (PARTITION BY ip, user_agent ORDER BY ts, source_file, line_no ROWS UNBOUNDED PRECEDING) AS grp
  FROM gaps
), per AS (
  SELECT min(ts) AS s, count(*) AS n,
    bool_or(lower(user_agent) LIKE '%bot%' OR lower(user_agent) LIKE '%spider%' OR lower(user_agent) LIKE '%crawl%') AS crawler
  FROM grouped GROUP BY ip, user_agent, grp
)
SELECT strftime(s, '%Y-%m-%d') AS datestr, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE crawler) AS BIGINT) AS crawler_sessions, CAST(sum(n) AS BIGINT) AS pvs,
  CAST(coalesce(sum(n) FILTER (WHERE crawler), 0) AS BIGINT) AS crawler_pvs,
  count(*) FILTER (WHERE crawler) / count(*) AS crawler_session_share,
  coalesce(sum(n) FILTER (WHERE crawler), 0) / sum(n) AS crawler_pv_share
FROM per GROUP BY 1
"""



_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*"
_URI_CHARS = r"(?:[A-Za-z0-9\-_.!~*'();/?:@&=+$,\[\]#]|%[0-9A-Fa-f]{2}|[^\x00-\x7F\p{Z}\p{Cc}])*"


def _refer(c: str) -> str:
    """SQL for the decoded referer path of column ``c``."""
    chars = _URI_CHARS.replace("'", "''")
    valid = (
        f"({c} = '' OR (regexp_full_match({c}, '{chars}') AND regexp_full_match({c}, '[^#]*(#[^#]*)?')"
        f" AND NOT regexp_matches(regexp_extract({c}, '^([^?#]*)', 1), '[\\[\\]]')"
        f" AND (NOT regexp_matches({c}, '^[^/?#]*:') OR regexp_matches({c}, '^{_SCHEME}:'))"
        f" AND NOT regexp_full_match({c}, '({_SCHEME}:)?(//)?')))"
    )
    raw = f"regexp_extract({c}, '^(?:{_SCHEME}:)?(?://[^/?#]*)?([^?#]*)', 1)"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = '-' OR NOT {valid} THEN '未知' "
        f"WHEN regexp_matches({c}, '^{_SCHEME}:[^/]') THEN '' "
        f"ELSE coalesce(try(url_decode({raw})), '未知') END"
    )


_CLIENT = """
    CASE WHEN regexp_matches({a}, '/[^/]') THEN split_part({a}, '/', 1) ELSE 'others' END AS browser,
    CASE WHEN NOT regexp_matches({a}, '/[^/]') THEN 'others'
         WHEN contains(lower(replace({a}, ' ', '')), 'windows') THEN 'Windows'
         WHEN contains(lower(replace({a}, ' ', '')), 'macos') THEN 'macos'
         WHEN contains(lower(replace({a}, ' ', '')), 'linux') THEN 'linux'
         ELSE 'others' END AS os"""

REFERER_PATHS_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, refs AS (SELECT from_url, CAST(count(*) AS BIGINT) AS hits FROM hits GROUP BY from_url)
SELECT from_url, {_refer("from_url")} AS refer, hits FROM refs
"""

HIT_DETAIL_DIRECT_SQL = f"""
WITH {ACCEPTED_HITS_CTE}
SELECT source_file, line_no, ip, split_part(request_url, '?', 1) AS request_url, {_refer("from_url")} AS refer,
  strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day, strftime(ts, '%H') AS hour,
  strftime(ts, '%M') AS min, {_CLIENT.format(a="user_agent")}
FROM hits
"""

HIT_DETAIL_EXPORT_SQL = f"""
WITH {CLEANED_HITS_CTE}, kept AS (
  SELECT source_file, line_no, pts AS ts, f[2] AS ip, f[7] AS user_agent, f[8] AS request_url, f[9] AS from_url
  FROM cleaned_checked WHERE reason IS NULL
)
SELECT source_file, line_no, ip, split_part(request_url, '?', 1) AS request_url, {_refer("from_url")} AS refer,
  strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day, strftime(ts, '%H') AS hour,
  strftime(ts, '%M') AS min, {_CLIENT.format(a="user_agent")}
FROM kept
"""

VISIT_DETAIL_CTE = RANGES_CTE + f""",
pv AS ({LOAD_VISIT_FILES_SQL}),
numbered AS (
  SELECT *, CASE WHEN regexp_full_match(remote_addr, '{_QUAD}')
      AND try_cast(regexp_extract(remote_addr, '{_QUAD}', 1) AS BIGINT) <= 255 AND try_cast(regexp_extract(remote_addr, '{_QUAD}', 2) AS BIGINT) <= 255
      AND try_cast(regexp_extract(remote_addr, '{_QUAD}', 3) AS BIGINT) <= 255 AND try_cast(regexp_extract(remote_addr, '{_QUAD}', 4) AS BIGINT) <= 255
    THEN try_cast(regexp_extract(remote_addr, '{_QUAD}', 1) AS BIGINT) * 16777216 + try_cast(regexp_extract(remote_addr, '{_QUAD}', 2) AS BIGINT) * 65536
       + try_cast(regexp_extract(remote_addr, '{_QUAD}', 3) AS BIGINT) * 256 + try_cast(regexp_extract(remote_addr, '{_QUAD}', 4) AS BIGINT) END AS ip_number
  FROM pv
),
detail AS (
SELECT n.source_file, n.line_no, n.remote_addr, n.session AS remote_user, n.time_local,
  strftime(n.time_local, '%Y-%m-%d') AS daystr, strftime(n.time_local, '%H:%M:%S') AS timestr,
  strftime(n.time_local, '%Y') AS year, strftime(n.time_local, '%m') AS month, strftime(n.time_local, '%d') AS day,
  strftime(n.time_local, '%H') AS hour, split_part(n.request, '?', 1) AS request, n.status, n.body_bytes_sent, n.http_referer,
  CASE WHEN regexp_full_match(n.http_referer, '{_REFERER_URL}') THEN regexp_extract(n.http_referer, '^{_REFERER_URL}$', 1) END AS ref_host,
  CASE WHEN regexp_full_match(n.http_referer, '{_REFERER_URL}') THEN regexp_extract(n.http_referer, '^{_REFERER_URL}$', 2) END AS ref_path,
  CASE WHEN regexp_full_match(n.http_referer, '{_REFERER_URL}') AND regexp_extract(n.http_referer, '^{_REFERER_URL}$', 3) <> ''
       THEN substr(regexp_extract(n.http_referer, '^{_REFERER_URL}$', 3), 2) END AS ref_query,
  {_CLIENT.format(a="n.http_user_agent")},
  coalesce(r.province, '未知') AS province, coalesce(r.city, '未知') AS city, n.datestr
FROM numbered n LEFT JOIN ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end

)
"""

WEBLOG_DETAIL_FROM_VISITS_SQL = f"""
WITH {VISIT_DETAIL_CTE}
SELECT * FROM detail
"""



SEARCH_KEYWORDS_DAILY_SQL = f"""
WITH {DETAIL_CTE}, params AS (
  SELECT datestr,
    list_filter(string_split(ref_query, '&'), lambda p: split_part(p, '=', 1) IN ('wd', 'q'))[1] AS param
  FROM detail WHERE ref_query IS NOT NULL
), words AS (
  SELECT datestr,
    regexp_replace(regexp_replace(lower(try(url_decode(replace(regexp_extract(param, '^[^=]*=(.*)$', 1), '+', ' ')))),
      '[\\s\\p{{Z}}]+', ' ', 'g'), '^ | $', '', 'g') AS keyword
  FROM params WHERE param IS NOT NULL
)
SELECT datestr, keyword, CAST(count(*) AS BIGINT) AS pvs FROM words WHERE keyword <> '' GROUP BY 1, 2
"""

THREAD_VIEWS_DAILY_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, requests AS (
  SELECT strftime(ts, '%Y-%m-%d') AS datestr, ip, request_url, string_split(substr(request_url, 12), '&') AS params FROM hits
), threads AS (
  SELECT datestr, ip, CASE
    WHEN regexp_matches(request_url, '^/thread-[0-9]+-') THEN regexp_extract(request_url, '^/thread-([0-9]+)-', 1)
    WHEN starts_with(request_url, '/forum.php?') AND list_contains(params, 'mod=viewthread')
      THEN substr(list_filter(params, lambda p: regexp_full_match(p, 'tid=[0-9]+'))[1], 5) END AS thread
  FROM requests
)
SELECT datestr, thread, CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT ip) AS BIGINT) AS readers
FROM threads WHERE thread IS NOT NULL GROUP BY 1, 2
"""

REFERER_SEARCH_ENGINES_DAILY_SQL = f"""
WITH {VISITS_CTE}
SELECT strftime(ts, '%Y-%m-%d') AS datestr, lower(regexp_extract(from_url, '^{_REFERER_URL}$', 1)) AS host,
  CAST(count(*) AS BIGINT) AS sessions
FROM visits
WHERE step = 1 AND regexp_full_match(from_url, '{_REFERER_URL}')
  AND regexp_matches(regexp_extract(from_url, '^{_REFERER_URL}$', 3), '^\\?(.*&)?(wd|q)=')
GROUP BY 1, 2
"""

SESSION_SUMMARY_BY_AGENT_SQL = f"""
WITH {VISITS_CTE}, agent_gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS starts
  FROM visits WINDOW w AS (PARTITION BY ip, user_agent ORDER BY ts, source_file, line_no)
), agent_visits AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip, user_agent ORDER BY ts, source_file, line_no ROWS UNBOUNDED PRECEDING) AS visit,
    row_number() OVER (PARTITION BY ip, user_agent ORDER BY ts, source_file, line_no) AS place
  FROM agent_gaps
)
SELECT ip || '@' || user_agent || '@' || strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS session, ip, user_agent,
  min(session) AS address_session, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS BIGINT) AS hits,
  CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_seconds,
  arg_min(page, place) AS entry_page, arg_max(page, place) AS exit_page, strftime(min(ts), '%Y-%m-%d') AS datestr
FROM agent_visits GROUP BY ip, user_agent, visit
"""

LOG_COMPLETENESS_DAILY_SQL = """
WITH named AS (
  SELECT DISTINCT source_file, line_no, split_part(source_file, '/', 1) AS server,
    try_strptime(right(source_file, 10), '%Y%m%d%H') AS hour
  FROM access_log WHERE regexp_full_match(source_file, '[^/]+/access\\.log\\.[0-9]{10}')
), files AS (
  SELECT server, hour, count(*) AS lines, max(line_no) - count(*) FILTER (line_no >= 1) AS missing
  FROM named WHERE hour IS NOT NULL GROUP BY server, hour
), days AS (
  SELECT server, unnest(generate_series((SELECT min(hour)::DATE FROM files), (SELECT max(hour)::DATE FROM files), INTERVAL 1 DAY)) AS day
  FROM (SELECT DISTINCT server FROM files)
), hours AS (
  SELECT server, day, unnest(range(24)) AS h FROM days
), joined AS (
  SELECT hours.server, day, h, lines, missing
  FROM hours LEFT JOIN files ON files.server = hours.server AND files.hour = day + to_hours(h)
)
SELECT server, strftime(day, '%Y-%m-%d') AS datestr, CAST(count(lines) AS BIGINT) AS files,
  coalesce(list(lpad(h::VARCHAR, 2, '0') ORDER BY h) FILTER (lines IS NULL), []) AS missing_hours,
  CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines, CAST(coalesce(sum(missing), 0) AS BIGINT) AS missing_lines,
  count(lines) = 24 AND coalesce(sum(missing), 0) = 0 AS complete
FROM joined GROUP BY server, day
"""

DETAIL_FOR_DATES_SQL = f"""
WITH {DETAIL_CTE}
SELECT source_file, line_no, remote_addr, remote_user, time_local, daystr, timestr, year, month, day, hour, request, status,
  body_bytes_sent, http_referer, ref_host, ref_path, ref_query, browser, os, province, city, datestr
FROM detail WHERE datestr IN ((SELECT min(datestr) FROM detail), (SELECT max(datestr) FROM detail))
"""



TRAFFIC_CUBE_SQL = f"""
WITH {DETAIL_CTE}
SELECT year, month, day, hour, browser, os, province, city, CAST(count(*) AS BIGINT) AS pvs FROM detail GROUP BY ALL
"""

IPS_BY_DATE_RANGE_SQL = f"""
WITH {ACCEPTED_HITS_CTE}, seen AS (SELECT DISTINCT CAST(ts AS DATE) AS d, ip FROM hits), ranges AS (
  SELECT CAST(date_trunc('week', d) AS DATE) AS from_date, CAST(date_trunc('week', d) AS DATE) + 6 AS to_date FROM seen
  UNION SELECT CAST(date_trunc('month', d) AS DATE), last_day(d) FROM seen
  UNION SELECT min(d), max(d) FROM seen
)
SELECT from_date, to_date, CAST(count(DISTINCT ip) AS BIGINT) AS ips FROM ranges JOIN seen ON d BETWEEN from_date AND to_date GROUP BY 1, 2
"""

HITS_OF_ADDRESSES_SQL = BUILD_WEBLOG_DETAIL_SQL + """WHERE remote_addr IN (
  SELECT remote_addr FROM detail WHERE status = 404 GROUP BY remote_addr ORDER BY count(*) DESC, remote_addr LIMIT 10
)
"""

FORUM_SEARCH_OUTCOMES_SQL = f"""
WITH {VISITS_CTE}, marked AS (
  SELECT session, step, CASE WHEN page = '/search.php' THEN regexp_replace(regexp_replace(lower(try(url_decode(replace(substr(
      list_filter(string_split(substr(request_url, 13), '&'), lambda p: starts_with(p, 'srchtxt='))[1], 9), '+', ' ')))),
      '[\\s\\p{{Z}}]+', ' ', 'g'), '^ | $', '', 'g') END AS keyword,
    regexp_matches(request_url, '^/thread-[0-9]+-') OR (page = '/forum.php'
      AND list_contains(string_split(substr(request_url, 12), '&'), 'mod=viewthread')
      AND len(list_filter(string_split(substr(request_url, 12), '&'), lambda p: regexp_full_match(p, 'tid=[0-9]+'))) > 0) AS views_thread
  FROM visits
), searches AS (SELECT * FROM marked WHERE keyword <> ''), ends AS (
  SELECT session, step, keyword, coalesce(lead(step) OVER (PARTITION BY session ORDER BY step), 1000000000) AS until FROM searches
), judged AS (
  SELECT e.*, EXISTS (SELECT 1 FROM marked m WHERE m.session = e.session AND m.views_thread AND m.step > e.step AND m.step < e.until) AS ok
  FROM ends e
)
SELECT keyword, CAST(count(*) AS BIGINT) AS searches, CAST(count(DISTINCT session) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS successes, count(*) FILTER (WHERE ok) / count(*) AS success_rate
FROM judged GROUP BY 1
"""

_PAGEVIEW_COUNT = f"""
SELECT 'pageviews' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({LOAD_VISIT_FILES_SQL})
"""

_VISIT_DIMENSIONS = [
    ("weblog_detail", "SELECT * FROM detail"),
    ("dim_time", "SELECT DISTINCT year, month, day, hour FROM detail"),
    ("dim_browser", "SELECT DISTINCT browser FROM detail"),
    ("dim_os", "SELECT DISTINCT os FROM detail"),
    ("dim_region", "SELECT DISTINCT province, city FROM detail WHERE province IS NOT NULL"),
]

WAREHOUSE_REFRESH_FROM_VISITS_SQL = _PAGEVIEW_COUNT + "UNION ALL\n" + "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (WITH {VISIT_DETAIL_CTE} {body})"
     for name, body in _VISIT_DIMENSIONS]
    + [f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({globals()[sql].replace(DETAIL_CTE, VISIT_DETAIL_CTE)})"
       for name, sql in _REPORT_COUNTS]
)


PLAIN_SQL = {
    "traffic_cube": TRAFFIC_CUBE_SQL,
    "ips_by_date_range": IPS_BY_DATE_RANGE_SQL,
    "hits_of_addresses": HITS_OF_ADDRESSES_SQL,
    "forum_search_outcomes": FORUM_SEARCH_OUTCOMES_SQL,
    "thread_views_daily": THREAD_VIEWS_DAILY_SQL,
    "referer_search_engines_daily": REFERER_SEARCH_ENGINES_DAILY_SQL,
    "session_summary_by_agent": SESSION_SUMMARY_BY_AGENT_SQL,
    "log_completeness_daily": LOG_COMPLETENESS_DAILY_SQL,
    "dedupe_access_log": DEDUPE_ACCESS_LOG_SQL,
    "clean_access_log": CLEAN_ACCESS_LOG_SQL,
    "access_log_rejects": ACCESS_LOG_REJECTS_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "status_codes_daily": STATUS_CODES_DAILY_SQL,
    "bytes_served_hourly": BYTES_SERVED_HOURLY_SQL,
    "crawler_share_daily": CRAWLER_SHARE_DAILY_SQL,
    "top_addresses_daily": TOP_ADDRESSES_DAILY_SQL,
    "dim_time": DIM_TIME_SQL,
    "classify_clients": CLASSIFY_CLIENTS_SQL,
    "sessionize_hits": SESSIONIZE_HITS_SQL,
    "visits_from_hits": VISITS_FROM_HITS_SQL,
    "file_arrival_lag": FILE_ARRIVAL_LAG_SQL,
    "with_time_parts": WITH_TIME_PARTS_SQL,
    "static_asset_share_daily": STATIC_ASSET_SHARE_DAILY_SQL,
    "peak_hour_daily": PEAK_HOUR_DAILY_SQL,
    "entry_pages_daily": ENTRY_PAGES_DAILY_SQL,
    "exit_pages_daily": EXIT_PAGES_DAILY_SQL,
    "bounce_rate_daily": BOUNCE_RATE_DAILY_SQL,
    "session_length_histogram": SESSION_LENGTH_HISTOGRAM_SQL,
    "session_duration_daily": SESSION_DURATION_DAILY_SQL,
    "page_transitions": PAGE_TRANSITIONS_SQL,
    "page_dwell_time": PAGE_DWELL_TIME_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "referer_landing_flows": REFERER_LANDING_FLOWS_SQL,
    "geo_lookup": GEO_LOOKUP_SQL,
    "unmatched_addresses": UNMATCHED_ADDRESSES_SQL,
    "pvs_by_hour": PVS_BY_HOUR_SQL,
    "pvs_by_day": PVS_BY_DAY_SQL,
    "pvs_by_browser": PVS_BY_BROWSER_SQL,
    "pvs_by_os": PVS_BY_OS_SQL,
    "pvs_by_region": PVS_BY_REGION_SQL,
    "daily_visitors": DAILY_VISITORS_SQL,
    "daily_ips": DAILY_IPS_SQL,
    "avg_pvs_per_visitor": AVG_PVS_PER_VISITOR_SQL,
    "pvs_by_referer_hour": PVS_BY_REFERER_HOUR_SQL,
    "pvs_by_referer_hour_merged": PVS_BY_REFERER_HOUR_MERGED_SQL,
    "dim_region": DIM_REGION_SQL,
    "visitors_by_province_daily": VISITORS_BY_PROVINCE_DAILY_SQL,
    "broken_links_daily": BROKEN_LINKS_DAILY_SQL,
    "referer_hosts_daily": REFERER_HOSTS_DAILY_SQL,
    "top_pages_daily": TOP_PAGES_DAILY_SQL,
    "daily_kpis": DAILY_KPIS_SQL,
    "region_rollup_daily": REGION_ROLLUP_DAILY_SQL,
    "new_vs_returning_ips": NEW_VS_RETURNING_IPS_SQL,
    "rolling_7day_ips": ROLLING_7DAY_IPS_SQL,
    "ip_retention_cohorts": IP_RETENTION_COHORTS_SQL,
    "browser_os_cube": BROWSER_OS_CUBE_SQL,
    "hourly_change": HOURLY_CHANGE_SQL,
    "clock_skew_lines": CLOCK_SKEW_LINES_SQL,
    "parse_access_log": PARSE_ACCESS_LOG_SQL,
    "referer_parts": REFERER_PARTS_SQL,
    "read_cleaned_hits": READ_CLEANED_HITS_SQL,
    "malformed_hit_lines": MALFORMED_HIT_LINES_SQL,
    "load_visit_files": LOAD_VISIT_FILES_SQL,
    "load_ip_ranges": LOAD_IP_RANGES_SQL,
    "next_page_probabilities": NEXT_PAGE_PROBABILITIES_SQL,
    "sessionize_by_address_and_agent": SESSIONIZE_BY_ADDRESS_AND_AGENT_SQL,
    "session_gap_sweep": SESSION_GAP_SWEEP_SQL,
    "hourly_traffic_anomalies": HOURLY_TRAFFIC_ANOMALIES_SQL,
    "page_funnel": PAGE_FUNNEL_SQL,
    "page_pair_rules": PAGE_PAIR_RULES_SQL,
    "visit_file_checks": VISIT_FILE_CHECKS_SQL,
    "merge_late_report_rows": MERGE_LATE_REPORT_ROWS_SQL,
    "export_reports_delimited": EXPORT_REPORTS_DELIMITED_SQL,
    "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
    "crawler_sessions_daily": CRAWLER_SESSIONS_DAILY_SQL,
    "referer_paths": REFERER_PATHS_SQL,
    "hit_detail_direct": HIT_DETAIL_DIRECT_SQL,
    "hit_detail_export": HIT_DETAIL_EXPORT_SQL,
    "weblog_detail_from_visits": WEBLOG_DETAIL_FROM_VISITS_SQL,
    "search_keywords_daily": SEARCH_KEYWORDS_DAILY_SQL,
    "detail_for_dates": DETAIL_FOR_DATES_SQL,
    "warehouse_refresh_from_visits": WAREHOUSE_REFRESH_FROM_VISITS_SQL,
    "build_weblog_detail": BUILD_WEBLOG_DETAIL_SQL,
    "dim_browser": DIM_BROWSER_SQL,
    "dim_os": DIM_OS_SQL,
    "rerun_late_dates": RERUN_LATE_DATES_SQL,
    "resume_log_ingest": RESUME_LOG_INGEST_SQL,
}

