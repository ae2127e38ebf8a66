"""Plain-SQL statements of what the jobs return, in DuckDB's dialect.

Each constant states, as an independent plain-SQL query over the input
tables (registered as views under their table names), what one job must
return. The test suite runs them in DuckDB and compares the results with
the Spark jobs. They are specifications, not the implementation.
"""

from __future__ import annotations

from adlens.schema import DOUBLE, INT, LOG_COLUMNS, LOG_FIELDS

# The eleven measures, each with its own condition.
_WIN = "adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1"
_BID = "adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0"
MEASURES_SQL = f"""
    CAST(count_if(requestmode = 1 AND processnode >= 1) AS BIGINT) AS ysqq,
    CAST(count_if(requestmode = 1 AND processnode >= 2) AS BIGINT) AS yxqq,
    CAST(count_if(requestmode = 1 AND processnode = 3) AS BIGINT) AS ggqq,
    CAST(count_if({_BID}) AS BIGINT) AS cyjjs,
    CAST(count_if({_WIN}) AS BIGINT) AS jjcgs,
    CAST(count_if(requestmode = 2 AND iseffective = 1) AS BIGINT) AS zss,
    CAST(count_if(requestmode = 3 AND iseffective = 1) AS BIGINT) AS djs,
    CAST(count_if(requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS mjzss,
    CAST(count_if(requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS mjdjs,
    sum(CASE WHEN {_WIN} THEN winprice / 1000.0 ELSE 0.0 END) AS xiaofei,
    sum(CASE WHEN {_WIN} THEN adpayment / 1000.0 ELSE 0.0 END) AS chengben"""

# The same slots under the legacy first-match rules.
FIRST_MATCH_MEASURES_SQL = f"""
    CAST(count_if(requestmode = 1 AND processnode >= 1) AS BIGINT) AS ysqq,
    CAST(0 AS BIGINT) AS yxqq,
    CAST(0 AS BIGINT) AS ggqq,
    CAST(count_if(({_BID}) OR ({_WIN})) AS BIGINT) AS cyjjs,
    CAST(count_if(({_WIN}) AND NOT ({_BID})) AS BIGINT) AS jjcgs,
    CAST(count_if(requestmode IN (2, 3) AND iseffective = 1) AS BIGINT) AS zss,
    CAST(count_if(requestmode = 3 AND iseffective = 1) AS BIGINT) AS djs,
    CAST(count_if(requestmode IN (2, 3) AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS mjzss,
    CAST(count_if(requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS BIGINT) AS mjdjs,
    sum(CASE WHEN {_WIN} THEN winprice / 1000.0 ELSE 0.0 END) AS xiaofei,
    sum(CASE WHEN {_WIN} THEN adpayment / 1000.0 ELSE 0.0 END) AS chengben"""

REGION_KPIS_SQL = f"SELECT provincename, cityname, {MEASURES_SQL} FROM ad_events GROUP BY ALL"
REGION_KPIS_FIRST_MATCH_SQL = f"SELECT provincename, cityname, {FIRST_MATCH_MEASURES_SQL} FROM ad_events GROUP BY ALL"
REGION_KPIS_BY_PROVINCE_SQL = f"SELECT provincename, {MEASURES_SQL} FROM ad_events GROUP BY ALL"
KPIS_BY_CHANNEL_SQL = f"SELECT adplatformproviderid, {MEASURES_SQL} FROM ad_events GROUP BY ALL"
KPIS_BY_ADVERTISER_SQL = f"SELECT advertisersid, {MEASURES_SQL} FROM ad_events GROUP BY ALL"
KPIS_BY_AD_SLOT_SQL = f"SELECT adspacetype, adspacetypename, {MEASURES_SQL} FROM ad_events GROUP BY ALL"
HOURLY_KPIS_SQL = f"SELECT substr(requestdate, 1, 13) AS hour, {MEASURES_SQL} FROM ad_events GROUP BY ALL"
DAILY_REGION_KPIS_SQL = (f"SELECT substr(requestdate, 1, 10) AS day, provincename, cityname, {MEASURES_SQL} "
                         "FROM ad_events GROUP BY ALL")

DEVICE_CODES_SQL = """
    CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END
        AS os_code,
    CASE WHEN networkmannername = 'WIFI' THEN 'D00020001 ' WHEN networkmannername = '4G' THEN 'D00020002'
         WHEN networkmannername = '3G' THEN 'D00020003' WHEN networkmannername = '2G' THEN 'D00020004'
         ELSE 'D00020005' END AS net_code,
    CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002'
         WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END AS isp_code"""
KPIS_BY_DEVICE_SEGMENT_SQL = f"SELECT {DEVICE_CODES_SQL}, {MEASURES_SQL} FROM ad_events GROUP BY ALL"

CITY_COUNTS_SQL = "SELECT provincename, cityname, count(*) AS pccount FROM ad_events GROUP BY ALL"
COUNT_PROVINCES_SQL = "SELECT count(DISTINCT provincename) AS provinces FROM ad_events"
PROVINCE_RANKING_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pccount DESC, provincename ASC NULLS FIRST) AS INTEGER) AS rank,
       provincename, pccount
FROM (SELECT provincename, count(*) AS pccount FROM ad_events GROUP BY ALL)
QUALIFY rank <= 20"""
CITY_RANKING_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY provincename ASC NULLS FIRST, pccount DESC, cityname ASC NULLS FIRST)
            AS INTEGER) AS rank, provincename, cityname, pccount
FROM (SELECT provincename, cityname, count(*) AS pccount FROM ad_events GROUP BY ALL)
QUALIFY rank <= 20"""
CITY_RANKING_OVERALL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pccount DESC, provincename ASC NULLS FIRST, cityname ASC NULLS FIRST)
            AS INTEGER) AS rank, provincename, cityname, pccount
FROM (SELECT provincename, cityname, count(*) AS pccount FROM ad_events GROUP BY ALL)"""

# App dictionary: first colon splits ID from name, the name ends at the second colon,
# and the line with the greatest number wins.
APP_DICTIONARY_SQL = """
SELECT split_part(line, ':', 1) AS appid, arg_max(split_part(line, ':', 2), line_no) AS appname
FROM app_dict_lines WHERE contains(line, ':') GROUP BY 1"""
PARSE_APP_DICTIONARY_SQL = APP_DICTIONARY_SQL
STOP_WORD_SET_SQL = "SELECT DISTINCT line AS word FROM stop_word_lines"
APP_DICTIONARY_LOAD_SQL = f"""
WITH d AS ({APP_DICTIONARY_SQL})
SELECT appid, appname FROM app_names WHERE appid NOT IN (SELECT appid FROM d)
UNION ALL SELECT appid, appname FROM d"""
MISSING_APP_IDS_SQL = f"""
WITH d AS ({APP_DICTIONARY_SQL})
SELECT appid, count(*) AS events FROM ad_events
WHERE appid IS NOT NULL AND appid <> '' AND appid NOT IN (SELECT appid FROM d) GROUP BY 1"""
_FILLED_NAME = """CASE WHEN e.appname IS NOT NULL AND e.appname <> '' THEN e.appname
                       WHEN d.appid IS NOT NULL THEN d.appname ELSE '不明确' END"""
FILL_APP_NAMES_SQL = f"""
WITH d AS ({APP_DICTIONARY_SQL})
SELECT e.sessionid, e.appid, {_FILLED_NAME} AS appname FROM ad_events e LEFT JOIN d ON e.appid = d.appid"""
KPIS_BY_APP_SQL = f"""
WITH d AS ({APP_DICTIONARY_SQL}),
n AS (SELECT e.*, {_FILLED_NAME} AS filled FROM ad_events e LEFT JOIN d ON e.appid = d.appid)
SELECT filled AS appname, {MEASURES_SQL} FROM n GROUP BY 1"""
TOP_APPS_BY_REQUESTS_SQL = f"""
WITH d AS ({APP_DICTIONARY_SQL}),
n AS (SELECT {_FILLED_NAME} AS appname, count_if(e.requestmode = 1 AND e.processnode >= 1) AS ysqq
      FROM ad_events e LEFT JOIN d ON e.appid = d.appid GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY ysqq DESC, appname) AS INTEGER) AS rank, appname, CAST(ysqq AS BIGINT) AS ysqq
FROM n QUALIFY rank <= 10"""

# Raw log parsing: numbers as the JVM reads them, anything else 0.
_INT_FIELD = ("COALESCE(CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+') "
              "THEN TRY_CAST(f[{i}] AS INTEGER) END, 0)")
_DOUBLE_FIELD = ("COALESCE(CASE WHEN regexp_full_match(trim(f[{i}]), '(?i)[+-]?(nan|inf|infinity)') "
                 "AND NOT regexp_full_match(trim(f[{i}]), '[+-]?(NaN|Infinity)') THEN NULL "
                 "WHEN regexp_full_match(trim(f[{i}]), '[+-]?0[xX][0-9a-fA-F]+[pP][+-]?[0-9]+') "
                 "THEN (CASE WHEN starts_with(trim(f[{i}]), '-') THEN -1 ELSE 1 END) * "
                 "CAST(('0x' || regexp_extract(trim(f[{i}]), '0[xX]([0-9a-fA-F]+)', 1))::UBIGINT AS DOUBLE) * "
                 "pow(2, CAST(regexp_extract(trim(f[{i}]), '[pP]([+-]?[0-9]+)', 1) AS INTEGER)) "
                 "ELSE TRY_CAST(regexp_replace(trim(f[{i}]), '[fFdD]$', '') AS DOUBLE) END, 0)")


def _raw_events_sql() -> str:
    cols = []
    for pos, (name, kind) in enumerate(LOG_FIELDS, start=1):
        if kind == INT:
            cols.append(_INT_FIELD.format(i=pos) + f" AS {name}")
        elif kind == DOUBLE:
            cols.append(_DOUBLE_FIELD.format(i=pos) + f" AS {name}")
        else:
            cols.append(f"f[{pos}] AS {name}")
    return ("SELECT " + ",\n  ".join(cols) +
            "\nFROM (SELECT string_split(line, ',') AS f FROM log_lines) WHERE len(f) >= 85")


RAW_EVENTS_SQL = _raw_events_sql()
INGEST_LOG_LINES_SQL = RAW_EVENTS_SQL
ENRICHED_EVENTS_SQL = f"""
SELECT e.* REPLACE (CASE WHEN e.appname IS NOT NULL AND e.appname <> '' THEN e.appname ELSE d.appname END AS appname)
FROM ({RAW_EVENTS_SQL}) e LEFT JOIN app_names d ON e.appid = d.appid WHERE e.appid <> ''"""
REGION_KPIS_FROM_RAW_LINES_SQL = f"SELECT provincename, cityname, {MEASURES_SQL} FROM ({RAW_EVENTS_SQL}) GROUP BY ALL"
_RAW_NAMED = f"""
WITH d AS ({APP_DICTIONARY_SQL}),
e AS (SELECT * FROM ({RAW_EVENTS_SQL}) WHERE appid <> '')
SELECT {_FILLED_NAME} AS appname, e.requestmode, e.processnode FROM e LEFT JOIN d ON e.appid = d.appid"""
APP_REQUEST_FUNNEL_SQL = f"""
SELECT appname, CAST(count_if(requestmode = 1 AND processnode >= 1) AS BIGINT) AS ysqq,
       CAST(0 AS BIGINT) AS yxqq, CAST(0 AS BIGINT) AS ggqq
FROM ({_RAW_NAMED}) GROUP BY 1"""
APP_REQUEST_FUNNEL_INDEPENDENT_SQL = f"""
SELECT appname, CAST(count_if(requestmode = 1 AND processnode >= 1) AS BIGINT) AS ysqq,
       CAST(count_if(requestmode = 1 AND processnode >= 2) AS BIGINT) AS yxqq,
       CAST(count_if(requestmode = 1 AND processnode = 3) AS BIGINT) AS ggqq
FROM ({_RAW_NAMED}) GROUP BY 1"""
REJECTED_LOG_LINES_SQL = """
SELECT file_name, line_no, line, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields
FROM log_lines WHERE len(string_split(line, ',')) < 85"""
REDELIVERED_LOG_LINES_SQL = """
SELECT file_name, line_no, count(*) AS copies FROM log_lines GROUP BY 1, 2 HAVING count(*) > 1"""
SPLIT_LOG_LINES_SQL = """
SELECT file_name, line_no, string_split(line, ',') AS fields FROM log_lines WHERE len(string_split(line, ',')) >= 85"""

# Device identifiers in priority order.
_IDS = [("imei", "IM:"), ("imeimd5", "IMD:"), ("imeisha1", "IMS:"), ("idfa", "ID:"), ("idfamd5", "IDM:"),
        ("idfasha1", "IDS:"), ("mac", "MAC:"), ("macmd5", "MACM:"), ("macsha1", "MACS:"), ("androidid", "AD:"),
        ("androididmd5", "ADM:"), ("androididsha1", "IMS:"), ("openudid", "OP:"), ("openudidmd5", "OPM:"),
        ("openudidsha1", "OPS:")]
USER_KEY_EXPR = "COALESCE(" + ", ".join(
    f"CASE WHEN {c} <> '' THEN '{p}' || upper({c}) END" for c, p in _IDS) + ")"
EVENT_USER_KEYS_SQL = f"SELECT sessionid, {USER_KEY_EXPR} AS user_key FROM ad_events WHERE {USER_KEY_EXPR} IS NOT NULL"
USERS_PER_CITY_SQL = f"""
SELECT provincename, cityname, count(DISTINCT k) AS users, count(*) AS events
FROM (SELECT provincename, cityname, {USER_KEY_EXPR} AS k FROM ad_events) WHERE k IS NOT NULL GROUP BY ALL"""
HOT_USER_KEYS_SQL = f"""
WITH k AS (SELECT {USER_KEY_EXPR} AS user_key FROM ad_events),
c AS (SELECT user_key, count(*) AS events FROM k WHERE user_key IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_key) AS INTEGER) AS rank, user_key, events,
       events / (SELECT sum(events) FROM c) AS share
FROM c QUALIFY rank <= 100"""

DEVICE_TAGS_SQL = f"""
SELECT sessionid, [os_code, net_code, isp_code] AS tags FROM (SELECT sessionid, {DEVICE_CODES_SQL} FROM ad_events)"""
REGION_TAGS_SQL = """
SELECT sessionid, CASE WHEN p = c THEN [p] ELSE [p, c] END AS tags
FROM (SELECT sessionid, 'ZP' || COALESCE(provincename, '') AS p, 'ZP' || COALESCE(cityname, '') AS c FROM ad_events)"""
AD_SLOT_TAGS_SQL = """
SELECT sessionid,
       CASE WHEN adspacetypename IS NOT NULL AND adspacetypename <> '' THEN [lc, 'LN' || adspacetypename]
            ELSE [lc] END AS tags
FROM (SELECT *, CASE WHEN adspacetype <= 9 THEN 'LC0' || CAST(adspacetype AS VARCHAR)
                     ELSE 'LC' || CAST(adspacetype AS VARCHAR) END AS lc FROM ad_events)"""

KEYWORD_TOKEN_COUNTS_SQL = """
WITH t AS (SELECT r, unnest(string_split(keywords, '|')) AS token
           FROM (SELECT row_number() OVER () AS r, keywords FROM ad_events WHERE keywords IS NOT NULL))
SELECT token, count(*) AS occurrences, count(DISTINCT r) AS events
FROM t WHERE token NOT IN (SELECT line FROM stop_word_lines) GROUP BY 1"""

IN_BOX_SQL = """(TRY_CAST(lat AS DOUBLE) > 3 AND TRY_CAST(lat AS DOUBLE) < 54
    AND TRY_CAST(longitude AS DOUBLE) > 73 AND TRY_CAST(longitude AS DOUBLE) < 136
    AND NOT isnan(TRY_CAST(lat AS DOUBLE)) AND NOT isnan(TRY_CAST(longitude AS DOUBLE))
    AND NOT regexp_full_match(trim(lat), '(?i)[+-]?(nan|inf|infinity)')
    AND NOT regexp_full_match(trim(longitude), '(?i)[+-]?(nan|inf|infinity)'))"""
IN_BOX_COORDINATES_SQL = f"SELECT DISTINCT lat, longitude FROM ad_events WHERE {IN_BOX_SQL}"

DUPLICATE_EVENT_ROWS_SQL = f"""
SELECT sessionid, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_rows
FROM (SELECT sessionid, count(*) AS n FROM ad_events GROUP BY {", ".join(LOG_COLUMNS)})
GROUP BY 1 HAVING sum(n) > 1"""

def _ingest_quality_sql() -> str:
    broken = []
    for pos, (_, kind) in enumerate(LOG_FIELDS, start=1):
        if kind == INT:
            broken.append(f"NOT regexp_full_match(f[{pos}], '[+-]?[0-9]+') OR TRY_CAST(f[{pos}] AS INTEGER) IS NULL")
        elif kind == DOUBLE:
            expr = _DOUBLE_FIELD.format(i=pos).replace("COALESCE(", "(", 1).rsplit(", 0)", 1)[0] + ")"
            broken.append(f"{expr} IS NULL")
    flag = " OR ".join(f"({b})" for b in broken)
    return f"""
SELECT file_name, count(*) AS lines, count_if(len(f) < 85) AS short_lines, count_if(len(f) >= 85) AS kept_lines,
       count_if(len(f) >= 85 AND ({flag})) AS bad_number_lines
FROM (SELECT file_name, string_split(line, ',') AS f FROM log_lines) GROUP BY 1"""


INGEST_QUALITY_BY_FILE_SQL = _ingest_quality_sql()


def sql_statements() -> dict[str, str]:
    """SQL statement of each job that has one, by job name."""
    return {
        "region_kpis": REGION_KPIS_SQL,
        "region_kpis_first_match": REGION_KPIS_FIRST_MATCH_SQL,
        "region_kpis_by_province": REGION_KPIS_BY_PROVINCE_SQL,
        "kpis_by_channel": KPIS_BY_CHANNEL_SQL,
        "kpis_by_advertiser": KPIS_BY_ADVERTISER_SQL,
        "kpis_by_ad_slot": KPIS_BY_AD_SLOT_SQL,
        "kpis_by_device_segment": KPIS_BY_DEVICE_SEGMENT_SQL,
        "hourly_kpis": HOURLY_KPIS_SQL,
        "daily_region_kpis": DAILY_REGION_KPIS_SQL,
        "kpis_by_app": KPIS_BY_APP_SQL,
        "top_apps_by_requests": TOP_APPS_BY_REQUESTS_SQL,
        "city_counts": CITY_COUNTS_SQL,
        "count_provinces": COUNT_PROVINCES_SQL,
        "province_ranking_top": PROVINCE_RANKING_TOP_SQL,
        "city_ranking_top": CITY_RANKING_TOP_SQL,
        "city_ranking_overall": CITY_RANKING_OVERALL_SQL,
        "parse_app_dictionary": PARSE_APP_DICTIONARY_SQL,
        "stop_word_set": STOP_WORD_SET_SQL,
        "app_dictionary_load": APP_DICTIONARY_LOAD_SQL,
        "missing_app_ids": MISSING_APP_IDS_SQL,
        "fill_app_names": FILL_APP_NAMES_SQL,
        "region_kpis_from_raw_lines": REGION_KPIS_FROM_RAW_LINES_SQL,
        "ingest_log_lines": INGEST_LOG_LINES_SQL,
        "enriched_events": ENRICHED_EVENTS_SQL,
        "app_request_funnel": APP_REQUEST_FUNNEL_SQL,
        "app_request_funnel_independent": APP_REQUEST_FUNNEL_INDEPENDENT_SQL,
        "rejected_log_lines": REJECTED_LOG_LINES_SQL,
        "split_log_lines": SPLIT_LOG_LINES_SQL,
        "redelivered_log_lines": REDELIVERED_LOG_LINES_SQL,
        "ingest_quality_by_file": INGEST_QUALITY_BY_FILE_SQL,
        "event_user_keys": EVENT_USER_KEYS_SQL,
        "device_tags": DEVICE_TAGS_SQL,
        "region_tags": REGION_TAGS_SQL,
        "ad_slot_tags": AD_SLOT_TAGS_SQL,
        "keyword_token_counts": KEYWORD_TOKEN_COUNTS_SQL,
        "in_box_coordinates": IN_BOX_COORDINATES_SQL,
        "streaming_region_kpis": REGION_KPIS_SQL,
        "streaming_app_funnel": APP_REQUEST_FUNNEL_SQL,
    }
