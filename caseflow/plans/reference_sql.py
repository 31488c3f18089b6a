"""Reference SQL (DuckDB) stating what the jobs return, used by the test suite.

Each query reads the landed tables as views named after them
(``report_messages``, ``supply_messages``, ``feed_pages``,
``history_responses``, ``consumer_offsets``) and is independent of the Spark
code: JSON is read with DuckDB's own functions.  HTML selections and the stream
jobs' extra steps have no SQL here; stream jobs must end equal to their batch
reports.
"""

from __future__ import annotations

COUNTERS = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
DAY_VALUES = ["confirmedCount", "confirmedIncr", "currentConfirmedCount", "currentConfirmedIncr",
              "curedCount", "curedIncr", "suspectedCount", "suspectedCountIncr", "deadCount", "deadIncr"]
INTEGER_TEXT = r"\s*[+-]?[0-9]+\s*"


def _int_text(expr: str, target: str) -> str:
    """An integer or integer string member read as ``target``; null when unreadable."""
    return f"(CASE WHEN regexp_full_match({expr}, '{INTEGER_TEXT}') THEN try_cast(trim({expr}) AS {target}) END)"


def _counter(doc: str, member: str) -> str:
    return f"coalesce({_int_text(f'json_extract_string({doc}, {chr(39)}$.{member}{chr(39)})', 'BIGINT')}, 0)"


def _id0(doc: str, member: str) -> str:
    return f"coalesce({_int_text(f'json_extract_string({doc}, {chr(39)}$.{member}{chr(39)})', 'INTEGER')}, 0)"


def _id_null(doc: str, member: str) -> str:
    return _int_text(f"json_extract_string({doc}, '$.{member}')", "INTEGER")


def _str(doc: str, member: str) -> str:
    return f"json_extract_string({doc}, '$.{member}')"


def _json_member_text(doc: str, member: str) -> str:
    """Text of a member as Spark reads it into a string: strings unquoted, other JSON as written."""
    return (f"(CASE json_type({doc}, '$.{member}') WHEN 'VARCHAR' THEN json_extract_string({doc}, '$.{member}') "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({doc}, '$.{member}') AS VARCHAR) END)")


# Decoded report messages: one row per (topic, partition, offset), undecodable values skipped.
DECODED_REPORTS_CTE = f"""
report_copies AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") AS copy_no
  FROM report_messages
), report_text AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS text
  FROM report_copies WHERE copy_no = 1
), report_json AS (
  SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM report_text
), report_status AS (
  SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS decoded
  FROM report_json
), reports AS (
  SELECT "partition", "offset", "timestamp",
         {_str('doc', 'provinceName')} AS provinceName,
         {_str('doc', 'provinceShortName')} AS provinceShortName,
         {_str('doc', 'cityName')} AS cityName,
         {', '.join(f"{_counter('doc', c)} AS {c}" for c in COUNTERS)},
         {_id0('doc', 'locationId')} AS locationId,
         {_id0('doc', 'pid')} AS pid,
         {_str('doc', 'datetime')} AS datetime,
         {_json_member_text('doc', 'statisticsData')} AS statisticsData
  FROM report_status WHERE decoded
), typed_reports AS (
  SELECT *, statisticsData IS NOT NULL AS is_province,
         CASE WHEN json_type(CASE WHEN json_valid(statisticsData) THEN statisticsData END) = 'ARRAY'
              THEN CAST(json_array_length(CASE WHEN json_valid(statisticsData) THEN statisticsData END) AS INTEGER)
         END AS history_days
  FROM reports
), provinces AS (
  SELECT * FROM typed_reports WHERE is_province
), cities AS (
  SELECT * FROM typed_reports WHERE NOT is_province
)"""

HISTORY_DAYS_CTE = f"""
day_elements AS (
  SELECT "partition", "offset", locationId, provinceShortName, unnest(json_extract(history_doc, '$[*]')) AS day
  FROM (SELECT *, CASE WHEN history_days IS NOT NULL THEN statisticsData END AS history_doc FROM provinces)
  WHERE history_doc IS NOT NULL
), history_days AS (
  SELECT "partition", "offset", locationId, provinceShortName,
         {_json_member_text('day', 'dateId')} AS dateId,
         {', '.join(f"{_counter('day', v)} AS {v}" for v in DAY_VALUES)}
  FROM day_elements
), latest_days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY locationId, dateId ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM history_days) WHERE rn = 1
)"""

SNAPSHOT_CTE = """
province_snapshot AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT datetime, locationId, provinceShortName, currentConfirmedCount, confirmedCount, suspectedCount,
           curedCount, deadCount,
           row_number() OVER (PARTITION BY datetime, locationId ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM provinces) WHERE rn = 1
), city_snapshot_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT datetime, provinceShortName, cityName, pid, locationId, currentConfirmedCount, confirmedCount,
           suspectedCount, curedCount, deadCount,
           row_number() OVER (PARTITION BY datetime, provinceShortName, cityName
                              ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM cities WHERE cityName IS NOT NULL) WHERE rn = 1
), imported_cities AS (
  SELECT * FROM city_snapshot_all WHERE contains(cityName, '境外输入')
), imported_totals AS (
  SELECT datetime, provinceShortName, pid, CAST(sum(confirmedCount) AS BIGINT) AS confirmedCount
  FROM imported_cities GROUP BY ALL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_R = _with(DECODED_REPORTS_CTE)
_RS = _with(DECODED_REPORTS_CTE, SNAPSHOT_CTE)
_RH = _with(DECODED_REPORTS_CTE, HISTORY_DAYS_CTE)
_SUMS5 = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in COUNTERS)

DECODED_REPORTS_SQL = _R + """
SELECT "partition", "offset", provinceName, provinceShortName, cityName, currentConfirmedCount, confirmedCount,
       suspectedCount, curedCount, deadCount, locationId, pid, datetime, is_province, history_days
FROM typed_reports"""

REPORT_REJECTS_SQL = _with(DECODED_REPORTS_CTE) + """
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' WHEN octet_length(value) = 0 THEN 'empty_value'
            ELSE 'not_json' END AS reason, "timestamp"
FROM report_status WHERE NOT decoded"""

PROVINCE_REPORTS_SQL = _R + """
SELECT "partition", "offset", datetime, locationId, provinceName, provinceShortName, currentConfirmedCount,
       confirmedCount, suspectedCount, curedCount, deadCount, history_days
FROM provinces"""

CITY_REPORTS_SQL = _R + """
SELECT "partition", "offset", datetime, pid, provinceShortName, cityName, locationId, currentConfirmedCount,
       confirmedCount, suspectedCount, curedCount, deadCount
FROM cities"""

HISTORY_DAYS_SQL = _RH + f"""
SELECT "partition", "offset", locationId, provinceShortName, dateId, {', '.join(DAY_VALUES)} FROM history_days"""

LATEST_HISTORY_SQL = _RH + f"""
SELECT locationId, dateId, provinceShortName, "offset", {', '.join(DAY_VALUES)} FROM latest_days"""

PROVINCE_SNAPSHOT_SQL = _RS + "\nSELECT * FROM province_snapshot"

CITY_SNAPSHOT_ALL_SQL = _RS + "\nSELECT * FROM city_snapshot_all"

CITY_SNAPSHOT_SQL = _RS + """
SELECT datetime, provinceShortName, cityName, locationId, currentConfirmedCount, confirmedCount, suspectedCount,
       curedCount, deadCount
FROM city_snapshot_all WHERE provinceShortName = '岚川'"""

NATIONAL_SUMMARY_SQL = _RS + f"\nSELECT datetime, {_SUMS5} FROM province_snapshot GROUP BY datetime"

NATIONAL_SUMMARY_CUMULATIVE_SQL = _R + f"\nSELECT datetime, {_SUMS5} FROM provinces GROUP BY datetime"

NATIONAL_TREND_SQL = _RH + """
SELECT dateId, CAST(sum(confirmedIncr) AS BIGINT) AS confirmedIncr, CAST(sum(confirmedCount) AS BIGINT) AS confirmedCount,
       CAST(sum(suspectedCountIncr) AS BIGINT) AS suspectedCountIncr,
       CAST(sum(suspectedCount) AS BIGINT) AS suspectedCount,
       CAST(sum(curedCount) AS BIGINT) AS curedCount, CAST(sum(deadCount) AS BIGINT) AS deadCount
FROM latest_days GROUP BY dateId"""

IMPORTED_CASE_CITIES_SQL = _RS + "\nSELECT * FROM imported_cities"

IMPORTED_TOTALS_SQL = _RS + "\nSELECT * FROM imported_totals"

IMPORTED_RANKING_SQL = _RS + """
SELECT CAST(row_number() OVER (ORDER BY confirmedCount DESC, datetime, pid, provinceShortName) AS BIGINT) AS rank,
       datetime, provinceShortName, pid, confirmedCount
FROM imported_totals ORDER BY rank"""

PROVINCE_TOTALS_FROM_CITIES_SQL = _RS + """
SELECT datetime, provinceShortName, CAST(sum(confirmedCount) AS BIGINT) AS confirmedCount,
       CAST(count(*) AS BIGINT) AS n_cities
FROM city_snapshot_all GROUP BY ALL"""

RECONCILIATION_SQL = _RS + """
, per_province AS (
  SELECT datetime, pid, CAST(sum(confirmedCount) AS BIGINT) AS s, count(*) AS n FROM city_snapshot_all GROUP BY ALL)
SELECT p.datetime, p.locationId, p.provinceShortName, p.confirmedCount AS province_confirmed,
       CAST(coalesce(c.s, 0) AS BIGINT) AS cities_confirmed, CAST(coalesce(c.n, 0) AS BIGINT) AS n_cities,
       p.confirmedCount - coalesce(c.s, 0) AS difference
FROM province_snapshot p LEFT JOIN per_province c ON p.datetime = c.datetime AND p.locationId = c.pid"""

IMPORTED_SHARE_SQL = _RS + """
, imported AS (SELECT datetime, pid, CAST(sum(confirmedCount) AS BIGINT) AS s FROM imported_totals GROUP BY ALL)
SELECT p.datetime, p.locationId, p.provinceShortName, p.confirmedCount AS province_confirmed,
       CAST(coalesce(i.s, 0) AS BIGINT) AS imported_confirmed,
       CASE WHEN p.confirmedCount <> 0 THEN coalesce(i.s, 0) / p.confirmedCount END AS share
FROM province_snapshot p LEFT JOIN imported i ON p.datetime = i.datetime AND p.locationId = i.pid"""

COUNTER_IDENTITY_SQL = _RS + """
SELECT datetime, locationId, provinceShortName, currentConfirmedCount, confirmedCount, curedCount, deadCount,
       currentConfirmedCount - (confirmedCount - curedCount - deadCount) AS gap
FROM province_snapshot WHERE currentConfirmedCount <> confirmedCount - curedCount - deadCount"""

INCREMENT_BREAKS_SQL = _RH + """
, ordered AS (
  SELECT locationId, dateId, provinceShortName, confirmedIncr, confirmedCount,
         lag(dateId) OVER (PARTITION BY locationId ORDER BY dateId) AS previous_dateId,
         coalesce(lag(confirmedCount) OVER (PARTITION BY locationId ORDER BY dateId), 0) AS previous_confirmed
  FROM latest_days)
SELECT locationId, dateId, provinceShortName, previous_dateId, CAST(previous_confirmed AS BIGINT) AS previous_confirmed,
       confirmedIncr, confirmedCount, confirmedCount - previous_confirmed - confirmedIncr AS gap
FROM ordered WHERE confirmedCount <> previous_confirmed + confirmedIncr"""

SAME_DAY_REVISIONS_SQL = _R + """
, seq AS (
  SELECT datetime, locationId, "offset", confirmedCount, currentConfirmedCount, suspectedCount, curedCount, deadCount,
         lag(confirmedCount) OVER (PARTITION BY datetime, locationId ORDER BY "offset", "partition") AS prev_confirmed
  FROM provinces)
SELECT datetime, locationId, CAST(count(*) AS BIGINT) AS n_reports,
       CAST(count(DISTINCT (currentConfirmedCount, confirmedCount, suspectedCount, curedCount, deadCount)) AS BIGINT) AS n_versions,
       arg_min(confirmedCount, "offset") AS first_confirmed, arg_max(confirmedCount, "offset") AS last_confirmed,
       coalesce(bool_or(confirmedCount < prev_confirmed), false) AS lowered
FROM seq GROUP BY datetime, locationId
HAVING count(DISTINCT (currentConfirmedCount, confirmedCount, suspectedCount, curedCount, deadCount)) >= 2"""

CHANGE_FEED_SQL = _R + """
, seq AS (
  SELECT "partition", "offset", locationId, datetime, confirmedCount,
         lag(struct_pack(o := "offset", d := datetime, c1 := currentConfirmedCount, c2 := confirmedCount,
                         c3 := suspectedCount, c4 := curedCount, c5 := deadCount))
           OVER (PARTITION BY locationId ORDER BY "offset", "partition") AS prev,
         struct_pack(d := datetime, c1 := currentConfirmedCount, c2 := confirmedCount, c3 := suspectedCount,
                     c4 := curedCount, c5 := deadCount) AS cur
  FROM provinces)
SELECT "partition", "offset", locationId, datetime,
       CASE WHEN prev IS NULL THEN 'insert' ELSE 'update' END AS change,
       prev.o AS previous_offset, prev.c2 AS previous_confirmed, confirmedCount,
       confirmedCount - prev.c2 AS delta_confirmed
FROM seq
WHERE prev IS NULL OR cur IS DISTINCT FROM struct_pack(d := prev.d, c1 := prev.c1, c2 := prev.c2, c3 := prev.c3,
                                                       c4 := prev.c4, c5 := prev.c5)"""

TOP_PROVINCES_SQL = _RH + """
SELECT * FROM (
  SELECT dateId, CAST(row_number() OVER (PARTITION BY dateId ORDER BY confirmedIncr DESC, locationId) AS INTEGER) AS rank,
         locationId, provinceShortName, confirmedIncr
  FROM latest_days) WHERE rank <= 3"""

FRESHNESS_SQL = _R + """
SELECT locationId, max(datetime) AS last_datetime, max("offset") AS last_offset, max("timestamp") AS last_timestamp,
       CAST(count(*) AS BIGINT) AS n_reports
FROM provinces GROUP BY locationId"""

# Supply messages: validity and the first failing reason, one row per distinct message.
SUPPLY_CTE = f"""
supply_copies AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") AS copy_no
  FROM supply_messages
), supply_text AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS text
  FROM supply_copies WHERE copy_no = 1
), supply_json AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT'
                 THEN text END AS doc
  FROM supply_text
), supply_fields AS (
  SELECT *, doc IS NOT NULL AS is_object,
         json_type(doc, '$.name') AS name_type, json_type(doc, '$.from') AS from_type,
         json_type(doc, '$.count') AS count_type,
         json_extract_string(doc, '$.name') AS name, json_extract_string(doc, '$.from') AS kind,
         json_extract_string(doc, '$.count') AS count_text
  FROM supply_json
), supply_checked AS (
  SELECT *,
    CASE WHEN count_type IN ('UBIGINT', 'BIGINT') THEN try_cast(count_text AS BIGINT)
         WHEN count_type = 'VARCHAR' THEN {_int_text('count_text', 'BIGINT')} END AS quantity
  FROM supply_fields
), supply_classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT is_object THEN 'not_json'
         WHEN name_type IS DISTINCT FROM 'VARCHAR' THEN 'missing_name'
         WHEN from_type IS DISTINCT FROM 'VARCHAR' OR kind NOT IN ('采购', '下拨', '捐赠', '消耗', '需求') THEN 'unknown_kind'
         WHEN count_type IS NULL OR count_type = 'NULL' THEN 'missing_count'
         WHEN quantity IS NULL THEN 'bad_count' END AS reason
  FROM supply_checked
), movements AS (
  SELECT "partition", "offset", "timestamp", name, kind, quantity FROM supply_classified WHERE reason IS NULL
), signed AS (
  SELECT "partition", "offset", "timestamp", name,
         CAST(CASE WHEN kind = '采购' THEN quantity ELSE 0 END AS BIGINT) AS purchased,
         CAST(CASE WHEN kind = '下拨' THEN quantity ELSE 0 END AS BIGINT) AS allocated,
         CAST(CASE WHEN kind = '捐赠' THEN quantity ELSE 0 END AS BIGINT) AS donated,
         CAST(CASE WHEN kind = '消耗' THEN -quantity ELSE 0 END AS BIGINT) AS consumed,
         CAST(CASE WHEN kind = '需求' THEN -quantity ELSE 0 END AS BIGINT) AS demanded
  FROM movements
), signed_stock AS (
  SELECT *, purchased + allocated + donated + consumed + demanded AS stock FROM signed
)"""

_S = _with(SUPPLY_CTE)
_LEDGER_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}"
                         for c in ["purchased", "allocated", "donated", "consumed", "demanded", "stock"])

DECODED_SUPPLY_SQL = _S + '\nSELECT "partition", "offset", name, kind, quantity FROM movements'
SUPPLY_REJECTS_SQL = _S + '\nSELECT "partition", "offset", reason, "timestamp" FROM supply_classified WHERE reason IS NOT NULL'
SIGNED_SUPPLY_SQL = _S + """
SELECT "partition", "offset", name, purchased, allocated, donated, consumed, demanded, stock FROM signed_stock"""
SUPPLY_LEDGER_SQL = _S + f"\nSELECT name, {_LEDGER_SUMS} FROM signed_stock GROUP BY name"
SUPPLY_LEDGER_AFTER_OFFSETS_SQL = _S + f"""
, saved AS (SELECT "partition", "offset" AS saved FROM consumer_offsets
            WHERE groupid = 'supply-ledger' AND topic = 'relief_supply')
SELECT name, {_LEDGER_SUMS}
FROM signed_stock s LEFT JOIN saved USING ("partition")
WHERE s."offset" >= coalesce(saved.saved, 0) GROUP BY name"""
SUPPLY_SHORTAGES_SQL = _S + f"""
, ledger AS (SELECT name, {_LEDGER_SUMS} FROM signed_stock GROUP BY name)
SELECT name, purchased + allocated + donated AS inflow, consumed + demanded AS outflow, stock
FROM ledger WHERE stock < 0"""
SUPPLY_DAILY_SQL = _S + f"""
, daily AS (
  SELECT name, CAST(timezone('UTC', "timestamp") + INTERVAL 8 HOUR AS DATE) AS day, {_LEDGER_SUMS}
  FROM signed_stock GROUP BY ALL)
SELECT *, CAST(sum(stock) OVER (PARTITION BY name ORDER BY day) AS BIGINT) AS stock_to_date FROM daily"""
SUPPLY_ACTIVITY_SQL = _S + """
SELECT name, CAST(count(*) AS BIGINT) AS n_movements, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM movements GROUP BY name"""

_BOTH_TOPICS = """
WITH messages AS (
  SELECT key, value, topic, "partition", "offset", "timestamp" FROM report_messages
  UNION ALL
  SELECT key, value, topic, "partition", "offset", "timestamp" FROM supply_messages
)"""

OFFSET_RANGES_SQL = _BOTH_TOPICS + """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS n
FROM messages GROUP BY topic, "partition\""""

OFFSET_GAPS_SQL = _BOTH_TOPICS + """
, present AS (SELECT DISTINCT topic, "partition", "offset" FROM messages)
, seq AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM present)
SELECT topic, "partition", prev + 1 AS gap_from, "offset" AS gap_until, "offset" - prev - 1 AS size
FROM seq WHERE prev IS NOT NULL AND "offset" > prev + 1"""

CONSUMER_LAG_SQL = _BOTH_TOPICS + """
, ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM messages GROUP BY ALL)
, groups AS (SELECT DISTINCT groupid, topic FROM consumer_offsets)
, rows_ AS (
  SELECT groupid, topic, "partition", "offset" AS saved_offset FROM consumer_offsets
  UNION ALL
  SELECT g.groupid, g.topic, e."partition", CAST(NULL AS BIGINT)
  FROM groups g JOIN ends e ON g.topic = e.topic
  WHERE NOT EXISTS (SELECT 1 FROM consumer_offsets c
                    WHERE c.groupid = g.groupid AND c.topic = g.topic AND c."partition" = e."partition"))
SELECT r.groupid, r.topic, r."partition", r.saved_offset, CAST(coalesce(e.end_offset, 0) AS BIGINT) AS end_offset,
       coalesce(e.end_offset, 0) - coalesce(r.saved_offset, 0) AS lag
FROM rows_ r LEFT JOIN ends e ON r.topic = e.topic AND r."partition" = e."partition\""""


def _commit_sql(table: str, group: str) -> str:
    return f"""
WITH next_rows AS (
  SELECT topic, "partition", '{group}' AS groupid, max("offset") + 1 AS "offset" FROM {table} GROUP BY ALL)
SELECT topic, "partition", groupid, "offset" FROM consumer_offsets c
WHERE NOT EXISTS (SELECT 1 FROM next_rows n WHERE n.topic = c.topic AND n."partition" = c."partition"
                  AND n.groupid = c.groupid)
UNION ALL SELECT * FROM next_rows"""


COMMIT_SUPPLY_OFFSETS_SQL = _commit_sql("supply_messages", "supply-ledger")
REPORT_OFFSET_COMMITS_SQL = _commit_sql("report_messages", "report-board")

SAVED_OFFSETS_SQL = """
SELECT "partition", "offset" FROM consumer_offsets WHERE groupid = 'supply-ledger' AND topic = 'relief_supply'"""

UNCONSUMED_SUPPLY_SQL = """
WITH saved AS (SELECT "partition", "offset" AS saved FROM consumer_offsets
               WHERE groupid = 'supply-ledger' AND topic = 'relief_supply'),
distinct_messages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") AS rn
                 FROM supply_messages) WHERE rn = 1)
SELECT m."partition", m."offset", m.key, m.value, m."timestamp"
FROM distinct_messages m LEFT JOIN saved s USING ("partition")
WHERE m."offset" >= coalesce(s.saved, 0)"""

PARTITION_ROUTES_SQL = """
WITH k AS (
  SELECT "partition", "offset",
         CASE WHEN octet_length(key) = 4 THEN
           CAST(('0x' || hex(key))::UBIGINT AS BIGINT) END AS unsigned_key
  FROM report_messages)
SELECT "partition", "offset",
       CAST(CASE WHEN unsigned_key >= 2147483648 THEN unsigned_key - 4294967296 ELSE unsigned_key END AS INTEGER) AS key_value,
       CAST(((CASE WHEN unsigned_key >= 2147483648 THEN unsigned_key - 4294967296 ELSE unsigned_key END) % 3 + 3) % 3
            AS INTEGER) AS route
FROM k"""

RELANDED_SQL = _BOTH_TOPICS + """
SELECT topic, "partition", "offset", CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT struct_pack(k := key, v := value, t := "timestamp")) = 1 AS identical
FROM messages GROUP BY topic, "partition", "offset" HAVING count(*) >= 2"""


# Landed feed pages: the embedded province array and its rows.
FEED_CTE = rf"""
page_cut AS (
  SELECT page_id, url, html, fetched_at,
         strftime(timezone('UTC', fetched_at) + INTERVAL 8 HOUR, '%Y-%m-%d') AS datetime,
         coalesce(regexp_matches(html, '(?is)<script[^>]*\sid\s*=\s*"getAreaStat"[^>]*>.*?</script\s*>'), false)
           AS has_script,
         regexp_extract(html, '(?is)<script[^>]*\sid\s*=\s*"getAreaStat"[^>]*>(.*?)</script\s*>', 1) AS body
  FROM feed_pages
), page_payloads AS (
  SELECT *, coalesce(regexp_extract(body, '(?s)\[.*\]', 0), '') AS payload FROM page_cut
), parsed_pages AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'ARRAY', false) AS parses
  FROM page_payloads
), province_elements AS (
  SELECT page_id, fetched_at, datetime, position,
         json_extract(payload, '$[' || position || ']') AS el
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS position FROM parsed_pages WHERE parses)
), feed_provinces AS (
  SELECT page_id, fetched_at, CAST(position AS INTEGER) AS position, datetime,
         {_str('el', 'provinceName')} AS provinceName, {_str('el', 'provinceShortName')} AS provinceShortName,
         {_id_null('el', 'locationId')} AS locationId,
         {', '.join(f"{_counter('el', c)} AS {c}" for c in COUNTERS)},
         {_json_member_text('el', 'statisticsData')} AS statisticsData,
         CAST(CASE WHEN json_type(el, '$.cities') = 'ARRAY' THEN json_array_length(el, '$.cities') ELSE 0 END
              AS INTEGER) AS n_cities,
         el
  FROM province_elements WHERE json_type(el) = 'OBJECT'
), city_elements AS (
  SELECT page_id, fetched_at, position AS province_position, datetime, provinceShortName, locationId AS pid,
         city_position, json_extract(el, '$.cities[' || city_position || ']') AS c
  FROM (SELECT *, unnest(range(CAST(n_cities AS BIGINT))) AS city_position FROM feed_provinces)
), feed_cities AS (
  SELECT page_id, fetched_at, province_position, CAST(city_position AS INTEGER) AS city_position, datetime,
         provinceShortName, pid, {_str('c', 'cityName')} AS cityName, {_id_null('c', 'locationId')} AS locationId,
         {', '.join(f"{_counter('c', k)} AS {k}" for k in COUNTERS)}
  FROM city_elements WHERE json_type(c) = 'OBJECT'
), usable_responses AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT page_id, url, fetched_at, doc,
           row_number() OVER (PARTITION BY page_id, url ORDER BY fetched_at DESC) AS rn
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM history_responses WHERE status = 200)
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.data') = 'ARRAY') WHERE rn = 1
), with_history AS (
  SELECT p.*, CAST(json_array_length(r.doc, '$.data') AS INTEGER) AS history_days,
         CAST(list_max([try_cast(x AS BIGINT) FOR x IN json_extract_string(r.doc, '$.data[*].dateId')]) AS VARCHAR)
           AS last_dateId,
         r.doc AS response
  FROM feed_provinces p JOIN usable_responses r ON p.page_id = r.page_id AND p.statisticsData = r.url
)"""

_F = _with(FEED_CTE)

FEED_PAYLOADS_SQL = _F + "\nSELECT page_id, datetime, payload, parses FROM parsed_pages"

FEED_REJECTS_SQL = _F + """
SELECT page_id, fetched_at,
       CASE WHEN html IS NULL THEN 'no_html' WHEN NOT has_script THEN 'no_script' ELSE 'unparsable' END AS reason
FROM parsed_pages WHERE url = 'https://feed.outbreak-board.test/area/live' AND NOT parses"""

FEED_PROVINCES_SQL = _F + f"""
SELECT page_id, position, datetime, provinceName, provinceShortName, locationId, {', '.join(COUNTERS)},
       statisticsData, n_cities
FROM feed_provinces"""

FEED_CITIES_SQL = _F + f"""
SELECT page_id, province_position, city_position, datetime, provinceShortName, pid, cityName, locationId,
       {', '.join(COUNTERS)}
FROM feed_cities"""

SUCCESSFUL_RESPONSES_SQL = """
SELECT page_id, url, coalesce(body, '') AS body, fetched_at FROM history_responses WHERE status = 200"""

PROVINCES_WITH_HISTORY_SQL = _F + f"""
SELECT page_id, position, datetime, locationId, provinceShortName, {', '.join(COUNTERS)}, history_days, last_dateId
FROM with_history"""

HISTORY_FAILURES_SQL = _F + """
, seen AS (SELECT page_id, url, count(*) AS n, count(*) FILTER (WHERE status = 200) AS n200
           FROM history_responses GROUP BY ALL)
SELECT p.page_id, p.position, p.locationId, p.statisticsData AS url,
       CASE WHEN s.n IS NULL THEN 'no_response' WHEN s.n200 = 0 THEN 'error_status' ELSE 'no_data' END AS reason
FROM feed_provinces p LEFT JOIN seen s ON p.page_id = s.page_id AND p.statisticsData = s.url
WHERE NOT EXISTS (SELECT 1 FROM with_history w WHERE w.page_id = p.page_id AND w.position = p.position)"""

SNAPSHOT_FROM_PAGES_SQL = _F + f"""
SELECT datetime, locationId, provinceShortName, {', '.join(COUNTERS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY datetime, locationId ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM with_history) WHERE rn = 1"""

TREND_FROM_PAGES_SQL = _F + f"""
, page_days AS (
  SELECT page_id, fetched_at, locationId, unnest(json_extract(response, '$.data[*]')) AS day FROM with_history
), typed_days AS (
  SELECT page_id, fetched_at, locationId, {_json_member_text('day', 'dateId')} AS dateId,
         {', '.join(f"{_counter('day', v)} AS {v}" for v in DAY_VALUES)}
  FROM page_days WHERE json_type(day) = 'OBJECT'
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY locationId, dateId
                                              ORDER BY fetched_at DESC, page_id DESC) AS rn FROM typed_days)
  WHERE rn = 1)
SELECT dateId, CAST(sum(confirmedIncr) AS BIGINT) AS confirmedIncr, CAST(sum(confirmedCount) AS BIGINT) AS confirmedCount,
       CAST(sum(suspectedCountIncr) AS BIGINT) AS suspectedCountIncr,
       CAST(sum(suspectedCount) AS BIGINT) AS suspectedCount,
       CAST(sum(curedCount) AS BIGINT) AS curedCount, CAST(sum(deadCount) AS BIGINT) AS deadCount
FROM kept GROUP BY dateId"""

CRAWL_MESSAGES_SQL = _F + f"""
SELECT page_id, 'city' AS kind, province_position, city_position, pid AS msg_key,
       CAST(((pid % 3) + 3) % 3 AS INTEGER) AS "partition", datetime, CAST(NULL AS VARCHAR) AS provinceName,
       provinceShortName, cityName, locationId, pid, {', '.join(COUNTERS)}, CAST(NULL AS INTEGER) AS history_days
FROM feed_cities
UNION ALL
SELECT page_id, 'province', position, CAST(NULL AS INTEGER), locationId, CAST(((locationId % 3) + 3) % 3 AS INTEGER),
       datetime, provinceName, provinceShortName, CAST(NULL AS VARCHAR), locationId, CAST(NULL AS INTEGER),
       {', '.join(COUNTERS)}, history_days
FROM with_history"""


WEEKLY_GROWTH_SQL = _RH + """
, dated AS (SELECT *, CAST(try_strptime(dateId, '%Y%m%d') AS DATE) AS day FROM latest_days WHERE regexp_full_match(dateId, '[0-9]{8}')),
weeks AS (
  SELECT a.locationId, a.dateId, a.provinceShortName,
         CAST(coalesce(sum(b.confirmedIncr) FILTER (a.day - b.day < 7), 0) AS BIGINT) AS new_7d,
         CAST(coalesce(sum(b.confirmedIncr) FILTER (a.day - b.day >= 7), 0) AS BIGINT) AS previous_7d
  FROM dated a JOIN dated b ON a.locationId = b.locationId AND a.day - b.day BETWEEN 0 AND 13
  GROUP BY ALL)
SELECT *, CASE WHEN previous_7d > 0 THEN new_7d / previous_7d - 1 END AS growth FROM weeks"""

MISSING_REPORTS_SQL = _RS + """
, known AS (SELECT * FROM province_snapshot WHERE datetime IS NOT NULL AND locationId <> 0),
missing AS (
  SELECT d.datetime, l.locationId FROM (SELECT DISTINCT datetime FROM known) d, (SELECT DISTINCT locationId FROM known) l
  EXCEPT SELECT datetime, locationId FROM known)
SELECT m.datetime, m.locationId, k.provinceShortName, k.datetime AS last_datetime, k.confirmedCount AS last_confirmed
FROM missing m ASOF LEFT JOIN known k ON m.locationId = k.locationId AND m.datetime > k.datetime"""

RETRY_SUSPECTS_SQL = _S + """
, sent AS (SELECT DISTINCT m."partition", m."offset", m.name, m.kind, m.quantity, s.value, s."timestamp" AS at
           FROM movements m JOIN supply_messages s ON m."partition" = s."partition" AND m."offset" = s."offset")
SELECT b."partition", b."offset", max(a."offset") AS original_offset, b.name, b.kind, b.quantity
FROM sent b JOIN sent a ON a."partition" = b."partition" AND a.value = b.value AND a."offset" < b."offset"
                       AND a.at BETWEEN b.at - INTERVAL 3 SECOND AND b.at
GROUP BY ALL"""


LEDGER_BY_PARTITION_SQL = _S + f"""
SELECT "partition", name, {_LEDGER_SUMS} FROM signed_stock GROUP BY ALL"""


HISTORY_REVISIONS_SQL = _RH + f"""
, versions AS (
  SELECT "partition", "offset", locationId, dateId, {', '.join(DAY_VALUES)},
         lag("offset") OVER w AS previous_offset, {', '.join(f'lag({v}) OVER w AS previous_{v}' for v in DAY_VALUES)}
  FROM history_days WHERE dateId IS NOT NULL WINDOW w AS (PARTITION BY "partition", locationId, dateId ORDER BY "offset"))
SELECT "partition", "offset", locationId, dateId, previous_offset, {', '.join(f'{v}, previous_{v}' for v in DAY_VALUES)}
FROM versions WHERE previous_offset IS NOT NULL AND ({' OR '.join(f'{v} <> previous_{v}' for v in DAY_VALUES)})"""

_TREND_VALUES = ["confirmedIncr", "confirmedCount", "suspectedCountIncr", "suspectedCount", "curedCount", "deadCount"]
TREND_AS_KNOWN_SQL = _RH + f"""
, crawled AS (
  SELECT h.*, p.datetime AS crawl FROM history_days h JOIN provinces p ON h."partition" = p."partition" AND h."offset" = p."offset"
  WHERE h.dateId IS NOT NULL),
known AS (
  SELECT d.datetime, c.* FROM (SELECT DISTINCT datetime FROM provinces WHERE datetime IS NOT NULL) d JOIN crawled c ON c.crawl <= d.datetime
  QUALIFY row_number() OVER (PARTITION BY d.datetime, c.locationId, c.dateId ORDER BY c."offset" DESC, c."partition" DESC) = 1)
SELECT datetime, dateId, CAST(count(*) AS BIGINT) AS n_provinces, {', '.join(f'CAST(sum({v}) AS BIGINT) AS {v}' for v in _TREND_VALUES)}
FROM known GROUP BY ALL"""

COMPACT_TOPIC_SQL = _RH + """
, needed AS (
  (SELECT "partition", "offset" FROM provinces
   QUALIFY row_number() OVER (PARTITION BY datetime, locationId ORDER BY "offset" DESC, "partition" DESC) = 1)
  UNION (SELECT "partition", "offset" FROM cities WHERE cityName IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY datetime, provinceShortName, cityName ORDER BY "offset" DESC, "partition" DESC) = 1)
  UNION SELECT "partition", "offset" FROM latest_days)
SELECT "partition", "offset", key, value, topic, "timestamp" FROM report_messages
SEMI JOIN needed USING ("partition", "offset")
QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1"""

_SNAPSHOT_VALUES = ["provinceShortName", *COUNTERS]
REPORT_CATCH_UP_SQL = _R + f"""
, now AS (
  SELECT * FROM provinces
  QUALIFY row_number() OVER (PARTITION BY datetime, locationId ORDER BY "offset" DESC, "partition" DESC) = 1),
saved AS (
  SELECT p.* FROM provinces p JOIN consumer_offsets o ON p."partition" = o."partition" AND p."offset" < o."offset"
                                AND o.topic = 'outbreak_reports' AND o.groupid = 'report-board'
  QUALIFY row_number() OVER (PARTITION BY p.datetime, p.locationId ORDER BY p."offset" DESC, p."partition" DESC) = 1)
SELECT n.datetime, n.locationId, CASE WHEN s."offset" IS NULL THEN 'insert' ELSE 'update' END AS change,
       {', '.join(f'n.{v}, s.{v} AS previous_{v}' for v in _SNAPSHOT_VALUES)}
FROM now n LEFT JOIN saved s ON n.datetime IS NOT DISTINCT FROM s.datetime AND n.locationId = s.locationId
WHERE s."offset" IS NULL OR {' OR '.join(f'n.{v} IS DISTINCT FROM s.{v}' for v in _SNAPSHOT_VALUES)}"""

LOT_TRACING_SQL = _S + """
, units AS (
  SELECT *, kind IN ('采购', '下拨', '捐赠') AS incoming,
         sum(quantity) OVER (PARTITION BY name, kind IN ('采购', '下拨', '捐赠') ORDER BY "timestamp", "partition", "offset") AS upto
  FROM movements WHERE quantity > 0)
SELECT i."partition" AS in_partition, i."offset" AS in_offset, o."partition" AS out_partition, o."offset" AS out_offset,
       i.name, i.kind AS source, o.kind AS use,
       CAST(least(i.upto, o.upto) - greatest(i.upto - i.quantity, o.upto - o.quantity) AS BIGINT) AS quantity
FROM units i JOIN units o ON i.name = o.name AND i.incoming AND NOT o.incoming
                         AND i.upto > o.upto - o.quantity AND o.upto > i.upto - i.quantity"""

SHORTAGE_PERIODS_SQL = _S + """
, running AS (
  SELECT *, sum(stock) OVER (PARTITION BY name ORDER BY "timestamp", "partition", "offset") AS level FROM signed_stock),
numbered AS (
  SELECT *, count(*) FILTER (level < 0 AND level - stock >= 0) OVER (PARTITION BY name ORDER BY "timestamp", "partition", "offset") AS period
  FROM running)
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS "partition", arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       name, min("timestamp") AS started_at, min("timestamp") FILTER (level >= 0) AS ended_at, CAST(min(level) AS BIGINT) AS lowest_stock
FROM numbered WHERE level < 0 OR level - stock < 0 GROUP BY name, period"""

COUNT_OUTLIERS_SQL = _S + """
, typical AS (SELECT name, quantile_disc(abs(quantity), 0.5) AS typical_size FROM movements GROUP BY name)
SELECT "partition", "offset", name, kind, quantity, typical_size FROM movements JOIN typical USING (name)
WHERE abs(quantity) > 100 * typical_size"""


def all_reference_sql() -> dict[str, str]:
    """Reference SQL per query name."""
    return {
        "decode_report_messages": DECODED_REPORTS_SQL,
        "report_message_rejects": REPORT_REJECTS_SQL,
        "province_reports": PROVINCE_REPORTS_SQL,
        "city_reports": CITY_REPORTS_SQL,
        "province_history_days": HISTORY_DAYS_SQL,
        "latest_province_history": LATEST_HISTORY_SQL,
        "province_snapshot": PROVINCE_SNAPSHOT_SQL,
        "province_snapshot_stream": PROVINCE_SNAPSHOT_SQL,
        "city_snapshot": CITY_SNAPSHOT_SQL,
        "city_snapshot_all": CITY_SNAPSHOT_ALL_SQL,
        "national_summary": NATIONAL_SUMMARY_SQL,
        "national_summary_stream": NATIONAL_SUMMARY_SQL,
        "national_summary_cumulative": NATIONAL_SUMMARY_CUMULATIVE_SQL,
        "national_trend": NATIONAL_TREND_SQL,
        "national_trend_stream": NATIONAL_TREND_SQL,
        "imported_case_cities": IMPORTED_CASE_CITIES_SQL,
        "imported_totals": IMPORTED_TOTALS_SQL,
        "imported_ranking": IMPORTED_RANKING_SQL,
        "imported_ranking_stream": IMPORTED_RANKING_SQL,
        "province_totals_from_cities": PROVINCE_TOTALS_FROM_CITIES_SQL,
        "province_city_reconciliation": RECONCILIATION_SQL,
        "imported_share_by_province": IMPORTED_SHARE_SQL,
        "counter_identity_violations": COUNTER_IDENTITY_SQL,
        "history_increment_breaks": INCREMENT_BREAKS_SQL,
        "same_day_revisions": SAME_DAY_REVISIONS_SQL,
        "crawl_change_feed": CHANGE_FEED_SQL,
        "top_provinces_by_daily_increase": TOP_PROVINCES_SQL,
        "province_freshness": FRESHNESS_SQL,
        "decode_supply_messages": DECODED_SUPPLY_SQL,
        "supply_message_rejects": SUPPLY_REJECTS_SQL,
        "signed_supply_movements": SIGNED_SUPPLY_SQL,
        "supply_ledger": SUPPLY_LEDGER_SQL,
        "supply_stream_to_ledger": SUPPLY_LEDGER_SQL,
        "supply_ledger_after_saved_offsets": SUPPLY_LEDGER_AFTER_OFFSETS_SQL,
        "supply_shortages": SUPPLY_SHORTAGES_SQL,
        "supply_daily_ledger": SUPPLY_DAILY_SQL,
        "supply_item_activity": SUPPLY_ACTIVITY_SQL,
        "topic_offset_ranges": OFFSET_RANGES_SQL,
        "topic_offset_gaps": OFFSET_GAPS_SQL,
        "consumer_lag": CONSUMER_LAG_SQL,
        "commit_supply_offsets": COMMIT_SUPPLY_OFFSETS_SQL,
        "report_offset_commits": REPORT_OFFSET_COMMITS_SQL,
        "saved_offsets_for_group": SAVED_OFFSETS_SQL,
        "unconsumed_supply_messages": UNCONSUMED_SUPPLY_SQL,
        "message_partition_routes": PARTITION_ROUTES_SQL,
        "relanded_duplicate_messages": RELANDED_SQL,
        "province_weekly_growth": WEEKLY_GROWTH_SQL,
        "missing_province_reports": MISSING_REPORTS_SQL,
        "supply_retry_suspects": RETRY_SUSPECTS_SQL,
        "supply_ledger_by_partition": LEDGER_BY_PARTITION_SQL,
        "history_revisions": HISTORY_REVISIONS_SQL,
        "national_trend_as_known": TREND_AS_KNOWN_SQL,
        "compact_report_topic": COMPACT_TOPIC_SQL,
        "report_catch_up": REPORT_CATCH_UP_SQL,
        "supply_lot_tracing": LOT_TRACING_SQL,
        "supply_shortage_periods": SHORTAGE_PERIODS_SQL,
        "supply_count_outliers": COUNT_OUTLIERS_SQL,
    }
