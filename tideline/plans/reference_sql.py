"""Reference SQL (DuckDB dialect) stating what the core queries return, over views named like the
input tables. Tests run each statement with DuckDB and compare it with the Spark job's rows.

The fragments below are composed into one statement per query; each constant is named for what it
computes.
"""

# Timestamp grammar of the payloads: date, optional 'T'/space time with fraction, optional Z/offset.
_TS_PATTERN = r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
_NUM_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_BOROUGHS = "'BROOKLYN', 'QUEENS', 'MANHATTAN', 'BRONX', 'STATEN ISLAND'"


def _ts(expr: str) -> str:
    return f"try_cast(nullif(regexp_extract({expr}, '{_TS_PATTERN}', 1), '') AS TIMESTAMP)"


def _field(name: str, j: str = "j") -> str:
    return f"json_extract_string({j}, '$.\"{name}\"')"


def _int(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '{_NUM_PATTERN}') THEN "
            f"try_cast(round(try_cast({expr} AS DECIMAL(38,10)), 0) AS INTEGER) END")


def _first_present(*exprs: str) -> str:
    return "coalesce(" + ", ".join(f"nullif({e}, '')" for e in exprs) + ")"


def _trim(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(160))"


def _canonical(expr: str) -> str:
    u = f"upper({_trim(expr)})"
    return f"CASE WHEN {u} IN ({_BOROUGHS}) THEN {u} ELSE 'Unknown' END"


_OBJ = "CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END"

TYPED_REQUEST_ROWS_SQL = f"""
typed_rows AS (
  SELECT run_id, page_no, row_no,
    {_field('unique_key')} AS unique_key,
    {_ts(_field('created_date'))} AS created_date,
    {_ts(_field('closed_date'))} AS closed_date,
    {_field('complaint_type')} AS complaint_type,
    {_field('descriptor')} AS descriptor,
    {_field('borough')} AS borough,
    {_field('status')} AS status,
    {_ts(_field('due_date'))} AS due_date,
    {_field('resolution_description')} AS resolution_description,
    {_ts(_first_present(_field(':updated_at'), _field('updated_at')))} AS updated_at,
    payload AS raw,
    fetched_at AS _loaded_at,
    fetched_at
  FROM (SELECT *, {_OBJ} AS j FROM request_feed WHERE source = 'service_requests')
  WHERE {_field('unique_key')} IS NOT NULL AND {_field('unique_key')} <> ''
)"""

TYPED_LANDING_SQL = TYPED_REQUEST_ROWS_SQL + """,
typed_landing AS (
  SELECT * EXCLUDE (run_id, page_no, row_no, fetched_at) FROM typed_rows
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC, run_id DESC, page_no DESC, row_no DESC) = 1
)"""

STAGED_REQUESTS_SQL = TYPED_LANDING_SQL + f""",
staged_requests AS (
  SELECT unique_key, created_date AS created_at, closed_date AS closed_at, due_date AS due_at, updated_at,
    complaint_type, descriptor, nullif({_trim('borough')}, '') AS borough, status, resolution_description,
    CAST(created_date AS DATE) AS complaint_date, _loaded_at
  FROM typed_landing
),
resolved AS (
  SELECT *, date_diff('minute', created_at, closed_at) AS resolution_minutes,
    CASE WHEN closed_at IS NOT NULL AND due_at IS NOT NULL AND closed_at > due_at THEN 1 ELSE 0 END AS is_overdue
  FROM staged_requests
)"""


def _envelopes(source: str, key: str, fresh: tuple[str, ...], table: str) -> str:
    return f"""
  SELECT source, run_id, interval_start, page_no, row_no, {_field(key)} AS key,
    {_ts(_first_present(*[_field(f) for f in fresh]))} AS freshness_at, payload AS raw, fetched_at AS _loaded_at, fetched_at
  FROM (SELECT *, {_OBJ} AS j FROM {table} WHERE source = '{source}')
  WHERE {_field(key)} IS NOT NULL"""


def _landing(name: str, envelopes: str, key_alias: str) -> str:
    return f"""
{name} AS (
  SELECT key AS {key_alias}, freshness_at, raw, _loaded_at FROM ({envelopes})
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, run_id DESC, page_no DESC, row_no DESC) = 1
)"""


_ALL_FEEDS = "(SELECT * FROM request_feed UNION ALL SELECT * FROM crash_feed UNION ALL SELECT * FROM trip_feed)"

NOISE_LANDING_SQL = _landing("noise_landing", _envelopes("noise_requests", "unique_key", ("updated_at", ":updated_at"), _ALL_FEEDS), "unique_key")
CRASH_LANDING_SQL = _landing("crash_landing", _envelopes("crashes", "collision_id", ("crash_date",), "crash_feed"), "collision_id")
TRIP_LANDING_SQL = _landing("trip_landing", _envelopes("trips", "trip_id", ("tpep_pickup_datetime",), _ALL_FEEDS), "trip_id")

STAGED_NOISE_SQL = NOISE_LANDING_SQL + f""",
staged_noise AS (
  SELECT unique_key, {_ts(_field('created_date', 'raw'))} AS created_at, {_ts(_field('closed_date', 'raw'))} AS closed_at,
    {_ts(_field('due_date', 'raw'))} AS due_at, freshness_at AS updated_at,
    {_field('complaint_type', 'raw')} AS complaint_type, {_field('descriptor', 'raw')} AS descriptor,
    nullif({_trim(_field('borough', 'raw'))}, '') AS borough, {_field('status', 'raw')} AS status,
    {_field('resolution_description', 'raw')} AS resolution_description,
    CAST({_ts(_field('created_date', 'raw'))} AS DATE) AS complaint_date, _loaded_at
  FROM noise_landing
)"""

STAGED_CRASHES_SQL = CRASH_LANDING_SQL + f""",
staged_crashes AS (
  SELECT collision_id, {_ts(_field('crash_date', 'raw'))} AS crash_at, {_canonical(_field('borough', 'raw'))} AS borough,
    {_int(_field('number_of_persons_injured', 'raw'))} AS persons_injured,
    {_int(_field('number_of_persons_killed', 'raw'))} AS persons_killed,
    CAST({_ts(_field('crash_date', 'raw'))} AS DATE) AS crash_date, _loaded_at
  FROM crash_landing
)"""


def _double(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{_NUM_PATTERN}') THEN try_cast({expr} AS DOUBLE) END"


STAGED_TRIPS_SQL = TRIP_LANDING_SQL + f""",
staged_trips AS (
  SELECT trip_id, freshness_at AS pickup_at, {_ts(_field('tpep_dropoff_datetime', 'raw'))} AS dropoff_at,
    {_int(_field('passenger_count', 'raw'))} AS passenger_count,
    {_double(_field('trip_distance', 'raw'))} AS trip_distance,
    {_double(_field('fare_amount', 'raw'))} AS fare_amount,
    {_double(_field('total_amount', 'raw'))} AS total_amount,
    CAST(freshness_at AS DATE) AS trip_date
  FROM trip_landing
)"""

COMPLAINTS_DAILY_SQL = f"""
WITH {STAGED_REQUESTS_SQL}
SELECT complaint_date, borough, complaint_type, count(*) AS complaint_count, count(closed_at) AS closed_count,
  quantile_cont(resolution_minutes, 0.5) AS median_resolution_minutes,
  quantile_cont(resolution_minutes, 0.95) AS p95_resolution_minutes,
  sum(is_overdue)::DOUBLE / nullif(count(closed_at), 0) AS pct_overdue
FROM resolved GROUP BY ALL"""

TYPED_LANDING_ROWS_SQL = f"WITH {TYPED_REQUEST_ROWS_SQL} SELECT * EXCLUDE (fetched_at) FROM typed_rows"
TYPED_LANDING_TABLE_SQL = f"WITH {TYPED_LANDING_SQL} SELECT * FROM typed_landing"
STAGED_REQUESTS_TABLE_SQL = f"WITH {STAGED_REQUESTS_SQL} SELECT * FROM staged_requests"
REQUEST_RESOLUTION_SQL = f"WITH {STAGED_REQUESTS_SQL} SELECT unique_key, resolution_minutes, is_overdue FROM resolved"
DAILY_TYPE_COUNTS_SQL = f"""WITH {STAGED_REQUESTS_SQL}
SELECT complaint_date, complaint_type, count(*) AS requests, count(closed_at) AS closed FROM staged_requests GROUP BY ALL"""
TYPE_RESOLUTION_QUANTILES_SQL = f"""WITH {STAGED_REQUESTS_SQL}
SELECT complaint_type, count(resolution_minutes) AS closed, quantile_cont(resolution_minutes, 0.5) AS median_minutes,
  quantile_cont(resolution_minutes, 0.95) AS p95_minutes FROM resolved GROUP BY ALL"""
MONTHLY_OVERDUE_RATE_SQL = f"""WITH {STAGED_REQUESTS_SQL}
SELECT borough, CAST(date_trunc('month', complaint_date) AS DATE) AS month, count(closed_at) AS closed,
  CAST(sum(is_overdue) AS BIGINT) AS overdue, sum(is_overdue)::DOUBLE / nullif(count(closed_at), 0) AS pct_overdue
FROM resolved GROUP BY ALL"""
NULL_VIOLATIONS_SQL = f"""WITH {STAGED_REQUESTS_SQL}
SELECT unique_key, 'unique_key' AS column_name FROM staged_requests WHERE unique_key IS NULL
UNION ALL SELECT unique_key, 'complaint_date' FROM staged_requests WHERE complaint_date IS NULL
UNION ALL SELECT unique_key, 'complaint_type' FROM staged_requests WHERE complaint_type IS NULL"""
BOROUGH_DOMAIN_VIOLATIONS_SQL = f"""WITH {STAGED_REQUESTS_SQL}
SELECT borough, count(*) AS rows FROM staged_requests
WHERE borough IS NOT NULL AND borough NOT IN ({_BOROUGHS}, 'Unknown') GROUP BY ALL"""
WINDOW_EXTRACT_NOISE_SQL = f"""WITH {STAGED_REQUESTS_SQL}
SELECT unique_key, updated_at, complaint_type, borough, complaint_date FROM staged_requests
WHERE updated_at >= TIMESTAMP '2026-03-01 00:00:00' AND updated_at < TIMESTAMP '2026-03-08 00:00:00' AND complaint_type = 'Noise'"""
ORDERED_PAGE_SQL = f"""WITH {STAGED_REQUESTS_SQL},
ordered AS (SELECT unique_key, updated_at, row_number() OVER (ORDER BY updated_at, unique_key) - 1 AS position FROM staged_requests
  WHERE updated_at >= TIMESTAMP '2026-03-01 00:00:00' AND updated_at < TIMESTAMP '2026-03-08 00:00:00')
SELECT position, unique_key, updated_at FROM ordered WHERE position BETWEEN 2000 AND 2999"""
STALE_REPLAY_KEYS_SQL = f"""WITH {TYPED_REQUEST_ROWS_SQL},
landed AS (SELECT unique_key, updated_at, run_id FROM typed_rows
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC, run_id DESC, page_no DESC, row_no DESC) = 1),
newest AS (SELECT unique_key, max(updated_at) AS newest_updated_at FROM typed_rows GROUP BY ALL)
SELECT l.unique_key, l.updated_at AS landed_updated_at, n.newest_updated_at, l.run_id AS landed_run_id
FROM landed l JOIN newest n USING (unique_key)
WHERE n.newest_updated_at IS NOT NULL AND (l.updated_at IS NULL OR l.updated_at < n.newest_updated_at)"""
REOPENED_REQUESTS_SQL = f"""WITH {TYPED_REQUEST_ROWS_SQL},
fc AS (SELECT unique_key, min(updated_at) AS first_closed_at FROM typed_rows
  WHERE updated_at IS NOT NULL AND closed_date IS NOT NULL GROUP BY ALL)
SELECT fc.unique_key, fc.first_closed_at, min(t.updated_at) AS reopened_at
FROM fc JOIN typed_rows t ON t.unique_key = fc.unique_key AND t.closed_date IS NULL AND t.updated_at > fc.first_closed_at
GROUP BY ALL"""
UNPARSEABLE_TIMES_SQL = f"""
WITH j AS (SELECT run_id, {_OBJ} AS j FROM request_feed),
cells AS (
  SELECT run_id, 'created_date' AS field, {_field('created_date')} AS v FROM j
  UNION ALL SELECT run_id, 'closed_date', {_field('closed_date')} FROM j
  UNION ALL SELECT run_id, 'due_date', {_field('due_date')} FROM j
  UNION ALL SELECT run_id, ':updated_at', {_field(':updated_at')} FROM j
  UNION ALL SELECT run_id, 'updated_at', {_field('updated_at')} FROM j)
SELECT run_id, field, count(*) AS failures, min(v COLLATE "C") AS example FROM cells
WHERE v IS NOT NULL AND v <> '' AND {_ts('v')} IS NULL GROUP BY ALL"""

STAGED_NOISE_TABLE_SQL = f"WITH {STAGED_NOISE_SQL} SELECT * FROM staged_noise"
STAGED_CRASHES_TABLE_SQL = f"WITH {STAGED_CRASHES_SQL} SELECT * FROM staged_crashes"
STAGED_TRIPS_TABLE_SQL = f"WITH {STAGED_TRIPS_SQL} SELECT * FROM staged_trips"
CRASH_LANDING_TABLE_SQL = f"WITH {CRASH_LANDING_SQL} SELECT * FROM crash_landing"

# Everything that happened, one row per staged record of any source.
ACTIVITY_SQL = STAGED_REQUESTS_SQL + ",\n" + STAGED_NOISE_SQL + ",\n" + STAGED_CRASHES_SQL + f""",
activity AS (
  SELECT 'requests' AS source, complaint_date AS activity_date, {_canonical('borough')} AS borough,
    NULL AS persons_injured, NULL AS persons_killed, _loaded_at FROM staged_requests
  UNION ALL SELECT 'noise', complaint_date, {_canonical('borough')}, NULL, NULL, _loaded_at FROM staged_noise
  UNION ALL SELECT 'crashes', crash_date, borough, persons_injured, persons_killed, _loaded_at FROM staged_crashes),
latest AS (SELECT max(activity_date) FILTER (source = 'requests') AS requests, max(activity_date) FILTER (source = 'noise') AS noise,
    max(activity_date) FILTER (source = 'crashes') AS crashes FROM activity)"""


def _total(field: str) -> str:
    """A total over a group's crashes: 0 without crashes, null if a crash doesn't report the field."""
    return f"CASE WHEN bool_or(source = 'crashes' AND {field} IS NULL) THEN NULL ELSE CAST(coalesce(sum({field}), 0) AS BIGINT) END"


SOURCE_DAILY_SQL = f"""WITH {ACTIVITY_SQL}
SELECT source, activity_date, borough, count(*) AS rows, max(_loaded_at) AS loaded_at_max
FROM activity WHERE activity_date IS NOT NULL GROUP BY source, activity_date, borough"""

CRASH_SEVERITY_DAILY_SQL = f"""WITH {ACTIVITY_SQL}
SELECT activity_date AS crash_date, borough, count(*) AS crash_count, {_total('persons_injured')} AS persons_injured,
  {_total('persons_killed')} AS persons_killed, max(_loaded_at) AS loaded_at_max
FROM activity WHERE source = 'crashes' AND activity_date IS NOT NULL GROUP BY activity_date, borough"""

PUBLICATION_FRONTIER_SQL = f"""WITH {ACTIVITY_SQL}
SELECT unnest(['requests', 'noise', 'crashes']) AS source, unnest([requests, noise, crashes]) AS own_latest_date,
  unnest([requests, requests, crashes]) AS frontier FROM latest"""

KEY_SPINE_SQL = f"WITH {ACTIVITY_SQL} SELECT DISTINCT activity_date, borough FROM activity WHERE activity_date IS NOT NULL"

SPINE_COVERAGE_SQL = f"""WITH {ACTIVITY_SQL}
SELECT activity_date, borough, nullif(count(*) FILTER (source = 'requests'), 0) AS requests_rows,
  nullif(count(*) FILTER (source = 'noise'), 0) AS noise_rows, nullif(count(*) FILTER (source = 'crashes'), 0) AS crash_rows,
  coalesce(activity_date <= any_value(requests), false) AS requests_covered,
  coalesce(activity_date <= any_value(requests), false) AS noise_covered,
  coalesce(activity_date <= any_value(crashes), false) AS crashes_covered
FROM activity, latest WHERE activity_date IS NOT NULL GROUP BY activity_date, borough"""


def _if_published(source: str, value: str) -> str:
    return f"CASE WHEN activity_date <= any_value({source}) THEN {value} END"


_COMPLAINTS = _if_published("requests", "count(*) FILTER (source = 'requests')")

CROSS_SOURCE_DAILY_SQL = f"""WITH {ACTIVITY_SQL}
SELECT activity_date, borough, {_COMPLAINTS} AS complaint_count,
  coalesce(activity_date <= any_value(requests), false) AS c311_covered,
  {_if_published('crashes', "count(*) FILTER (source = 'crashes')")} AS crash_count,
  {_if_published('crashes', _total('persons_injured'))} AS persons_injured,
  {_if_published('crashes', _total('persons_killed'))} AS persons_killed,
  coalesce(activity_date <= any_value(crashes), false) AS crashes_covered,
  {_if_published('requests', "count(*) FILTER (source = 'noise')")} AS noise_count,
  coalesce(activity_date <= any_value(requests), false) AS noise_covered,
  {_COMPLAINTS}::DOUBLE / nullif({_if_published('crashes', "count(*) FILTER (source = 'crashes')")}, 0) AS complaints_per_crash,
  {_COMPLAINTS}::DOUBLE / nullif({_if_published('crashes', _total('persons_injured'))}, 0) AS complaints_per_person_injured,
  max(_loaded_at) FILTER (source = 'requests') AS _c311_loaded_at_hwm,
  max(_loaded_at) FILTER (source = 'crashes') AS _crashes_loaded_at_hwm,
  max(_loaded_at) FILTER (source = 'noise') AS _noise_loaded_at_hwm
FROM activity, latest WHERE activity_date IS NOT NULL GROUP BY activity_date, borough"""

LATEST_MART_ROWS_SQL = f"""WITH mart AS ({CROSS_SOURCE_DAILY_SQL})
SELECT CAST(row_number() OVER (ORDER BY activity_date DESC, borough COLLATE "C") AS INTEGER) AS rank, activity_date, borough,
  complaint_count, crash_count, crashes_covered, noise_count
FROM mart WHERE borough <> 'Unknown' ORDER BY activity_date DESC, borough COLLATE "C" LIMIT 25"""

_KEY_RULES = "(SELECT name, primary_key FROM source_specs)"

LAND_ENVELOPES_SQL = f"""
WITH feeds AS {_ALL_FEEDS},
j AS (SELECT f.*, s.primary_key, s.freshness_field, {_OBJ} AS j FROM feeds f JOIN source_specs s ON f.source = s.name),
e AS (SELECT source, run_id, page_no, row_no, json_extract_string(j, '$."' || primary_key || '"') AS key,
  {_ts(_first_present("json_extract_string(j, '$.\"' || ltrim(freshness_field, ':') || '\"')", "json_extract_string(j, '$.\"' || freshness_field || '\"')"))} AS freshness_at,
  payload AS raw, fetched_at AS _loaded_at FROM j)
SELECT * FROM e WHERE key IS NOT NULL"""

KEY_PRESENCE_BY_RUN_SQL = f"""
WITH feeds AS {_ALL_FEEDS},
j AS (SELECT f.run_id, f.source, json_extract_string({_OBJ.replace('payload', 'f.payload')}, '$."' || s.primary_key || '"') AS key
      FROM feeds f LEFT JOIN source_specs s ON f.source = s.name)
SELECT run_id, source, count(*) AS rows, count(*) FILTER (WHERE key IS NOT NULL AND key <> '') AS typed_keyed,
  count(key) AS generic_keyed, count(*) > 0 AND count(key) = 0 AS refused
FROM j GROUP BY ALL"""

REPEATED_KEYS_SQL = f"""WITH env AS ({LAND_ENVELOPES_SQL})
SELECT source, key, count(*) AS rows, count(DISTINCT run_id) AS runs FROM env GROUP BY ALL HAVING count(*) >= 2"""

RUN_LATENESS_SQL = f"""
WITH runs AS (SELECT run_id, any_value(source) AS source, any_value(interval_start) AS interval_start,
  any_value(interval_end) AS interval_end, min(fetched_at) AS fetched_at, count(*) AS rows FROM {_ALL_FEEDS} GROUP BY ALL)
SELECT run_id, source, interval_start, interval_end, fetched_at, rows,
  CAST(floor(epoch_us(fetched_at - interval_end) / 60000000.0) AS BIGINT) AS lateness_minutes,
  CAST(rank() OVER (PARTITION BY source, interval_start ORDER BY fetched_at) - 1 AS BIGINT) AS reruns
FROM runs"""

FAILURE_SUMMARY_SQL = """
SELECT dag_id, task_id, CAST(logged_at AS DATE) AS day, count(*) AS attempts,
  count(*) FILTER (WHERE NOT coalesce(try_number <= max_tries, false)) AS final_failures, count(DISTINCT run_id) AS runs
FROM task_attempts GROUP BY ALL"""


STREAMING_LANDING_SQL = f"""WITH env AS ({LAND_ENVELOPES_SQL})
SELECT source, key, freshness_at, raw, _loaded_at FROM env
QUALIFY row_number() OVER (PARTITION BY source, key ORDER BY _loaded_at DESC, run_id DESC, page_no DESC, row_no DESC) = 1"""

SOURCE_WINDOW_REPORT_SQL = f"""
WITH feeds AS {_ALL_FEEDS},
j AS (SELECT f.*, s.where_filter, s.dataset_id, s.freshness_field, {_OBJ} AS j FROM feeds f JOIN source_specs s ON f.source = s.name),
e AS (SELECT *, {_ts(_first_present("json_extract_string(j, '$.\"' || ltrim(freshness_field, ':') || '\"')", "json_extract_string(j, '$.\"' || freshness_field || '\"')"))} AS fresh,
  json_extract_string(j, '$."' || split_part(where_filter, '=', 1) || '"') AS filtered, trim(split_part(where_filter, '=', 2), '''') AS wanted FROM j),
env AS (SELECT l.*, s.dataset_id FROM ({LAND_ENVELOPES_SQL}) l JOIN source_specs s ON l.source = s.name),
newest AS (SELECT dataset_id, max(freshness_at) AS newest FROM (SELECT * FROM env
  QUALIFY row_number() OVER (PARTITION BY dataset_id, key ORDER BY _loaded_at DESC, run_id DESC, page_no DESC, row_no DESC) = 1) GROUP BY ALL)
SELECT source, interval_start, interval_end, count(*) AS fetched_rows, count(*) FILTER (WHERE fresh IS NULL) AS no_freshness,
  count(*) FILTER (WHERE fresh < interval_start OR fresh >= interval_end) AS outside_window,
  count(*) FILTER (WHERE where_filter IS NOT NULL AND filtered IS DISTINCT FROM wanted) AS outside_filter,
  coalesce(any_value(newest) > interval_start, false) AS gate_open
FROM e LEFT JOIN newest USING (dataset_id) GROUP BY source, interval_start, interval_end"""

VALIDATED_REQUESTS_SQL = f"""
WITH feeds AS (SELECT DISTINCT * FROM (FROM request_feed UNION ALL FROM request_feed_next) WHERE source = 'service_requests'),
rows AS (SELECT run_id, page_no, row_no, fetched_at, nullif({_field('unique_key')}, '') AS unique_key,
  {_ts(_field('created_date'))} AS created_date, {_field('complaint_type')} AS complaint_type FROM (SELECT *, {_OBJ} AS j FROM feeds)),
judged AS (SELECT *, list_filter([CASE WHEN unique_key IS NULL THEN 'no_key' END, CASE WHEN created_date IS NULL THEN 'no_created_date' END,
  CASE WHEN complaint_type IS NULL THEN 'no_complaint_type' END], lambda x: x IS NOT NULL) AS reasons FROM rows)
SELECT run_id, page_no, row_no, unique_key, CASE WHEN len(reasons) > 0 THEN 'quarantined'
  WHEN row_number() OVER (PARTITION BY unique_key, len(reasons) = 0 ORDER BY fetched_at DESC, run_id DESC, page_no DESC, row_no DESC) = 1
  THEN 'landed' ELSE 'superseded' END AS outcome, reasons FROM judged"""

AGENCY_SCORECARD_SQL = f"""
WITH {STAGED_REQUESTS_SQL.replace("FROM request_feed WHERE", "FROM (FROM request_feed UNION ALL FROM request_feed_next) WHERE")},
carded AS (SELECT CAST(date_trunc('month', complaint_date) AS DATE) AS month, json_extract_string(raw, '$.agency') AS agency,
  {_canonical('r.borough')} AS borough, r.closed_at, resolution_minutes, is_overdue
  FROM resolved r JOIN (SELECT unique_key, raw FROM typed_landing) USING (unique_key) WHERE complaint_date IS NOT NULL)
SELECT month, CASE grouping(agency, borough) WHEN 0 THEN 'borough' WHEN 1 THEN 'agency' ELSE 'city' END AS level, agency, borough,
  count(*) AS complaint_count, count(closed_at) AS closed_count, quantile_cont(resolution_minutes, 0.5) AS median_resolution_minutes,
  quantile_cont(resolution_minutes, 0.95) AS p95_resolution_minutes, sum(is_overdue)::DOUBLE / nullif(count(closed_at), 0) AS pct_overdue
FROM carded GROUP BY GROUPING SETS ((month, agency, borough), (month, agency), (month))"""


def _both_deliveries(sql: str) -> str:
    """``sql`` with the two tables of each feed taken as one."""
    for feed in ("request_feed", "crash_feed"):
        sql = sql.replace(f"FROM {feed} ", f"FROM (FROM {feed} UNION ALL FROM {feed}_next) ")
    return sql


CROSS_SOURCE_LIVE_SQL = _both_deliveries(CROSS_SOURCE_DAILY_SQL)

# Counts of every load day, each from all that was fetched by its end; rows stay where the figures change.
DAILY_COUNTS_AS_KNOWN_SQL = _both_deliveries(f"""WITH {TYPED_REQUEST_ROWS_SQL},
days AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS day FROM request_feed WHERE source = 'service_requests'),
known AS (
  SELECT day, CAST(created_date AS DATE) AS complaint_date, {_canonical('borough')} AS borough, closed_date
  FROM days JOIN typed_rows ON CAST(fetched_at AS DATE) <= day
  QUALIFY row_number() OVER (PARTITION BY day, unique_key ORDER BY fetched_at DESC, run_id DESC, page_no DESC, row_no DESC) = 1
),
daily AS (SELECT day, complaint_date, borough, count(*) AS filed, count(closed_date) AS closed FROM known
  WHERE complaint_date IS NOT NULL GROUP BY ALL),
every AS (SELECT day, complaint_date, borough, coalesce(filed, 0) AS filed, coalesce(closed, 0) AS closed
  FROM days CROSS JOIN (SELECT DISTINCT complaint_date, borough FROM daily) LEFT JOIN daily USING (day, complaint_date, borough)),
changed AS (SELECT * FROM every WINDOW by_day AS (PARTITION BY complaint_date, borough ORDER BY day)
  QUALIFY filed <> lag(filed, 1, 0) OVER by_day OR closed <> lag(closed, 1, 0) OVER by_day)
SELECT complaint_date, borough, day AS known_from, lead(day) OVER (PARTITION BY complaint_date, borough ORDER BY day) AS known_to,
  filed AS complaint_count, closed AS closed_count FROM changed""")

_DISTANCE = """12742000 * asin(sqrt(least(1, pow(sin(radians(r.lat - c.lat) / 2), 2)
  + cos(radians(c.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - c.lon) / 2), 2))))"""
_PLACED = f"{_double(_field('latitude', 'raw'))} AS lat, {_double(_field('longitude', 'raw'))} AS lon"
_USABLE = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)"

# Every crash without a borough against every request that has one.
LOCATED_CRASHES_SQL = f"""WITH {TYPED_LANDING_SQL}, {CRASH_LANDING_SQL},
r AS (SELECT * FROM (SELECT unique_key, {_canonical('borough')} AS borough, {_PLACED} FROM typed_landing) WHERE borough <> 'Unknown' AND {_USABLE}),
c AS (SELECT collision_id, {_canonical(_field('borough', 'raw'))} AS borough, {_PLACED} FROM crash_landing),
near AS (
  SELECT collision_id, r.borough, unique_key, {_DISTANCE} AS distance_m FROM (FROM c WHERE borough = 'Unknown' AND {_USABLE}) c, r
  WHERE {_DISTANCE} <= 1000 QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY distance_m, unique_key) = 1)
SELECT collision_id, coalesce(near.borough, c.borough) AS borough,
  CASE WHEN c.borough <> 'Unknown' THEN 'reported' WHEN near.borough IS NOT NULL THEN 'nearby' ELSE 'none' END AS borough_source,
  unique_key AS nearest_key, distance_m FROM c LEFT JOIN near USING (collision_id)"""
