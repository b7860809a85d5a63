"""DuckDB statements that state what the registration queries return.

They run over views named after the input tables and serve as
independent checks of the Spark plans in the test suite.  Each constant
is named for the query whose result it computes.
"""

NOISE_CLASS = "[#$%&.?]"

# Raw seven-field records of every data line, missing pieces empty.
RECORDS_CTE = """
records AS (
  SELECT file_id, line_no, arrived_at,
         coalesce(p[1], '') AS name, coalesce(p[2], '') AS second_name,
         coalesce(p[3], '') AS lastname, coalesce(p[4], '') AS birthdate,
         coalesce(p[5], '') AS nationality, coalesce(p[6], '') AS sex,
         coalesce(p[7], '') AS platform, CAST(len(p) AS INTEGER) AS n_fields
  FROM (SELECT *, string_split(line, ';') AS p FROM reg_lines WHERE line_no > 1)
),
kept AS (
  SELECT * FROM records
  WHERE name <> '' AND lastname <> '' AND birthdate <> '' AND nationality <> '' AND platform <> ''
),
active AS (SELECT DISTINCT lower(source) AS source FROM platform_routes WHERE active)
"""

# Month-first date reading of a birthdate text column named birthdate.
BIRTHDAY_EXPR = r"""
CAST(CASE
  WHEN regexp_full_match(dd, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(dd, '%Y-%m-%d')
  WHEN regexp_full_match(dd, '\d{1,2}-\d{1,2}-\d{4}')
    THEN coalesce(try_strptime(dd, '%m-%d-%Y'), try_strptime(dd, '%d-%m-%Y'))
  WHEN regexp_full_match(dd, '\d{8}') THEN try_strptime(dd, '%Y%m%d')
  WHEN regexp_full_match(dd, '[A-Za-z]+ \d{1,2}, \d{4}') THEN try_strptime(dd, '%B %d, %Y')
  WHEN regexp_full_match(dd, '\d{1,2} [A-Za-z]{3} \d{4}') THEN try_strptime(dd, '%d %b %Y')
  WHEN regexp_full_match(dd, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
    THEN try_strptime(dd, '%Y-%m-%d %H:%M:%S')
END AS DATE)
"""

DASHED = r"regexp_replace(regexp_replace(birthdate, '^\s+|\s+$', '', 'g'), '[./]', '-', 'g')"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '{NOISE_CLASS}', '', 'g')"


CUSTOMER_EXPR = (
    "concat_ws(' ', nullif(" + _strip("upper(name[1]) || lower(name[2:])") + ", ''), nullif("
    + _strip("second_name") + ", ''), nullif(" + _strip("lastname") + ", ''))"
)

# Cleansed, routed rows of all delivered lines as one run.
CLEANSED_CTE = RECORDS_CTE + f""",
distinct_raw AS (
  SELECT name, second_name, lastname, birthdate, nationality, sex, platform, count(*) AS n_copies
  FROM kept GROUP BY ALL
),
cleansed AS (
  SELECT {CUSTOMER_EXPR} AS customer,
         (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) AS birthday,
         {_strip('nationality')} AS nationality, {_strip('sex')} AS sex,
         {_strip('platform')} AS platform,
         CASE WHEN lower({_strip('platform')}) IN (SELECT source FROM active)
              THEN lower({_strip('platform')}) ELSE 'other' END AS route
  FROM distinct_raw
)
"""

CLEANSED_REGISTRATIONS = "WITH " + CLEANSED_CTE + " SELECT * FROM cleansed"

ROUTE_OF_RAW = (f"CASE WHEN lower({_strip('platform')}) IN (SELECT source FROM active) "
                f"THEN lower({_strip('platform')}) ELSE 'other' END")

RECORD_COLS = "name, second_name, lastname, birthdate, nationality, sex, platform"

SCAN_REGISTRATION_FILES = "WITH " + RECORDS_CTE + f"""
SELECT file_id, line_no, {RECORD_COLS}, n_fields FROM records"""

SPLIT_RECORD_FIELDS = """
SELECT file_id, line_no, string_split(line, ';') AS parts, CAST(len(string_split(line, ';')) AS INTEGER) AS n_fields
FROM reg_lines"""

RAGGED_LINE_REPORT = """
SELECT l.file_id, f.file_name, l.line_no, CAST(len(string_split(l.line, ';')) AS INTEGER) AS n_fields, l.line
FROM reg_lines l LEFT JOIN signup_files f ON l.file_id = f.file_id
WHERE l.line_no > 1 AND len(string_split(l.line, ';')) <> 7"""

STREAMING_RAGGED_QUARANTINE = """
SELECT file_id, line_no, CAST(len(string_split(line, ';')) AS INTEGER) AS n_fields, line
FROM reg_lines WHERE line_no > 1 AND len(string_split(line, ';')) <> 7"""

REQUIRE_FIELDS = "WITH " + RECORDS_CTE + f" SELECT file_id, line_no, {RECORD_COLS} FROM kept"

DISTINCT_RAW_ROWS = "WITH " + CLEANSED_CTE + " SELECT * FROM distinct_raw"

STRIP_NOISE_SYMBOLS = "WITH " + RECORDS_CTE + f"""
SELECT file_id, line_no, {_strip('name')} AS name, {_strip('second_name')} AS second_name,
       {_strip('lastname')} AS lastname, birthdate, {_strip('nationality')} AS nationality,
       {_strip('sex')} AS sex, {_strip('platform')} AS platform
FROM records"""

MERGE_CUSTOMER_NAMES = "WITH " + RECORDS_CTE + f" SELECT file_id, line_no, {CUSTOMER_EXPR} AS customer FROM records"

NORMALIZE_BIRTHDATE = "WITH " + RECORDS_CTE + f"""
SELECT file_id, line_no, birthdate, (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) AS birthday
FROM records"""

UNPARSEABLE_BIRTHDATES = "WITH " + RECORDS_CTE + f"""
SELECT k.file_id, f.file_name, k.line_no, k.birthdate
FROM kept k LEFT JOIN signup_files f ON k.file_id = f.file_id
WHERE (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) IS NULL"""

ROUTE_LABEL = "WITH " + RECORDS_CTE + f"""
SELECT file_id, line_no, platform, lower({_strip('platform')}) AS route_key, {ROUTE_OF_RAW} AS route
FROM records"""

ROUTE_MATCH = "WITH " + CLEANSED_CTE + """
SELECT customer, birthday, nationality, sex FROM cleansed WHERE route = 'facebook'"""

ROUTE_OTHER = "WITH " + CLEANSED_CTE + """
SELECT customer, birthday, nationality, sex, platform FROM cleansed WHERE route = 'other'"""

COUNT_GLOBAL = "WITH " + CLEANSED_CTE + " SELECT count(*) AS n FROM cleansed"

CONFIG_DRIVEN_ROUTES = "WITH " + CLEANSED_CTE + """,
branches AS (
  SELECT lower(source) AS route, target_table FROM platform_routes
  WHERE active AND lower(source) NOT IN ('other', 'total')
  UNION ALL SELECT 'other', NULL
)
SELECT b.route, b.target_table, (SELECT count(*) FROM cleansed c WHERE c.route = b.route) AS n_rows
FROM branches b"""

ROUTE_COUNT_REPORTS = "WITH " + CLEANSED_CTE + """,
counts AS (
  SELECT 'Total' AS label, count(*) AS n FROM cleansed
  UNION ALL SELECT 'Pinterest', count_if(route = 'pinterest') FROM cleansed
  UNION ALL SELECT 'Facebook', count_if(route = 'facebook') FROM cleansed
  UNION ALL SELECT 'other', count_if(route = 'other') FROM cleansed
)
SELECT label, n, label || ' count: ' || CAST(n AS VARCHAR) AS value FROM counts"""

DEDUPE_AFTER_CLEANSING = "WITH " + CLEANSED_CTE + """
SELECT customer, birthday, nationality, sex, route, count(*) AS n_variants FROM cleansed GROUP BY ALL"""

NEAR_DUPLICATE_GROUPS = "WITH " + CLEANSED_CTE + """
SELECT lower(customer) AS name_key, birthday, count(*) AS n_rows,
       count(DISTINCT customer) AS n_spellings, count(DISTINCT route) AS n_routes
FROM cleansed WHERE birthday IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""

CROSS_PLATFORM_CUSTOMERS = "WITH " + CLEANSED_CTE + """
SELECT customer, birthday, count_if(route = 'facebook') AS n_facebook,
       count_if(route = 'pinterest') AS n_pinterest, count_if(route = 'other') AS n_other
FROM cleansed WHERE birthday IS NOT NULL GROUP BY 1, 2
HAVING count_if(route = 'facebook') > 0 AND count_if(route = 'pinterest') > 0"""

LATE_FILE_REPORT = """
SELECT f.file_id, f.file_name, f.exported_at, f.arrived_at,
       (epoch_us(f.arrived_at) - epoch_us(f.exported_at)) / 3600000000.0 AS delay_hours,
       (SELECT count(*) FROM reg_lines l WHERE l.file_id = f.file_id AND l.line_no > 1) AS n_records
FROM signup_files f
WHERE epoch_us(f.arrived_at) - epoch_us(f.exported_at) > 86400000000"""

REGISTRATIONS_PER_DAY_ROUTE = "WITH " + RECORDS_CTE + f"""
SELECT CAST(arrived_at AS DATE) AS arrival_date, {ROUTE_OF_RAW} AS route, count(*) AS n_records,
       count(DISTINCT ({RECORD_COLS})) AS n_distinct
FROM kept GROUP BY 1, 2"""

NATIONALITY_ROUTE_COUNTS = "WITH " + CLEANSED_CTE + """
SELECT nationality, route, count(*) AS n_rows FROM cleansed GROUP BY 1, 2"""

BIRTH_DECADE_BY_ROUTE = "WITH " + CLEANSED_CTE + """
SELECT CAST(floor(year(birthday) / 10) * 10 AS INTEGER) AS decade, route, count(*) AS n_rows
FROM cleansed GROUP BY 1, 2"""

SEX_BY_ROUTE = "WITH " + CLEANSED_CTE + " SELECT sex, route, count(*) AS n_rows FROM cleansed GROUP BY 1, 2"

AMBIGUOUS_BIRTHDATES = "WITH " + RECORDS_CTE + rf""",
texts AS (SELECT birthdate, count(*) AS n_rows FROM kept GROUP BY 1),
read AS (
  SELECT birthdate, n_rows, {DASHED} AS dd FROM texts
)
SELECT birthdate, CAST(try_strptime(dd, '%m-%d-%Y') AS DATE) AS month_first,
       CAST(try_strptime(dd, '%d-%m-%Y') AS DATE) AS day_first, n_rows
FROM read
WHERE regexp_full_match(dd, '\d{{1,2}}-\d{{1,2}}-\d{{4}}')
  AND try_strptime(dd, '%m-%d-%Y') IS NOT NULL AND try_strptime(dd, '%d-%m-%Y') IS NOT NULL
  AND try_strptime(dd, '%m-%d-%Y') <> try_strptime(dd, '%d-%m-%Y')"""

NOISE_SYMBOL_REPORT = "WITH " + RECORDS_CTE + ", u AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS field, count_if(regexp_matches({f}, '{NOISE_CLASS}')) AS n_rows, "
    f"coalesce(sum(length({f}) - length({_strip(f)})), 0) AS n_chars FROM records"
    for f in ["name", "second_name", "lastname", "nationality", "sex", "platform"]) + ") SELECT * FROM u"

PLATFORM_SPELLING_MAP = "WITH " + RECORDS_CTE + f"""
SELECT platform, {ROUTE_OF_RAW} AS route, count(*) AS n_rows FROM kept GROUP BY 1, 2"""

NATIONALITY_SPELLING_MAP = "WITH " + RECORDS_CTE + f""",
m AS (SELECT nationality AS raw_nationality, {_strip('nationality')} AS nationality, count(*) AS n_rows
      FROM kept GROUP BY 1, 2)
SELECT raw_nationality, nationality, n_rows, count(*) OVER (PARTITION BY nationality) AS n_spellings FROM m"""

BIRTHDATE_FORMAT_PROFILE = "WITH " + RECORDS_CTE + f""",
t AS (
  SELECT birthdate, count(*) AS n,
         regexp_replace(regexp_replace(birthdate, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
         (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) IS NOT NULL AS readable
  FROM kept GROUP BY birthdate
)
SELECT shape, sum(n) AS n_rows, sum(CASE WHEN readable THEN n ELSE 0 END) AS n_readable,
       count(*) AS n_texts, min(birthdate) AS example
FROM t GROUP BY shape"""

UNKNOWN_PLATFORMS = "WITH " + RECORDS_CTE + rf""",
k AS (SELECT lower({_strip('platform')}) AS route_key FROM kept)
SELECT route_key, count(*) AS n_rows,
       regexp_replace(route_key, '^\s+|\s+$', '', 'g') IN (SELECT source FROM active) AS near_miss
FROM k WHERE route_key NOT IN (SELECT source FROM active) GROUP BY 1"""

TOP_REPEAT_CUSTOMERS = "WITH " + RECORDS_CTE + f""",
g AS (
  SELECT {CUSTOMER_EXPR} AS customer, (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) AS birthday,
         count(*) AS n_rows
  FROM kept GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, customer ASC, birthday ASC NULLS LAST) AS INTEGER)
         AS rank_no, customer, birthday, n_rows
FROM g ORDER BY rank_no LIMIT 20"""

FIRST_SEEN_CTE = RECORDS_CTE + f""",
seen AS (
  SELECT file_id, arrived_at, {CUSTOMER_EXPR} AS customer,
         (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) AS birthday
  FROM kept
)"""

CUSTOMER_FIRST_SEEN = "WITH " + FIRST_SEEN_CTE + """
SELECT customer, birthday, min(arrived_at) AS first_arrived_at,
       arg_min(file_id, (arrived_at, file_id)) AS first_file_id, count(DISTINCT file_id) AS n_files
FROM seen WHERE birthday IS NOT NULL GROUP BY 1, 2"""

STREAMING_FIRST_SEEN_CUSTOMERS = "WITH " + FIRST_SEEN_CTE + """
SELECT customer, birthday, arg_min(file_id, (arrived_at, file_id)) AS first_file_id,
       min(arrived_at) AS first_arrived_at
FROM seen WHERE birthday IS NOT NULL GROUP BY 1, 2"""

ROLLING_DAILY_SIGNUPS = "WITH " + RECORDS_CTE + """,
daily AS (SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS n FROM kept GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY)) AS DATE) AS arrival_date
  FROM daily
),
filled AS (SELECT c.arrival_date, coalesce(d.n, 0) AS n_records FROM cal c LEFT JOIN daily d USING (arrival_date))
SELECT arrival_date, n_records,
       CAST(sum(n_records) OVER (ORDER BY arrival_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS n_7day
FROM filled"""

CHANNEL_ROUTE_MIX = "WITH " + RECORDS_CTE + f""",
m AS (
  SELECT f.platform_hint, {ROUTE_OF_RAW} AS route, count(*) AS n_rows
  FROM kept k LEFT JOIN signup_files f ON k.file_id = f.file_id GROUP BY 1, 2
)
SELECT platform_hint, route, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY platform_hint) AS share FROM m"""

REDELIVERED_FILES = """
WITH names AS (
  SELECT file_name, count(*) AS n_copies, arg_min(file_id, (arrived_at, file_id)) AS first_file_id,
         min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
  FROM signup_files GROUP BY 1 HAVING count(*) >= 2
),
content AS (
  SELECT f.file_name, list(l.line_no || ':' || l.line ORDER BY l.line_no) AS body
  FROM signup_files f LEFT JOIN reg_lines l ON l.file_id = f.file_id
  WHERE f.file_name IN (SELECT file_name FROM names)
  GROUP BY f.file_id, f.file_name
)
SELECT n.file_name, n.n_copies, n.first_file_id, n.first_arrived_at, n.last_arrived_at,
       (SELECT count(DISTINCT body) FROM content c WHERE c.file_name = n.file_name) = 1 AS same_content
FROM names n"""

FILE_RECONCILIATION = "WITH " + RECORDS_CTE + rf""",
dist AS (
  SELECT file_id, {RECORD_COLS}, count(*) AS c FROM kept GROUP BY ALL
),
per_dist AS (
  SELECT file_id, count(*) AS n_distinct,
         coalesce(sum(c) FILTER (WHERE (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) IS NULL), 0) AS n_bad_date,
         count_if({ROUTE_OF_RAW} = 'facebook') AS n_facebook,
         count_if({ROUTE_OF_RAW} = 'pinterest') AS n_pinterest,
         count_if({ROUTE_OF_RAW} = 'other') AS n_other
  FROM dist GROUP BY 1
),
per_line AS (
  SELECT l.file_id, count(*) AS n_lines, count_if(l.line_no > 1) AS n_records,
         count_if(l.line_no > 1 AND len(string_split(l.line, ';')) <> 7) AS n_ragged
  FROM reg_lines l GROUP BY 1
),
per_kept AS (SELECT file_id, count(*) AS n_kept FROM kept GROUP BY 1)
SELECT f.file_id, coalesce(pl.n_lines, 0) AS n_lines, coalesce(pl.n_records, 0) AS n_records,
       coalesce(pl.n_ragged, 0) AS n_ragged,
       coalesce(pl.n_records, 0) - coalesce(pk.n_kept, 0) AS n_incomplete,
       coalesce(pk.n_kept, 0) AS n_kept, coalesce(pd.n_distinct, 0) AS n_distinct,
       CAST(coalesce(pd.n_bad_date, 0) AS BIGINT) AS n_bad_date,
       coalesce(pd.n_facebook, 0) AS n_facebook, coalesce(pd.n_pinterest, 0) AS n_pinterest,
       coalesce(pd.n_other, 0) AS n_other
FROM signup_files f
LEFT JOIN per_line pl ON pl.file_id = f.file_id
LEFT JOIN per_kept pk ON pk.file_id = f.file_id
LEFT JOIN per_dist pd ON pd.file_id = f.file_id"""

FILE_INTEGRITY_CHECK = """
WITH per AS (
  SELECT file_id, count(*) AS n, sum(octet_length(encode(line))) AS bytes,
         max(CASE WHEN line_no = 1 THEN line END) AS header
  FROM reg_lines GROUP BY 1
)
SELECT f.file_id,
  coalesce(p.n IS NOT NULL AND regexp_replace(p.header, '^\\x{FEFF}', '') =
           'name;second_name;lastname;birthdate;nationality;sex;platform', false) AS header_ok,
  coalesce(p.n IS NOT NULL AND f.has_bom = starts_with(p.header, chr(65279)), false) AS bom_ok,
  coalesce(p.n IS NOT NULL AND f.n_bytes = p.bytes + p.n * CASE f.line_ending WHEN 'CRLF' THEN 2
                                                                  WHEN 'LF' THEN 1 END, false) AS size_ok
FROM signup_files f LEFT JOIN per p ON p.file_id = f.file_id"""

ATTEMPTS_CTE = """
attempts AS (
  SELECT DISTINCT run_id, started_at, status, unnest(file_ids) AS file_id FROM load_runs
)"""

FILES_PENDING_LOAD = "WITH " + ATTEMPTS_CTE + """
SELECT file_id, file_name, arrived_at FROM signup_files
WHERE file_id NOT IN (SELECT file_id FROM attempts WHERE file_id IS NOT NULL)"""

RESUME_AFTER_STOP = "WITH " + ATTEMPTS_CTE + """,
per AS (
  SELECT file_id, count(*) AS attempts, bool_or(status = 'succeeded') AS ok,
         arg_max(run_id, (started_at, run_id)) AS last_run_id,
         arg_max(status, (started_at, run_id)) AS last_status
  FROM attempts GROUP BY 1
)
SELECT p.file_id, f.file_name, p.attempts, p.last_run_id, p.last_status
FROM per p LEFT JOIN signup_files f ON f.file_id = p.file_id WHERE NOT p.ok"""

RUN_HISTORY_SUMMARY = """
SELECT status, count(*) AS n_runs, CAST(coalesce(sum(len(file_ids)), 0) AS BIGINT) AS n_file_slots,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS avg_seconds
FROM load_runs GROUP BY 1"""

REVIEW_LABEL_SUMMARY = """
SELECT reviewer, count(*) AS n_reviews, count_if(same_person) AS n_same,
       count_if(same_person) / count(*) AS same_share,
       count_if(file_id_a = file_id_b AND line_no_a = line_no_b) AS n_identical_pair
FROM pair_reviews GROUP BY 1"""

TARGET_TABLE_DUPLICATES = """
SELECT customer, birthday, nationality, sex, route, count(*) AS n_rows,
       min(_created_at) AS first_created_at, max(_created_at) AS last_created_at
FROM registered_customers GROUP BY ALL HAVING count(*) >= 2"""

SIDE_INPUT_MULTIPLY = """
SELECT value_id, value, value * (SELECT params['multiplier'] FROM job_params WHERE param_set = 'default')
       AS result
FROM int_values"""

ADD_CONSTANT_TWICE = """
SELECT value_id, CAST(1 AS BIGINT) AS constant, value + 1 AS result FROM int_values
UNION ALL
SELECT value_id, CAST(10 AS BIGINT), value + 10 FROM int_values"""

SINGLETON_PARAM_GUARD = """
WITH g AS (
  SELECT param_set, count(*) AS n_rows, bool_or(map_contains(params, 'multiplier')) AS has,
         max(params['multiplier']) AS v
  FROM job_params GROUP BY 1
)
SELECT param_set, n_rows, (n_rows = 1 AND coalesce(has, false)) AS has_multiplier,
       CASE WHEN n_rows = 1 AND coalesce(has, false) THEN v END AS multiplier,
       (n_rows = 1 AND coalesce(has, false)) AS usable
FROM g"""

PER_FILE_CLEANSED_CTE = RECORDS_CTE + f""",
file_distinct AS (
  SELECT file_id, {RECORD_COLS} FROM kept GROUP BY ALL
),
file_cleansed AS (
  SELECT file_id, {ROUTE_OF_RAW} AS route FROM file_distinct
)"""

STREAMING_ROUTE_COUNTS = "WITH " + PER_FILE_CLEANSED_CTE + """,
branches AS (SELECT source AS route FROM active WHERE source NOT IN ('other', 'total') UNION ALL SELECT 'other')
SELECT b.route, (SELECT count(*) FROM file_cleansed c WHERE c.route = b.route) AS n_rows FROM branches b"""

STREAMING_HOURLY_ARRIVALS = """
SELECT date_trunc('hour', arrived_at) AS window_start,
       date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_records, count(DISTINCT file_id) AS n_files
FROM reg_lines WHERE line_no > 1 GROUP BY 1, 2"""

PYTHON_MAP_FILTER = """
SELECT value_id, value, value + 1 AS result FROM int_values WHERE (value + 1) % 2 = 0"""

RUN_RECONCILIATION = """
WITH times AS (SELECT run_ts AS t FROM run_audit UNION SELECT _created_at FROM loaded_rows),
counted AS (
  SELECT t, coalesce((SELECT list(run_id ORDER BY run_id) FROM run_audit WHERE run_ts = t), []) AS run_ids,
         coalesce((SELECT sum(n_rows) FROM run_audit WHERE run_ts = t), 0) AS n_recorded,
         (SELECT count(*) FROM loaded_rows WHERE _created_at = t) AS n_loaded
  FROM times
)
SELECT t AS load_time, run_ids, CAST(n_recorded AS BIGINT) AS n_recorded, n_loaded,
       CASE WHEN n_recorded = n_loaded THEN 'ok' WHEN n_recorded = 0 THEN 'unrecorded'
            WHEN n_loaded < n_recorded THEN 'missing' ELSE 'surplus' END AS finding
FROM counted"""

ROUTE_CONFIG_HISTORY = "WITH " + RECORDS_CTE + f""",
ordered AS (
  SELECT change_id, lower(source) AS source, active, changed_at,
         row_number() OVER (PARTITION BY lower(source) ORDER BY changed_at, change_id) AS i
  FROM route_changes
),
changes AS (
  SELECT a.* FROM ordered a LEFT JOIN ordered b ON a.source = b.source AND b.i = a.i - 1
  WHERE a.active <> coalesce(b.active, false)
),
spans AS (SELECT *, lead(changed_at) OVER (PARTITION BY source ORDER BY i) AS valid_until FROM changes),
keyed AS (SELECT lower({_strip('platform')}) AS route_key, arrived_at FROM kept)
SELECT change_id, source, active, changed_at, valid_until,
       (SELECT count(*) FROM keyed WHERE route_key = s.source AND arrived_at >= s.changed_at
        AND arrived_at < coalesce(s.valid_until, TIMESTAMP '9999-01-01')) AS n_rerouted
FROM spans s"""

PYTHON_ROW_MAP = "WITH " + RECORDS_CTE + """
SELECT file_id, line_no, concat_ws(' ', nullif(name, ''), nullif(second_name, ''), nullif(lastname, '')) AS customer,
       n_fields
FROM kept"""

RUN_STATISTICS_REPORT = "WITH " + CLEANSED_CTE + """,
labelled AS (
  SELECT 'Total' AS label, * FROM cleansed
  UNION ALL SELECT CASE route WHEN 'other' THEN route ELSE upper(route[1]) || route[2:] END, * FROM cleansed
),
labels AS (SELECT 'Total' AS label UNION ALL SELECT 'other' UNION ALL SELECT upper(source[1]) || source[2:] FROM active)
SELECT labels.label, count(customer) AS n_rows,
       count(DISTINCT CASE WHEN customer IS NOT NULL THEN (customer, birthday) END) AS n_customers,
       count(DISTINCT nullif(nationality, '')) AS n_nationalities, count_if(sex = '') AS n_no_sex,
       count_if(customer IS NOT NULL AND birthday IS NULL) AS n_bad_dates,
       min(birthday) AS first_birthday, max(birthday) AS last_birthday
FROM labels LEFT JOIN labelled ON labels.label = labelled.label GROUP BY 1"""

NEW_SOURCE_ALERT = "WITH " + RECORDS_CTE + rf""",
k AS (SELECT trim(lower({_strip('platform')}), ' ') AS source, arrived_at, file_id FROM kept)
SELECT source, min(arrived_at) AS first_arrived_at, (min((arrived_at, file_id)))[2] AS first_file_id
FROM k WHERE source <> '' AND source NOT IN (SELECT lower(source) FROM platform_routes) GROUP BY 1"""

# Delivered lines cleansed within each value of the column unit, with the raw birthdate text.
_PER_UNIT = f"""
SELECT unit, birthdate, {CUSTOMER_EXPR} AS customer,
       (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) AS birthday,
       {_strip('nationality')} AS nationality, {_strip('sex')} AS sex, {_strip('platform')} AS platform,
       lower({_strip('platform')}) AS key
FROM (SELECT DISTINCT unit, {RECORD_COLS} FROM units)"""

REBUILD_TARGET_TABLES = "WITH " + RECORDS_CTE + f""",
runs AS (SELECT DISTINCT run_id, date_trunc('second', started_at) AS t, unnest(file_ids) AS file_id FROM load_runs WHERE status = 'succeeded'),
units AS (SELECT (run_id, t) AS unit, kept.* FROM kept JOIN runs USING (file_id)),
cleansed AS ({_PER_UNIT})
SELECT unit[1] AS run_id, customer, birthday, nationality, sex, key AS route, CAST(unit[2] AS TIMESTAMP) AS _created_at, CAST(unit[2] AS DATE) AS _ingest_date
FROM cleansed JOIN active ON key = source WHERE birthday IS NOT NULL"""

LOAD_BY_PAST_SETTINGS = "WITH " + RECORDS_CTE + f""",
arrivals AS (SELECT file_id, min(arrived_at) AS t FROM reg_lines GROUP BY ALL),
units AS (SELECT file_id AS unit, kept.* FROM kept),
cleansed AS ({_PER_UNIT}),
in_force AS (
  SELECT file_id, source, arg_max(active, (changed_at, change_id)) AS active, any_value(t) AS t
  FROM (SELECT lower(source) AS source, active, changed_at, change_id FROM route_changes) JOIN arrivals ON changed_at <= t GROUP BY ALL
)
SELECT unit AS file_id, source, customer, birthday, nationality, sex, date_trunc('second', t) AS _created_at, CAST(t AS DATE) AS _ingest_date
FROM cleansed JOIN in_force ON unit = file_id AND key = source WHERE active AND birthday IS NOT NULL"""

# Without the load time, which is that of the run.
RECOVER_MISSPELT_PLATFORMS = "WITH " + CLEANSED_CTE + """,
sources AS (SELECT DISTINCT lower(source) AS source FROM platform_routes),
keys AS (SELECT DISTINCT lower(platform) AS key FROM cleansed WHERE lower(platform) NOT IN (SELECT source FROM sources)),
meant AS (
  SELECT key, min(source) AS source FROM keys JOIN sources
  ON damerau_levenshtein(key, source) = 1 GROUP BY key HAVING count(*) = 1
)
SELECT platform, customer, birthday, nationality, sex, source AS route
FROM cleansed JOIN meant ON lower(platform) = key WHERE source IN (SELECT source FROM active) AND birthday IS NOT NULL"""

PEOPLE_IN_ANY_PERIOD = "WITH " + RECORDS_CTE + f""",
people AS (
  SELECT CAST(arrived_at AS DATE) AS day, {ROUTE_OF_RAW} AS route, {CUSTOMER_EXPR} AS customer,
         (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) AS birthday FROM kept
),
periods(first_day, last_day) AS (VALUES (DATE '2026-01-01', DATE '2026-12-31'), (DATE '2026-01-01', DATE '2026-03-31'),
                                        (DATE '2026-02-27', DATE '2026-09-08'), (DATE '2026-06-15', DATE '2026-06-15')),
branches AS (SELECT source AS route FROM active UNION ALL VALUES ('other'), ('total'))
SELECT first_day, last_day, b.route, count(DISTINCT (customer, birthday)) FILTER (customer IS NOT NULL) AS people
FROM periods CROSS JOIN branches b LEFT JOIN people p ON day BETWEEN first_day AND last_day AND b.route IN (p.route, 'total')
GROUP BY ALL"""

DELIVERY_WATCH = """
WITH files AS (SELECT *, exported_at + INTERVAL 24 HOUR AS deadline FROM signup_files),
arrivals AS (
  SELECT file_id, l.arrived_at, sum(strlen(line) + CASE WHEN line_ending = 'CRLF' THEN 2 ELSE 1 END) AS size
  FROM files JOIN reg_lines l USING (file_id) GROUP BY ALL
),
sums AS (SELECT *, sum(size) OVER (PARTITION BY file_id ORDER BY arrived_at) AS total FROM arrivals)
SELECT file_id, file_name, deadline, CAST(coalesce(max(total) FILTER (s.arrived_at <= deadline), 0) AS BIGINT) AS bytes_in_time,
       min(s.arrived_at) FILTER (total >= n_bytes) AS completed_at
FROM files LEFT JOIN sums s USING (file_id) WHERE deadline < (SELECT max(arrived_at) FROM reg_lines)
GROUP BY file_id, file_name, deadline, n_bytes HAVING bytes_in_time < n_bytes"""

# Without the load time, which is that of the run.
CORRECT_MISREAD_BIRTHDATES = "WITH " + CLEANSED_CTE + f""",
texts AS (SELECT DISTINCT birthdate, {DASHED} AS dd FROM distinct_raw),
doubt AS (
  SELECT birthdate, CAST(try_strptime(dd, '%m-%d-%Y') AS DATE) AS m, CAST(try_strptime(dd, '%d-%m-%Y') AS DATE) AS d
  FROM texts WHERE regexp_full_match(dd, '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}') AND m IS NOT NULL AND d IS NOT NULL AND m <> d
),
rows_ AS (
  SELECT row_number() OVER () AS i, {CUSTOMER_EXPR} AS customer, birthdate, {_strip('nationality')} AS nationality, {_strip('sex')} AS sex,
         lower({_strip('platform')}) AS route, (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) AS birthday
  FROM distinct_raw
),
evidence AS (
  SELECT lower(customer) AS name, birthday AS day, count(*) AS n FROM rows_
  WHERE birthday IS NOT NULL AND birthdate NOT IN (SELECT birthdate FROM doubt) GROUP BY ALL
)
SELECT r.customer, CASE WHEN coalesce(ed.n, 0) > coalesce(em.n, 0) THEN d ELSE r.birthday END AS birthday, nationality, sex, route
FROM rows_ r LEFT JOIN doubt USING (birthdate)
LEFT JOIN evidence ed ON ed.name = lower(r.customer) AND ed.day = d LEFT JOIN evidence em ON em.name = lower(r.customer) AND em.day = m
WHERE route IN (SELECT source FROM active) AND r.birthday IS NOT NULL"""

CORRECTED_FILE_LOAD = "WITH " + RECORDS_CTE + f""",
last AS (SELECT file_name, arg_max(file_id, (arrived_at, file_id)) AS unit, max(arrived_at) AS t FROM signup_files GROUP BY ALL),
units AS (SELECT file_id AS unit, kept.* FROM kept),
cleansed AS ({_PER_UNIT})
SELECT unit AS file_id, customer, birthday, nationality, sex, key AS route, date_trunc('second', t) AS _created_at, CAST(t AS DATE) AS _ingest_date
FROM cleansed JOIN last USING (unit) JOIN active ON key = source WHERE birthday IS NOT NULL"""

_TRAITS = f"""
SELECT *, {_strip("upper(name[1]) || lower(name[2:])")} AS t1, {_strip('second_name')} AS t2, {_strip('lastname')} AS t3, {_strip('nationality')} AS t4,
       (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) AS t5"""


def _rescued(field: str, trait: str) -> str:
    others = [t for t in ("t1", "t2", "t3", "t4", "t5") if t != trait]
    same = " AND ".join(f"lower(c.{t}) = lower(d.{t})" if t != "t5" else "c.t5 = d.t5" for t in others)
    return f"""
SELECT c.file_id, c.line_no, '{field}' AS filled, c.t1, c.t2, c.t3, c.t4, c.t5, c.sex, c.platform, CAST(d.{trait} AS VARCHAR) AS value, count(*) AS n
FROM candidates c JOIN donors d ON {same} WHERE c.{field} = '' AND d.{trait} IS NOT NULL AND CAST(d.{trait} AS VARCHAR) <> '' GROUP BY ALL"""


RESCUE_INCOMPLETE_REGISTRATIONS = "WITH " + RECORDS_CTE + f""",
donors AS ({_TRAITS} FROM kept),
candidates AS ({_TRAITS} FROM (
  SELECT * FROM records WHERE platform <> '' AND CAST(name = '' AS INT) + CAST(lastname = '' AS INT) + CAST(birthdate = '' AS INT) + CAST(nationality = '' AS INT) = 1
  QUALIFY row_number() OVER (PARTITION BY {RECORD_COLS} ORDER BY file_id, line_no) = 1)),
fits AS ({" UNION ALL ".join(_rescued(f, t) for f, t in (("name", "t1"), ("lastname", "t3"), ("nationality", "t4"), ("birthdate", "t5")))}),
filled AS (
  SELECT file_id, line_no, filled, t1, t2, t3, t4, t5, sex, platform, arg_min(value, (-n, value)) AS value
  FROM fits GROUP BY ALL HAVING count(DISTINCT lower(value)) = 1)
SELECT file_id, line_no, filled,
       concat_ws(' ', nullif(CASE filled WHEN 'name' THEN value ELSE t1 END, ''), nullif(t2, ''), nullif(CASE filled WHEN 'lastname' THEN value ELSE t3 END, '')) AS customer,
       CASE filled WHEN 'birthdate' THEN CAST(value AS DATE) ELSE t5 END AS birthday, CASE filled WHEN 'nationality' THEN value ELSE t4 END AS nationality,
       {_strip('sex')} AS sex, {ROUTE_OF_RAW} AS route FROM filled"""

CUSTOMER_HISTORY = "WITH " + RECORDS_CTE + f""",
held AS (
  SELECT lower({CUSTOMER_EXPR}) AS name_key, (SELECT {BIRTHDAY_EXPR} FROM (SELECT {DASHED} AS dd)) AS birthday,
         {_strip('nationality')} AS nationality, {_strip('sex')} AS sex, {ROUTE_OF_RAW} AS route, exported_at, file_id, line_no
  FROM kept JOIN signup_files f USING (file_id)
),
moments AS (
  SELECT * FROM held WHERE birthday IS NOT NULL AND exported_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name_key, birthday, exported_at ORDER BY file_id DESC, line_no DESC) = 1
),
changes AS (
  SELECT * FROM moments
  QUALIFY lag((lower(nationality), lower(sex), route)) OVER (PARTITION BY name_key, birthday ORDER BY exported_at)
          IS DISTINCT FROM (lower(nationality), lower(sex), route)
)
SELECT name_key, birthday, nationality, sex, route, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY name_key, birthday ORDER BY exported_at) AS valid_until
FROM changes"""
