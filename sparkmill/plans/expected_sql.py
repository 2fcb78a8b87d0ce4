"""DuckDB statements of what the report queries return.

Each constant computes one report in plain SQL over the input tables,
registered as views under their table names.  They are written for clarity,
not speed, and serve as independent statements of the expected results in
tests; they are never run by the library itself.
"""

# Blank characters that separate tokens: space, tab, LF, CR and form feed.
_BLANKS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12))"
_TOKENS = r"regexp_extract_all(value, '[^ \t\n\r\f]+')"
_INTEGER = "'[+-]?[0-9]+'"
_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TIME = "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"


def _long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_INTEGER}) THEN TRY_CAST({x} AS BIGINT) END"


def _ts(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_TIME}) THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"


def _dec(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_DECIMAL}) THEN TRY_CAST({x} AS DOUBLE) END"


# ----------------------------------------------------------------- free text
WORD_COUNT = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_TOKENS}) AS word FROM doc_lines)
GROUP BY word
"""

WORD_LENGTH_HISTOGRAM = f"""
SELECT CAST(length(word) AS INTEGER) AS word_length, count(*) AS n
FROM (SELECT unnest({_TOKENS}) AS word FROM doc_lines)
GROUP BY 1
"""

TOKEN_OCCURRENCES = f"""
SELECT src_file, byte_pos, CAST(generate_subscripts(t, 1) AS INTEGER) AS token_no, unnest(t) AS word
FROM (SELECT src_file, byte_pos, {_TOKENS} AS t FROM doc_lines)
"""

NUMBERED_LINES = """
SELECT src_file, row_number() OVER (PARTITION BY src_file ORDER BY byte_pos) AS line_no,
       value, CAST(strlen(value) AS BIGINT) AS n_bytes
FROM doc_lines
"""

WORD_DOCUMENT_FREQUENCY = f"""
SELECT word, count(DISTINCT src_file) AS n_files, count(*) AS n
FROM (SELECT src_file, unnest({_TOKENS}) AS word FROM doc_lines)
GROUP BY word
"""

WORD_BIGRAM_COUNT = f"""
SELECT t[i] AS first, t[i + 1] AS second, count(*) AS n
FROM (SELECT t, unnest(range(1, len(t))) AS i FROM (SELECT {_TOKENS} AS t FROM doc_lines))
GROUP BY 1, 2
"""

DUPLICATE_LINES = r"""
SELECT value, count(*) AS n, count(DISTINCT src_file) AS n_files
FROM doc_lines
WHERE regexp_matches(value, '[^ \t\n\r\f]')
GROUP BY value
HAVING count(*) >= 2
"""

LANGUAGE_TOKEN_STATS = f"""
WITH l AS (
  SELECT regexp_extract(src_file, '([^/]+)/[^/]*$', 1) AS language, {_TOKENS} AS t FROM doc_lines),
per AS (
  SELECT language, count(*) AS n_lines, count(*) FILTER (WHERE len(t) = 0) AS n_blank,
         sum(len(t)) AS n_tokens, sum(list_sum(list_transform(t, lambda w: length(w)))) AS chars
  FROM l GROUP BY language),
d AS (SELECT language, count(DISTINCT w) AS n_distinct FROM (SELECT language, unnest(t) AS w FROM l) GROUP BY language)
SELECT per.language, n_lines, n_blank, CAST(n_tokens AS BIGINT) AS n_tokens,
       CAST(coalesce(n_distinct, 0) AS BIGINT) AS n_distinct,
       CASE WHEN n_tokens > 0 THEN CAST(chars AS DOUBLE) / CAST(n_tokens AS DOUBLE) END AS mean_length
FROM per LEFT JOIN d USING (language)
"""

DOCUMENT_WORD_COUNT = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""

DOCUMENT_WORD_LENGTH_HISTOGRAM = r"""
SELECT CAST(length(word) AS INTEGER) AS word_length, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY 1
"""

CONVERSATION_WORD_COUNT = r"""
SELECT role, word, count(*) AS n
FROM (SELECT role, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM conversations)
GROUP BY role, word
"""

# ----------------------------------------------------------------- weather
_STATION_FIELDS = f"""
  SELECT src_file, byte_pos, value, substr(value, 1, 5) AS station, substr(value, 7, 8) AS date,
         {_dec("trim(substr(value, 38, 8), " + _BLANKS + ")")} AS tmax_raw,
         {_dec("trim(substr(value, 46, 8), " + _BLANKS + ")")} AS tmin_raw
  FROM station_days"""

_STATION_LENIENT = f"""
  SELECT src_file, byte_pos, station, date,
         CASE WHEN tmax_raw <> -9999.0 THEN tmax_raw END AS tmax,
         CASE WHEN tmin_raw <> -9999.0 THEN tmin_raw END AS tmin
  FROM ({_STATION_FIELDS})
  WHERE length(value) >= 53 AND regexp_full_match(date, '[0-9]{{8}}')
    AND tmax_raw IS NOT NULL AND tmin_raw IS NOT NULL"""

_STATION_STRICT = f"""
  SELECT src_file, byte_pos, station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS obs_date,
         CASE WHEN tmax_raw <> -9999.0 THEN tmax_raw END AS tmax,
         CASE WHEN tmin_raw <> -9999.0 THEN tmin_raw END AS tmin
  FROM ({_STATION_FIELDS})
  WHERE length(value) >= 53 AND regexp_full_match(station, '[0-9]{{5}}')
    AND regexp_full_match(date, '[0-9]{{8}}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    AND tmax_raw IS NOT NULL AND tmin_raw IS NOT NULL"""

_STATION_MERGED = f"""
  SELECT station, obs_date, tmax, tmin, revision FROM (
    SELECT *, row_number() OVER (PARTITION BY station, obs_date
                                 ORDER BY revision DESC, src_file DESC, byte_pos DESC) AS rn
    FROM (SELECT *, CASE WHEN regexp_matches(src_file, '-rev([0-9]+)\\.txt$')
                         THEN CAST(regexp_extract(src_file, '-rev([0-9]+)\\.txt$', 1) AS INTEGER)
                         ELSE 0 END AS revision
          FROM ({_STATION_STRICT})))
  WHERE rn = 1"""

HOT_COLD_DAYS = f"""
WITH p AS ({_STATION_LENIENT}),
tags AS (SELECT 'Hot Day' AS label, date, tmax AS v FROM p WHERE tmax > 40.0
         UNION ALL SELECT 'Cold Day', date, tmin FROM p WHERE tmin < 10.0)
SELECT label, date, CASE WHEN label = 'Hot Day' THEN max(v) ELSE min(v) END AS temp
FROM tags GROUP BY label, date
"""

THRESHOLD_TAGS = f"""
WITH p AS ({_STATION_LENIENT})
SELECT src_file, byte_pos, station, date, 'Hot Day' AS label, tmax AS value FROM p WHERE tmax > 40.0
UNION ALL
SELECT src_file, byte_pos, station, date, 'Cold Day', tmin FROM p WHERE tmin < 10.0
"""

INGEST_STATION_DAYS = f"""
SELECT src_file, byte_pos, station, obs_date, tmax, tmin FROM ({_STATION_STRICT})
"""

MERGE_STATION_REVISIONS = _STATION_MERGED

HOT_COLD_DAYS_BY_STATION = f"""
WITH m AS ({_STATION_MERGED})
SELECT station, obs_date, 'Hot Day' AS label, tmax AS temp FROM m WHERE tmax > 40.0
UNION ALL
SELECT station, obs_date, 'Cold Day', tmin FROM m WHERE tmin < 10.0
"""

STATION_YEARLY_EXTREMES = f"""
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, max(tmax) AS max_tmax, min(tmin) AS min_tmin,
       count(*) AS n_days, count(*) FILTER (WHERE tmax IS NULL) AS n_missing_tmax,
       count(*) FILTER (WHERE tmin IS NULL) AS n_missing_tmin
FROM ({_STATION_MERGED})
GROUP BY 1, 2
"""

HEAT_WAVE_STREAKS = f"""
WITH h AS (SELECT station, obs_date, tmax FROM ({_STATION_MERGED}) WHERE tmax > 40.0),
r AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INTEGER) AS grp FROM h)
SELECT station, min(obs_date) AS start_date, max(obs_date) AS end_date,
       CAST(count(*) AS INTEGER) AS n_days, max(tmax) AS peak_tmax
FROM r GROUP BY station, grp HAVING count(*) >= 3
"""

# ----------------------------------------------------------------- year readings
_YEAR_FIELDS = f"""
  SELECT src_file, byte_pos, value, t,
         CASE WHEN regexp_full_match(t[1], {_INTEGER}) THEN TRY_CAST(t[1] AS INTEGER) END AS year,
         {_dec("t[2]")} AS temp
  FROM (SELECT src_file, byte_pos, value, {_TOKENS} AS t FROM year_readings)"""

_YEAR_VALID = f"SELECT year, temp FROM ({_YEAR_FIELDS}) WHERE len(t) >= 2 AND year IS NOT NULL AND temp IS NOT NULL"

MAX_TEMPERATURE = f"""
SELECT year, max(temp) AS max_temp FROM ({_YEAR_VALID}) GROUP BY year
"""

RECORD_HIGH_YEARS = f"""
WITH m AS (SELECT year, max(temp) AS max_temp FROM ({_YEAR_VALID}) GROUP BY year),
p AS (SELECT year, max_temp, max(max_temp) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS previous_record FROM m)
SELECT year, max_temp, previous_record FROM p WHERE previous_record IS NULL OR max_temp > previous_record
"""

YEAR_READING_REJECTS = f"""
SELECT src_file, byte_pos, value,
       CASE WHEN len(t) = 0 THEN 'blank' WHEN len(t) = 1 THEN 'field_count'
            WHEN year IS NULL THEN 'year' ELSE 'temperature' END AS reason
FROM ({_YEAR_FIELDS})
WHERE len(t) < 2 OR year IS NULL OR temp IS NULL
"""

# ----------------------------------------------------------------- pairs
_INVENTOR_OK = """
  SELECT src_file, byte_pos, t FROM (
    SELECT src_file, byte_pos, list_filter(string_split(value, ' '), lambda x: x <> '') AS t FROM inventor_lines)
  WHERE len(t) % 2 = 0"""

_INVENTOR_PAIRS = f"""
  SELECT src_file, byte_pos, CAST(i AS INTEGER) AS pair_no, t[2 * i - 1] AS key, t[2 * i] AS value
  FROM (SELECT src_file, byte_pos, t, unnest(range(1, len(t) // 2 + 1)) AS i FROM ({_INVENTOR_OK}))"""

PATENT_COUNT = f"SELECT key, count(*) AS n FROM ({_INVENTOR_PAIRS}) GROUP BY key"

INVENTOR_PAIRS = _INVENTOR_PAIRS

DISTINCT_PATENTS_PER_INVENTOR = f"""
SELECT key, count(*) AS entries, count(DISTINCT value) AS patents FROM ({_INVENTOR_PAIRS}) GROUP BY key
"""

TOP_INVENTORS = f"""
SELECT CAST(rank AS INTEGER) AS rank, key, patents FROM (
  SELECT key, patents, row_number() OVER (ORDER BY patents DESC, key) AS rank
  FROM ({DISTINCT_PATENTS_PER_INVENTOR}))
WHERE rank <= 10
"""

_SALARY_TOKENS = f"""
  SELECT src_file, byte_pos, value, t,
         len(list_filter(t, lambda x, i: i % 2 = 0
             AND NOT coalesce(regexp_full_match(trim(x, {_BLANKS}), {_NUMBER}), false))) AS bad
  FROM (SELECT src_file, byte_pos, value,
               list_filter(string_split(value, ','), lambda x: x <> '') AS t FROM salary_lines)"""

SALARY_PAIRS = f"""
SELECT src_file, byte_pos, CAST(i AS INTEGER) AS pair_no, t[2 * i - 1] AS dept,
       TRY_CAST(trim(t[2 * i], {_BLANKS}) AS DOUBLE) AS salary
FROM (SELECT src_file, byte_pos, t, unnest(range(1, len(t) // 2 + 1)) AS i
      FROM ({_SALARY_TOKENS}) WHERE len(t) % 2 = 0 AND bad = 0)
"""

SALARY_REJECTS = f"""
SELECT src_file, byte_pos, value, CASE WHEN len(t) % 2 = 1 THEN 'odd_tokens' ELSE 'salary' END AS reason
FROM ({_SALARY_TOKENS}) WHERE len(t) % 2 = 1 OR bad > 0
"""

# ----------------------------------------------------------------- listening log
_LISTEN_FIELDS = f"""
  SELECT src_file, byte_pos, value, f, {_long("f[1]")} AS user_id, {_long("f[2]")} AS track_id,
         f[3] AS is_shared, f[4] AS radio, f[5] AS is_skipped
  FROM (SELECT src_file, byte_pos, value, string_split(regexp_replace(value, '\\|+$', ''), '|') AS f
        FROM listen_log)"""

_PLAYS = f"""
  SELECT src_file, byte_pos, user_id, track_id, is_shared, radio, is_skipped
  FROM ({_LISTEN_FIELDS}) WHERE len(f) = 5 AND user_id IS NOT NULL AND track_id IS NOT NULL"""

INGEST_LISTEN_LOG = _PLAYS

LISTEN_LOG_REJECTS = f"""
SELECT src_file, byte_pos, value,
       CASE WHEN len(f) <> 5 THEN 'field_count' WHEN user_id IS NULL THEN 'user_id' ELSE 'track_id' END AS reason
FROM ({_LISTEN_FIELDS}) WHERE len(f) <> 5 OR user_id IS NULL OR track_id IS NULL
"""

UNIQUE_LISTENERS = f"""
SELECT track_id, count(DISTINCT user_id) AS listeners FROM ({_PLAYS}) GROUP BY track_id
"""

TOP_TRACKS_BY_LISTENERS = f"""
SELECT CAST(rank AS INTEGER) AS rank, track_id, listeners FROM (
  SELECT track_id, listeners, row_number() OVER (ORDER BY listeners DESC, track_id) AS rank
  FROM ({UNIQUE_LISTENERS}))
WHERE rank <= 20
"""

TRACK_PLAY_STATS = f"""
SELECT track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (WHERE is_skipped = '1') AS skips,
       count(*) FILTER (WHERE radio = '1') AS radio_plays,
       count(*) FILTER (WHERE is_shared = '1') AS shared_plays,
       CAST(count(*) FILTER (WHERE is_skipped = '1') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS skip_rate
FROM ({_PLAYS}) GROUP BY track_id
"""

USER_TRACK_PLAYS = f"""
SELECT user_id, track_id, count(*) AS plays, count(*) FILTER (WHERE is_skipped = '1') AS skips
FROM ({_PLAYS}) GROUP BY user_id, track_id
"""

REPEAT_LISTENERS = f"""
SELECT track_id, count(*) AS repeat_listeners FROM (
  SELECT track_id, user_id FROM ({_PLAYS}) WHERE is_skipped IS DISTINCT FROM '1'
  GROUP BY track_id, user_id HAVING count(*) >= 2)
GROUP BY track_id
"""

TRACK_CO_LISTENING = f"""
WITH up AS (SELECT DISTINCT user_id, track_id FROM ({_PLAYS}))
SELECT a.track_id AS track_a, b.track_id AS track_b, count(*) AS shared
FROM up a JOIN up b ON a.user_id = b.user_id AND a.track_id < b.track_id
GROUP BY 1, 2 HAVING count(*) >= 25
"""

LISTEN_LOG_DEDUP = """
SELECT src_file, byte_pos, value, copies FROM (
  SELECT src_file, byte_pos, value, count(*) OVER (PARTITION BY value) AS copies,
         row_number() OVER (PARTITION BY value ORDER BY src_file, byte_pos) AS rn
  FROM listen_log)
WHERE rn = 1
"""

# ----------------------------------------------------------------- calls
_CALL_FIELDS = f"""
  SELECT src_file, byte_pos, value, len(f) AS nf, f[1] AS caller, f[2] AS callee,
         {_ts("f[3]")} AS start_ts, {_ts("f[4]")} AS end_ts, f[5] AS std_flag
  FROM (SELECT src_file, byte_pos, value, string_split(value, '|') AS f FROM call_log)"""

_CALLS = f"""
  SELECT src_file, byte_pos, caller, callee, start_ts, end_ts, std_flag
  FROM ({_CALL_FIELDS}) WHERE nf >= 5 AND start_ts IS NOT NULL AND end_ts IS NOT NULL"""

_CALL_MINUTES = f"""
  SELECT src_file, byte_pos, caller, std_flag, duration_s,
         CAST(trunc(duration_s / 60.0) AS BIGINT) AS minutes, start_ts
  FROM (SELECT *, CAST(epoch(end_ts) - epoch(start_ts) AS BIGINT) AS duration_s FROM ({_CALLS}))"""

INGEST_CALL_LOG = _CALLS

CALL_LOG_REJECTS = f"""
SELECT src_file, byte_pos, value,
       CASE WHEN nf < 5 THEN 'field_count' WHEN start_ts IS NULL THEN 'start' ELSE 'end' END AS reason,
       CASE WHEN nf < 5 THEN false ELSE coalesce(std_flag = '1', false) END AS is_std
FROM ({_CALL_FIELDS}) WHERE nf < 5 OR start_ts IS NULL OR end_ts IS NULL
"""

STD_CALLS = """
SELECT src_file, byte_pos, value FROM call_log
WHERE len(string_split(value, '|')) >= 5 AND string_split(value, '|')[5] = '1'
"""

CALL_MINUTES = f"""
SELECT src_file, byte_pos, caller, std_flag, duration_s, minutes FROM ({_CALL_MINUTES})
"""

HEAVY_CALLERS = f"""
SELECT caller, CAST(sum(minutes) AS BIGINT) AS total_minutes
FROM ({_CALL_MINUTES}) WHERE std_flag = '1'
GROUP BY caller HAVING sum(minutes) > 60
"""

CALLER_MINUTES_SUMMARY = f"""
SELECT caller,
       count(*) FILTER (WHERE std_flag = '1') AS std_calls,
       CAST(coalesce(sum(minutes) FILTER (WHERE std_flag = '1'), 0) AS BIGINT) AS std_minutes,
       count(*) FILTER (WHERE std_flag IS DISTINCT FROM '1') AS other_calls,
       CAST(coalesce(sum(minutes) FILTER (WHERE std_flag IS DISTINCT FROM '1'), 0) AS BIGINT) AS other_minutes
FROM ({_CALL_MINUTES}) GROUP BY caller
"""

DAILY_CALL_VOLUME = f"""
SELECT CAST(start_ts AS DATE) AS call_date, coalesce(std_flag = '1', false) AS is_std,
       count(*) AS calls, CAST(sum(duration_s) AS BIGINT) AS total_seconds,
       count(DISTINCT caller) AS callers
FROM ({_CALL_MINUTES}) GROUP BY 1, 2
"""

CONCURRENT_CALLS_PEAK = f"""
WITH c AS (SELECT start_ts, end_ts FROM ({_CALLS}) WHERE end_ts > start_ts),
days AS (SELECT CAST(unnest(generate_series(min(CAST(start_ts AS DATE)), max(CAST(start_ts AS DATE)),
                                            INTERVAL 1 DAY)) AS DATE) AS day FROM c),
ev AS (SELECT start_ts AS t, 1 AS d FROM c UNION ALL SELECT end_ts, -1 FROM c
       UNION ALL SELECT CAST(day AS TIMESTAMP), 0 FROM days),
inst AS (SELECT t, sum(d) AS d FROM ev GROUP BY t),
lv AS (SELECT t, CAST(t AS DATE) AS call_date,
              sum(d) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM inst),
pk AS (SELECT lv.*, max(level) OVER (PARTITION BY call_date) AS peak FROM lv
       WHERE call_date IN (SELECT day FROM days))
SELECT call_date, CAST(peak AS BIGINT) AS peak, min(t) AS peak_at
FROM pk WHERE level = peak GROUP BY call_date, peak
"""

RECIPROCAL_CALL_PAIRS = """
WITH d AS (SELECT f[1] AS caller, f[2] AS callee, count(*) AS c
           FROM (SELECT string_split(value, '|') AS f FROM call_log) WHERE len(f) >= 5 AND f[1] <> f[2]
           GROUP BY 1, 2)
SELECT a.caller AS number_a, a.callee AS number_b, a.c AS calls_ab, b.c AS calls_ba
FROM d a JOIN d b ON a.caller = b.callee AND a.callee = b.caller
WHERE a.caller < a.callee
"""

DEDUP_CALL_RECORDS = f"""
SELECT caller, callee, start_ts, end_ts, std_flag, src_file, byte_pos, copies FROM (
  SELECT *, count(*) OVER w AS copies, row_number() OVER (w ORDER BY src_file, byte_pos) AS rn
  FROM ({_CALLS})
  WINDOW w AS (PARTITION BY caller, callee, start_ts, end_ts, std_flag))
WHERE rn = 1
"""

LATE_CALL_REPORT = f"""
WITH c AS (SELECT *, regexp_extract(src_file, '([^/]+?)(\\.[^./]*)?$', 1) AS stem FROM ({_CALLS})),
d AS (SELECT *, CASE WHEN regexp_full_match(stem, '[0-9]{{8}}')
                     THEN CAST(try_strptime(stem, '%Y%m%d') AS DATE) END AS file_date FROM c)
SELECT file_date, CAST(date_diff('day', CAST(start_ts AS DATE), file_date) AS INTEGER) AS delay_days,
       count(*) AS calls
FROM d WHERE file_date IS NOT NULL GROUP BY 1, 2
"""

CALL_GRAPH_COMPONENTS = """
WITH RECURSIVE
f AS (SELECT string_split(value, '|') AS f FROM call_log),
p AS (SELECT f[1] AS a, f[2] AS b FROM f WHERE len(f) >= 5 AND f[1] <> '' AND f[2] <> ''),
v AS (SELECT a AS id FROM p UNION SELECT b FROM p),
e AS (SELECT a AS src, b AS dst FROM p WHERE a <> b UNION SELECT b, a FROM p WHERE a <> b),
r(id, l) AS (SELECT id, id FROM v
             UNION SELECT e.dst, r.l FROM r JOIN e ON e.src = r.id WHERE r.l < e.dst)
SELECT id AS number, min(l) AS community FROM r GROUP BY id
"""

# ----------------------------------------------------------------- patients
_PATIENT_FIELDS = f"""
  SELECT src_file, byte_pos, value, f, len(f) AS nf, {_long("f[1]")} AS patient_id
  FROM (SELECT src_file, byte_pos, value, string_split(value, ',') AS f FROM patient_csv WHERE byte_pos <> 0)"""

_PATIENTS = f"""
  SELECT src_file, byte_pos, patient_id, f[2] AS name, f[3] AS dob, f[4] AS phone, f[5] AS email,
         f[6] AS ssn, f[7] AS gender, f[8] AS disease, f[9] AS weight
  FROM ({_PATIENT_FIELDS}) WHERE nf = 9 AND patient_id IS NOT NULL"""

_PATIENTS_MERGED = f"""
  SELECT patient_id, name, dob, phone, email, ssn, gender, disease, weight, n_versions FROM (
    SELECT *, count(*) OVER (PARTITION BY patient_id) AS n_versions,
           row_number() OVER (PARTITION BY patient_id ORDER BY src_file DESC, byte_pos DESC) AS rn
    FROM ({_PATIENTS}))
  WHERE rn = 1"""

INGEST_PATIENT_CSV = _PATIENTS

PATIENT_RECORD_REJECTS = f"""
SELECT src_file, byte_pos, CASE WHEN nf <> 9 THEN 'field_count' ELSE 'patient_id' END AS reason
FROM ({_PATIENT_FIELDS}) WHERE nf <> 9 OR patient_id IS NULL
"""

REDACT_PATIENTS = f"""
SELECT src_file, byte_pos, f[1] || ',null,null,null,null,null,' || f[7] || ',null,' || f[9] AS value
FROM ({_PATIENT_FIELDS}) WHERE nf = 9
"""

MERGE_PATIENT_EXPORTS = _PATIENTS_MERGED

PATIENTS_PER_DISEASE = f"""
SELECT lower(trim(disease, {_BLANKS})) AS disease, count(*) AS patients,
       avg(CASE WHEN regexp_full_match(trim(weight, {_BLANKS}), {_NUMBER})
                THEN TRY_CAST(trim(weight, {_BLANKS}) AS DOUBLE) END) AS mean_weight
FROM ({_PATIENTS_MERGED}) GROUP BY 1
"""

K_ANONYMITY_REPORT = f"""
SELECT gender, right(trim(dob, {_BLANKS}), 4) AS birth_year, lower(trim(disease, {_BLANKS})) AS disease,
       count(*) AS patients
FROM ({_PATIENTS_MERGED}) GROUP BY 1, 2, 3 HAVING count(*) < 5
"""

# ----------------------------------------------------------------- graph
_ADJ = f"""
  SELECT src_file, byte_pos, list_transform(t, lambda x: CAST(x AS BIGINT)) AS ids FROM (
    SELECT src_file, byte_pos, {_TOKENS} AS t FROM adjacency_lines)
  WHERE len(t) > 0 AND len(list_filter(t, lambda x: NOT coalesce(regexp_full_match(x, {_INTEGER})
                                                   AND TRY_CAST(x AS BIGINT) IS NOT NULL, false))) = 0"""

_ADJ_PAIRS = f"SELECT ids[1] AS a, unnest(ids[2:]) AS b FROM ({_ADJ})"

_EDGES = f"""
  SELECT a AS src, b AS dst FROM ({_ADJ_PAIRS}) WHERE a <> b
  UNION SELECT b, a FROM ({_ADJ_PAIRS}) WHERE a <> b"""

_VERTEX_IDS = f"SELECT ids[1] AS id FROM ({_ADJ}) UNION SELECT b FROM ({_ADJ_PAIRS})"

_LABELS = f"""
  WITH RECURSIVE v AS ({_VERTEX_IDS}), e AS ({_EDGES}),
  r(id, l) AS (SELECT id, id FROM v UNION SELECT e.dst, r.l FROM r JOIN e ON e.src = r.id WHERE r.l < e.dst)
  SELECT id, min(l) AS component FROM r GROUP BY id"""

ADJACENCY_EDGES = _EDGES

GRAPH_VERTICES = f"""
WITH v AS ({_VERTEX_IDS}), e AS ({_EDGES}),
deg AS (SELECT src AS id, count(*) AS degree FROM e GROUP BY src),
heads AS (SELECT DISTINCT ids[1] AS id FROM ({_ADJ}))
SELECT v.id, coalesce(deg.degree, 0) AS degree, heads.id IS NOT NULL AS has_line
FROM v LEFT JOIN deg USING (id) LEFT JOIN heads ON heads.id = v.id
"""

DEGREE_DISTRIBUTION = f"""
SELECT degree, count(*) AS n_vertices FROM ({GRAPH_VERTICES}) GROUP BY degree
"""

GRAPH_INPUT_REPORT = f"""
WITH t AS (SELECT {_TOKENS} AS t FROM adjacency_lines),
acc AS ({_ADJ}),
pairs AS ({_ADJ_PAIRS}),
und AS (SELECT least(a, b) AS lo, greatest(a, b) AS hi, max(CAST(a < b AS INTEGER)) AS f,
               min(CAST(a < b AS INTEGER)) AS g FROM pairs WHERE a <> b GROUP BY 1, 2)
SELECT (SELECT count(*) FROM adjacency_lines) AS n_lines,
       (SELECT count(*) FROM t WHERE len(t) = 0) AS n_blank,
       (SELECT count(*) FROM t WHERE len(t) > 0) - (SELECT count(*) FROM acc) AS n_malformed,
       (SELECT count(*) FROM pairs WHERE a = b) AS n_self_loops,
       (SELECT count(*) FROM (SELECT ids[1] FROM acc GROUP BY 1 HAVING count(*) >= 2)) AS n_repeated_vertices,
       (SELECT count(*) FROM (SELECT b FROM pairs EXCEPT SELECT ids[1] FROM acc)) AS n_missing_lines,
       (SELECT count(*) FROM und WHERE f = g) AS n_one_way
"""

SEED_LABELS = f"""
WITH v AS ({_VERTEX_IDS}), e AS ({_EDGES})
SELECT v.id, least(v.id, min(e.dst)) AS component, true AS active
FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id
"""

PROPAGATE_LABELS_ROUND = f"""
WITH v AS ({_VERTEX_IDS}), e AS ({_EDGES}),
s AS (SELECT v.id, least(v.id, min(e.dst)) AS component FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id),
m AS (SELECT e.dst AS id, min(s.component) AS candidate FROM e JOIN s ON s.id = e.src GROUP BY e.dst)
SELECT s.id, CASE WHEN m.candidate < s.component THEN m.candidate ELSE s.component END AS component,
       coalesce(m.candidate < s.component, false) AS active
FROM s LEFT JOIN m USING (id)
"""

COMPONENT_LABELS = _LABELS

COMPONENT_COUNT = f"SELECT CAST(count(DISTINCT component) AS BIGINT) AS n_components FROM ({_LABELS})"

COMPONENT_SIZES = f"""
WITH l AS ({_LABELS}), e AS ({_EDGES})
SELECT s.component, s.n_vertices, coalesce(x.n_edges, 0) AS n_edges
FROM (SELECT component, count(*) AS n_vertices FROM l GROUP BY component) s
LEFT JOIN (SELECT l.component, count(*) AS n_edges FROM e JOIN l ON l.id = e.src WHERE e.src < e.dst
           GROUP BY l.component) x USING (component)
"""

COMPONENT_SIZE_HISTOGRAM = f"""
SELECT n_vertices, count(*) AS n_components FROM ({COMPONENT_SIZES}) GROUP BY n_vertices
"""

LARGEST_COMPONENTS = f"""
SELECT CAST(rank AS INTEGER) AS rank, component, n_vertices FROM (
  SELECT component, n_vertices, row_number() OVER (ORDER BY n_vertices DESC, component) AS rank
  FROM ({COMPONENT_SIZES}))
WHERE rank <= 10
"""

# Reports stated in SQL, by report name.
BY_REPORT = {
    "word_count": WORD_COUNT,
    "word_length_histogram": WORD_LENGTH_HISTOGRAM,
    "token_occurrences": TOKEN_OCCURRENCES,
    "numbered_lines": NUMBERED_LINES,
    "word_document_frequency": WORD_DOCUMENT_FREQUENCY,
    "word_bigram_count": WORD_BIGRAM_COUNT,
    "duplicate_lines": DUPLICATE_LINES,
    "language_token_stats": LANGUAGE_TOKEN_STATS,
    "document_word_count": DOCUMENT_WORD_COUNT,
    "document_word_length_histogram": DOCUMENT_WORD_LENGTH_HISTOGRAM,
    "conversation_word_count": CONVERSATION_WORD_COUNT,
    "hot_cold_days": HOT_COLD_DAYS,
    "threshold_tags": THRESHOLD_TAGS,
    "ingest_station_days": INGEST_STATION_DAYS,
    "merge_station_revisions": MERGE_STATION_REVISIONS,
    "hot_cold_days_by_station": HOT_COLD_DAYS_BY_STATION,
    "station_yearly_extremes": STATION_YEARLY_EXTREMES,
    "heat_wave_streaks": HEAT_WAVE_STREAKS,
    "max_temperature": MAX_TEMPERATURE,
    "record_high_years": RECORD_HIGH_YEARS,
    "year_reading_rejects": YEAR_READING_REJECTS,
    "patent_count": PATENT_COUNT,
    "inventor_pairs": INVENTOR_PAIRS,
    "distinct_patents_per_inventor": DISTINCT_PATENTS_PER_INVENTOR,
    "top_inventors": TOP_INVENTORS,
    "salary_pairs": SALARY_PAIRS,
    "salary_rejects": SALARY_REJECTS,
    "ingest_listen_log": INGEST_LISTEN_LOG,
    "listen_log_rejects": LISTEN_LOG_REJECTS,
    "unique_listeners": UNIQUE_LISTENERS,
    "top_tracks_by_listeners": TOP_TRACKS_BY_LISTENERS,
    "track_play_stats": TRACK_PLAY_STATS,
    "user_track_plays": USER_TRACK_PLAYS,
    "repeat_listeners": REPEAT_LISTENERS,
    "track_co_listening": TRACK_CO_LISTENING,
    "listen_log_dedup": LISTEN_LOG_DEDUP,
    "ingest_call_log": INGEST_CALL_LOG,
    "call_log_rejects": CALL_LOG_REJECTS,
    "std_calls": STD_CALLS,
    "call_minutes": CALL_MINUTES,
    "heavy_callers": HEAVY_CALLERS,
    "caller_minutes_summary": CALLER_MINUTES_SUMMARY,
    "daily_call_volume": DAILY_CALL_VOLUME,
    "concurrent_calls_peak": CONCURRENT_CALLS_PEAK,
    "reciprocal_call_pairs": RECIPROCAL_CALL_PAIRS,
    "dedup_call_records": DEDUP_CALL_RECORDS,
    "late_call_report": LATE_CALL_REPORT,
    "call_graph_components": CALL_GRAPH_COMPONENTS,
    "ingest_patient_csv": INGEST_PATIENT_CSV,
    "patient_record_rejects": PATIENT_RECORD_REJECTS,
    "redact_patients": REDACT_PATIENTS,
    "merge_patient_exports": MERGE_PATIENT_EXPORTS,
    "patients_per_disease": PATIENTS_PER_DISEASE,
    "k_anonymity_report": K_ANONYMITY_REPORT,
    "adjacency_edges": ADJACENCY_EDGES,
    "graph_vertices": GRAPH_VERTICES,
    "degree_distribution": DEGREE_DISTRIBUTION,
    "graph_input_report": GRAPH_INPUT_REPORT,
    "seed_labels": SEED_LABELS,
    "propagate_labels_round": PROPAGATE_LABELS_ROUND,
    "component_labels": COMPONENT_LABELS,
    "component_count": COMPONENT_COUNT,
    "component_sizes": COMPONENT_SIZES,
    "component_size_histogram": COMPONENT_SIZE_HISTOGRAM,
    "largest_components": LARGEST_COMPONENTS,
}

# ----------------------------------------------------------------- floating-point reports
# These reports average or spread floating-point values; the order of additions
# differs between engines, so tests compare them within a relative 1e-9.

MONTHLY_MEAN_TEMPERATURE = f"""
SELECT station, CAST(date_trunc('month', obs_date) AS DATE) AS month, avg(tmax) AS mean_tmax,
       avg(tmin) AS mean_tmin, count(tmax) AS n_tmax, count(tmin) AS n_tmin
FROM ({_STATION_MERGED}) GROUP BY 1, 2
"""

ROLLING_7DAY_TMAX = f"""
SELECT station, obs_date,
       avg(tmax) OVER w AS mean7, CAST(count(tmax) OVER w AS INTEGER) AS n7
FROM ({_STATION_MERGED})
WINDOW w AS (PARTITION BY station ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

TEMPERATURE_ANOMALIES = f"""
WITH m AS (SELECT *, month(obs_date) AS mo FROM ({_STATION_MERGED}) WHERE tmax IS NOT NULL),
n AS (SELECT station, mo, avg(tmax) AS mu, stddev_samp(tmax) AS sd FROM m GROUP BY 1, 2)
SELECT station, obs_date, tmax, (tmax - mu) / sd AS z
FROM m JOIN n USING (station, mo)
WHERE sd > 0 AND abs(tmax - mu) > 3 * sd
"""

YEARLY_TEMPERATURE_SUMMARY = f"""
SELECT year, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp, count(*) AS n
FROM ({_YEAR_VALID}) GROUP BY year
"""

AVERAGE_SALARY = f"""
SELECT dept AS key, avg(salary) AS avg_salary FROM ({SALARY_PAIRS}) GROUP BY dept
"""

SALARY_STATS_BY_DEPARTMENT = f"""
SELECT dept, count(*) AS n, min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary) AS avg_salary, stddev_samp(salary) AS stddev_salary
FROM ({SALARY_PAIRS}) GROUP BY dept
"""

# Floating-point reports stated in SQL, by report name.
WITHIN_TOLERANCE = {
    "monthly_mean_temperature": MONTHLY_MEAN_TEMPERATURE,
    "rolling_7day_tmax": ROLLING_7DAY_TMAX,
    "temperature_anomalies": TEMPERATURE_ANOMALIES,
    "yearly_temperature_summary": YEARLY_TEMPERATURE_SUMMARY,
    "average_salary": AVERAGE_SALARY,
    "salary_stats_by_department": SALARY_STATS_BY_DEPARTMENT,
}
