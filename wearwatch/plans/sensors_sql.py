"""DuckDB reference SQL for the sensor queries, run over views named after the input tables."""

_WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FILE_NAME_PATTERN = r"[0-9]{6}-[A-Z]{3}-[A-Z]{3}-[0-9]{4}-[A-Z]{2}-[A-Z]{3}\.csv"


def trim_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing ASCII whitespace."""
    return f"trim({expr}, {_WHITESPACE_CHARS})"


def parse_finite_decimal(expr: str, sql_type: str = "DOUBLE") -> str:
    """Build SQL that parses a string as a finite decimal number, returning null if invalid."""
    cast_expr = f"TRY_CAST({trim_whitespace(expr)} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({trim_whitespace(expr)}, '{_DECIMAL_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def round_to_float32(expr: str) -> str:
    """Build SQL for the nearest float32 as a double. Overflow yields infinity, where DuckDB's cast would fail."""
    return f"coalesce(TRY_CAST({expr} AS FLOAT)::DOUBLE, {expr} * 'infinity'::DOUBLE)"


def parse_ddmmyy(expr: str) -> str:
    """Build SQL that parses a six-digit DDMMYY string as a date, returning null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{6}}') THEN try_strptime({expr}, '%d%m%y')::DATE END"


PARSED_FILE_NAMES = f"""
SELECT *, string_split(path, '/')[-1] AS file_name,
       CASE WHEN regexp_full_match(file_name, '{_FILE_NAME_PATTERN}') THEN {parse_ddmmyy("file_name[1:6]")} END AS day,
       CASE WHEN day IS NOT NULL THEN file_name[21:26] END AS aircraft
FROM sensor_files
"""

FILE_LINES = f"""
SELECT path, aircraft, day, line_no, line, line_no <= pieces - 2 AS kept,
       {parse_finite_decimal("string_split(line, ';')[3]")} AS value
FROM (SELECT path, aircraft, day, len(parts) AS pieces, unnest(parts) AS line,
             generate_subscripts(parts, 1)::INT AS line_no
      FROM (SELECT *, string_split(content, chr(10)) AS parts FROM ({PARSED_FILE_NAMES})))
WHERE line_no > 1
"""

SENSOR_FILE_CATALOG = f"""
SELECT path, file_name, day IS NOT NULL AS well_formed, day,
       CASE WHEN well_formed THEN split_part(file_name, '-', 2) END AS origin,
       CASE WHEN well_formed THEN split_part(file_name, '-', 3) END AS destination,
       CASE WHEN well_formed THEN split_part(file_name, '-', 4) END AS flight_no,
       aircraft, (row_number() OVER deliveries)::INT AS delivery_no,
       CASE WHEN row_number() OVER deliveries > 1
            THEN content = first_value(content) OVER deliveries END AS same_content
FROM ({PARSED_FILE_NAMES})
WINDOW deliveries AS (PARTITION BY file_name ORDER BY modified_at, path)
"""

SENSOR_FILE_AUDIT = f"""
SELECT f.path,
       CASE WHEN f.day IS NULL THEN 'bad_name' WHEN count(line_no) = 0 THEN 'too_short'
            WHEN count(value) < count(line_no) THEN 'bad_values' ELSE 'ok' END AS status,
       count(value) AS good_lines, count(line_no) - count(value) AS bad_lines,
       min(line_no) FILTER (value IS NULL) AS first_bad_line,
       bool_or(ends_with(f.content, chr(10))) AS final_newline
FROM ({PARSED_FILE_NAMES}) f LEFT JOIN (SELECT * FROM ({FILE_LINES}) WHERE kept) l ON l.path = f.path
GROUP BY f.path, f.day
"""

VALID_FILE_VALUES = (
    f"SELECT * FROM ({FILE_LINES}) WHERE day IS NOT NULL AND kept AND value IS NOT NULL"
)

FLIGHT_SENSOR_MEANS = f"""
SELECT path, aircraft, day, count(*) AS readings, sum(value) AS value_sum, avg(value) AS value_mean
FROM ({VALID_FILE_VALUES}) GROUP BY ALL
"""

SENSOR_DAILY_MEAN = f"""
SELECT aircraft, day, count(DISTINCT path) AS files, count(*) AS readings, avg(value) AS sensor_avg
FROM ({VALID_FILE_VALUES}) GROUP BY ALL
"""

SENSOR_MEAN_VARIANTS = f"""
WITH last_deliveries AS (
    SELECT path FROM ({PARSED_FILE_NAMES})
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, path DESC) = 1
)
SELECT aircraft, day, sensor_avg, mean_of_files, mean_with_tail, mean_last_delivery
FROM ({SENSOR_DAILY_MEAN})
JOIN (SELECT aircraft, day, avg(value_mean) AS mean_of_files FROM ({FLIGHT_SENSOR_MEANS}) GROUP BY ALL)
    USING (aircraft, day)
JOIN (SELECT aircraft, day, avg(value) AS mean_with_tail FROM ({FILE_LINES}) GROUP BY ALL)
    USING (aircraft, day)
LEFT JOIN (SELECT aircraft, day, avg(value) AS mean_last_delivery
           FROM ({VALID_FILE_VALUES}) JOIN last_deliveries USING (path) GROUP BY ALL)
    USING (aircraft, day)
"""

READINGS_WITHOUT_TAIL = """
SELECT flight_id, ts, aircraft, day, value
FROM (SELECT DISTINCT flight_id, ts, aircraft, flight_day AS day, value FROM sensor_readings
      WHERE aircraft IS NOT NULL AND flight_day IS NOT NULL)
QUALIFY ts < max(ts) OVER (PARTITION BY flight_id, aircraft, day) AND isfinite(value)
"""

MERGE_SENSOR_SOURCES = f"""
SELECT aircraft, day, count(*) FILTER (in_file) AS file_readings,
       count(*) FILTER (NOT in_file) AS feed_readings, avg(value) AS sensor_avg
FROM (SELECT aircraft, day, value, true AS in_file FROM ({VALID_FILE_VALUES})
      UNION ALL SELECT aircraft, day, value, false FROM ({READINGS_WITHOUT_TAIL}))
GROUP BY ALL
"""

READING_CADENCE_AUDIT = """
SELECT flight_id, count(*) AS readings, sum(received - 1)::BIGINT AS copies,
       count(*) FILTER (step_us <> 300000000) AS off_steps, count(*) FILTER (step_us >= 600000000) AS gaps,
       max(step_us) // 1000 AS longest_step_ms,
       count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS unusable,
       min(ts)::DATE <> max(ts)::DATE AS crosses_midnight
FROM (SELECT flight_id, ts, value, count(*) AS received,
             epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY flight_id ORDER BY ts)) AS step_us
      FROM sensor_readings GROUP BY flight_id, ts, value)
GROUP BY flight_id
"""

SENSOR_WEEKLY_TREND = f"""
WITH kept AS ({READINGS_WITHOUT_TAIL}),
days AS (SELECT aircraft, day, count(*) AS readings, avg(value) AS sensor_avg FROM kept GROUP BY ALL)
SELECT d.aircraft, d.day, d.readings, d.sensor_avg, count(k.value) AS week_readings,
       avg(k.value) AS week_avg, d.sensor_avg / nullif(avg(k.value), 0) AS ratio
FROM days d LEFT JOIN kept k ON k.aircraft = d.aircraft AND k.day BETWEEN d.day - 7 AND d.day - 1
GROUP BY d.aircraft, d.day, d.readings, d.sensor_avg
"""
