"""DuckDB SQL equivalents of the CSV jobs."""

from hazeline.plans.shared_sql import CLEAN_MEASURES, finite, try_parse_timestamp


def _parse_number(name: str) -> str:
    text = f"trim(fields[list_position(header, '{name}')], ' ')"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    value = finite(f"try_cast({text} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


_LINES = rf"""
files AS (
    SELECT file_id, station_id, string_split_regex(nullif(csv_text, ''), '\r?\n') AS texts,
        string_split(replace(lower(texts[1]), ' ', '_'), ',') AS header,
        list_contains(header, 'timestamp') AND list_unique(header) = len(header) AS has_header
    FROM archive_files
),
lines AS (
    SELECT *, string_split(line, ',') AS fields, len(fields) = len(header) AS fits,
        {try_parse_timestamp("fields[list_position(header, 'timestamp')]")} AS ts
    FROM (SELECT file_id, station_id, header, unnest(texts) AS line,
              generate_subscripts(texts, 1)::INT AS line_no
          FROM files WHERE has_header)
    WHERE line_no > 1 AND line <> ''
)"""

IMPORTED_LINES = f"""
WITH {_LINES}
SELECT file_id, line_no, station_id, ts, try_cast(trunc({_parse_number("aqi")}) AS INT) AS provider_aqi,
    {_parse_number("pm2_5")} AS pm2_5, {_parse_number("pm10")} AS pm10, {_parse_number("temperature")} AS temperature,
    try_cast(trunc({_parse_number("humidity")}) AS INT) AS humidity, {_parse_number("wind_speed")} AS wind_speed
FROM lines WHERE fits AND ts IS NOT NULL"""

FILE_VALIDATION_RESULTS = f"""
WITH {_LINES},
findings AS (
    SELECT file_id, count(line) AS data_lines, count(*) FILTER (NOT fits) AS wrong_width,
        count(*) FILTER (fits AND ts IS NULL) AS bad_times,
        min(line_no) FILTER (NOT fits OR ts IS NULL) AS first_bad_line
    FROM files LEFT JOIN lines USING (file_id) WHERE has_header GROUP BY file_id
)
SELECT file_id, station_id,
    CASE WHEN header IS NULL THEN 'empty' WHEN NOT has_header THEN 'bad_header'
        WHEN first_bad_line IS NOT NULL THEN 'bad_lines' ELSE 'clean' END AS verdict,
    header, data_lines, wrong_width, bad_times, first_bad_line
FROM files LEFT JOIN findings USING (file_id)"""

EXPORTED_OBSERVATIONS = (
    f"SELECT obs_id, station_id, ts, {CLEAN_MEASURES} FROM observations"
)

BACKFILLED_READINGS = f"""
SELECT * EXCLUDE (line_no) FROM ({IMPORTED_LINES}) ANTI JOIN observations USING (station_id, ts)
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY file_id, line_no) = 1"""
