"""DuckDB SQL equivalents of the collection jobs."""

from hazeline.plans.shared_sql import CLEAN_MEASURES, MEASURES, NOW


def _extract_json_field(path: str, sql_type: str) -> str:
    accepted_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if sql_type == "DOUBLE" else ""
    )
    return f"""CASE WHEN outcome = 'ok' AND json_type(body, '$.list[0].{path}') IN ({accepted_types})
        THEN try_cast(json_extract_string(body, '$.list[0].{path}') AS {sql_type}) END"""


def _build_responses_cte(service: str, measures: str) -> str:
    return f"""
{service} AS (
    SELECT response_id, station_id, slot, attempt, outcome,
        CASE WHEN outcome = 'ok' THEN json_array_length(body, '$.list')::INT END AS list_length,
        make_timestamp({_extract_json_field("dt", "BIGINT")} * 1000000) AS measured_at, {measures}
    FROM (
        SELECT *, CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_array_length(body, '$.list') > 0 THEN 'ok' ELSE 'no_data' END AS outcome
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body
              FROM {service}_responses)
    )
)"""


_WEATHER = _build_responses_cte(
    "weather",
    f"""round({_extract_json_field("main.temp", "DOUBLE")} - 273.15, 2) AS temperature,
    {_extract_json_field("main.humidity", "INT")} AS humidity,
    {_extract_json_field("wind.speed", "DOUBLE")} AS wind_speed""",
)
_POLLUTION = _build_responses_cte(
    "pollution",
    f"""{_extract_json_field("main.aqi", "INT")} AS provider_aqi,
    {_extract_json_field("components.pm2_5", "DOUBLE")} AS pm2_5,
    {_extract_json_field("components.pm10", "DOUBLE")} AS pm10""",
)
_FIRST_SUCCESSFUL_RESPONSE = """WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY station_id, slot ORDER BY response_id) = 1"""

_RECORDS = f"""{_WEATHER}, {_POLLUTION},
records AS (
    SELECT station_id, slot AS ts, {MEASURES}
    FROM (SELECT * FROM weather {_FIRST_SUCCESSFUL_RESPONSE}) w
    JOIN (SELECT * FROM pollution {_FIRST_SUCCESSFUL_RESPONSE}) p USING (station_id, slot)
)"""

_DUE_SLOTS = f"""
marks AS (
    SELECT station_id, lat, lon, max(ts) IS NOT NULL AS has_history,
        coalesce(max(ts), {NOW} - INTERVAL 365 DAY) AS mark
    FROM stations LEFT JOIN observations USING (station_id) GROUP BY station_id, lat, lon
),
due AS (
    SELECT station_id, lat, lon,
        unnest(range(mark + INTERVAL 5 HOUR, {NOW} - INTERVAL 2 HOUR, INTERVAL 5 HOUR)) AS slot
    FROM marks
)"""

PARSED_WEATHER = f"WITH {_WEATHER} SELECT * EXCLUDE (attempt) FROM weather"

PARSED_POLLUTION = f"WITH {_POLLUTION} SELECT * EXCLUDE (attempt) FROM pollution"

SLOT_RECORDS = f"WITH {_RECORDS} SELECT * FROM records"

RETRY_OUTCOMES = f"""
WITH {_WEATHER}, {_POLLUTION},
slots AS (
    SELECT service, station_id, slot, count(*) AS responses,
        count(*) FILTER (outcome = 'no_answer') AS timeouts,
        arg_min(attempt, response_id) FILTER (outcome = 'ok') AS winner
    FROM (SELECT 'weather' AS service, * FROM weather
          UNION ALL BY NAME SELECT 'pollution' AS service, * FROM pollution)
    GROUP BY ALL
)
SELECT service, station_id, sum(responses)::BIGINT AS n_responses,
    sum(timeouts)::BIGINT AS n_timeouts, count(*) AS n_slots,
    count(*) FILTER (winner = 1) AS first_try, count(*) FILTER (winner <> 1) AS after_retry,
    count(*) FILTER (winner IS NULL) AS failed
FROM slots GROUP BY ALL"""

HIGH_WATER_MARKS = f"""
WITH {_DUE_SLOTS}
SELECT station_id, has_history, mark, mark > {NOW} - INTERVAL 5 HOUR AS up_to_date,
    count(slot) AS due_slots
FROM marks LEFT JOIN due USING (station_id) GROUP BY ALL"""

BACKLOG_SLOTS = f"""
WITH {_DUE_SLOTS}
SELECT station_id, slot, floor(epoch_us(slot) / 1e6)::BIGINT AS start_second,
    start_second + 3600 AS end_second, lat, lon
FROM due"""

SKIPPED_SLOTS = f"""
WITH {_DUE_SLOTS}, {_WEATHER}, {_POLLUTION},
w AS (SELECT station_id, slot, count(*) AS n, bool_or(outcome = 'ok') AS ok
      FROM weather GROUP BY ALL),
p AS (SELECT station_id, slot, count(*) AS n, bool_or(outcome = 'ok') AS ok
      FROM pollution GROUP BY ALL)
SELECT station_id, slot,
    CASE WHEN w.ok THEN 'pollution' WHEN p.ok THEN 'weather' ELSE 'both' END AS missing,
    coalesce(w.n, 0) AS weather_tries, coalesce(p.n, 0) AS pollution_tries
FROM due LEFT JOIN w USING (station_id, slot) LEFT JOIN p USING (station_id, slot)
WHERE (w.ok AND p.ok) IS NOT TRUE"""

COLLECTED_RECORDS = f"""
WITH {_DUE_SLOTS}, {_RECORDS}
SELECT records.* FROM records JOIN due ON records.station_id = due.station_id AND ts = slot"""

MERGED_STORE = f"""
SELECT origin, source_id, station_id, ts, {CLEAN_MEASURES}
FROM (
    SELECT 0 AS turn, 'stored' AS origin, obs_id AS source_id, station_id, ts, {MEASURES}
    FROM observations
    UNION ALL SELECT 1, 'incoming', record_id, station_id, ts, {MEASURES} FROM incoming_records
)
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY turn, source_id) = 1"""
