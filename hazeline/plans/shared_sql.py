"""Fragments of the DuckDB SQL that restates the jobs independently, for the tests to compare.

Each ``*_sql`` module lies beside the module whose jobs it restates. The SQL is the plainest
statement of a result and pays no attention to scale.
"""

from hazeline import columns

NOW = "TIMESTAMP '2024-01-31 00:00:00'"
MEASURES = ", ".join(columns.MEASURE_COLS)
FEATURE_NAMES = columns.FEATURE_COLS
SIX_MEASURES = columns.AQI_AND_MEASURE_COLS
FEATURE_LIST = ", ".join(FEATURE_NAMES)

# The index scale: concentration ranges per pollutant, and the index ranges they map to.
_CONCENTRATIONS = {
    "pm2_5": (
        (0, 12),
        (12.1, 35.4),
        (35.5, 55.4),
        (55.5, 150.4),
        (150.5, 250.4),
        (250.5, 500.4),
    ),
    "pm10": ((0, 54), (55, 154), (155, 254), (255, 354), (355, 424), (425, 604)),
}
_INDEX_RANGES = ((0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500))


def finite(x: str) -> str:
    return f"CASE WHEN isfinite({x}::DOUBLE) THEN {x}::DOUBLE END"


def nan_to_null(x: str) -> str:
    return f"CASE WHEN NOT isnan({x}) THEN {x} END"


def clip(x: str, low: str, high: str) -> str:
    return (
        f"CASE WHEN {x} < {low} THEN {low} WHEN {x} > {high} THEN {high} ELSE {x} END"
    )


def round_half_even(x: str, scale: int) -> str:
    nearest = "CASE WHEN v - floor(v) = 0.5 THEN 2 * round(v / 2) ELSE round(v) END"
    return f"(list_transform([({x}) * {scale}], lambda v: {nearest})[1] / {scale})"


def period_start(ts: str, hours: int) -> str:
    length = hours * 3_600_000_000
    return f"make_timestamp(epoch_us({ts}) - (epoch_us({ts}) % {length} + {length}) % {length})"


def _sub_index(x: str, pollutant: str) -> str:
    cases = " ".join(
        f"WHEN {x} BETWEEN {lo}::DOUBLE AND {hi}::DOUBLE "
        f"THEN ({top - base} / ({hi}::DOUBLE - {lo}::DOUBLE)) * ({x} - {lo}::DOUBLE) + {base}"
        for (lo, hi), (base, top) in zip(_CONCENTRATIONS[pollutant], _INDEX_RANGES)
    )
    return f"CASE {cases} ELSE 500 END"


def aqi(pm2_5: str = "pm2_5", pm10: str = "pm10") -> str:
    return round_half_even(
        f"greatest({_sub_index(pm2_5, 'pm2_5')}, {_sub_index(pm10, 'pm10')})", 10
    )


def health_status(x: str) -> str:
    return f"""CASE WHEN {x} <= 50 THEN 'Good' WHEN {x} <= 100 THEN 'Moderate'
        WHEN {x} <= 150 THEN 'Unhealthy for Sensitive' WHEN {x} > 150 THEN 'Hazardous' END"""


def health_band(x: str) -> str:
    return f"""CASE WHEN {x} > 150 AND {x} <= 200 THEN 'Unhealthy'
        WHEN {x} > 200 AND {x} <= 300 THEN 'Very Unhealthy' ELSE {health_status(x)} END"""


def calendar_features(ts: str) -> str:
    return f"""hour({ts})::INT AS hour, day({ts})::INT AS day, month({ts})::INT AS month,
        (isodow({ts}) - 1)::INT AS weekday, (isodow({ts}) >= 6)::INT AS is_weekend"""


def changes(x: str, previous: str) -> str:
    return f"""coalesce({x} - {previous}, 0) AS aqi_change,
        CASE WHEN {previous} <> 0 THEN {clip(f"{x} / {previous} - 1", "-10", "10")} ELSE 0 END
        AS aqi_change_rate"""


def melt(table: str, keep: str, names: tuple[str, ...] | list[str]) -> str:
    """One row per row of ``table`` and name: ``measure`` and its value ``x``."""
    return " UNION ALL ".join(
        f"SELECT {keep}, '{name}' AS measure, {name}::DOUBLE AS x FROM {table}"
        for name in names
    )


def summary_statistics(x: str) -> str:
    return f"""avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min_value,
        quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS median,
        quantile_cont({x}, 0.75) AS q3, max({x}) AS max_value"""


def lower_fence(x: str) -> str:
    q1, q3 = (f"quantile_cont({finite(x)}, {q})" for q in (0.25, 0.75))
    return f"round({q1} - 1.5 * ({q3} - {q1}), 6)"


def upper_fence(x: str) -> str:
    q1, q3 = (f"quantile_cont({finite(x)}, {q})" for q in (0.25, 0.75))
    return f"round({q3} + 1.5 * ({q3} - {q1}), 6)"


def try_parse_timestamp(text: str, fraction: bool = False) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d" + r"(\.\d{1,6})?" * fraction
    )
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS TIMESTAMP), NULL)"


CLEAN_MEASURES = f"""provider_aqi, {nan_to_null("pm2_5")} AS pm2_5, {nan_to_null("pm10")} AS pm10,
    {nan_to_null("temperature")} AS temperature, humidity, {nan_to_null("wind_speed")} AS wind_speed"""

READINGS = f"""
readings AS (
    SELECT obs_id, station_id, ts, {CLEAN_MEASURES}, {aqi()} AS aqi
    FROM observations WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY obs_id) = 1
)"""

CAPPED = f"""
limits AS (
    SELECT station_id,
        {lower_fence("temperature")} AS t_low, {upper_fence("temperature")} AS t_high,
        {lower_fence("wind_speed")} AS w_low, {upper_fence("wind_speed")} AS w_high
    FROM readings GROUP BY station_id
),
limited AS (
    SELECT station_id, ts, {clip("pm2_5", "0", "500.4")} AS pm2_5,
        {clip("pm10", "0", "604")} AS pm10, {clip("temperature", "t_low", "t_high")} AS temperature,
        humidity, {clip("wind_speed", "w_low", "w_high")} AS wind_speed
    FROM readings JOIN limits USING (station_id)
),
capped AS (SELECT *, {aqi()} AS aqi FROM limited)"""

FEATURES_FROM_READINGS = f"""{CAPPED},
features AS (
    SELECT station_id, ts, aqi, coalesce(pm2_5, 0) AS pm2_5, coalesce(pm10, 0) AS pm10,
        coalesce({finite("temperature")}, 0) AS temperature, coalesce(humidity, 0) AS humidity,
        coalesce({finite("wind_speed")}, 0) AS wind_speed, {calendar_features("ts")}, {changes("aqi", "p")}
    FROM (SELECT *, lag(aqi) OVER (PARTITION BY station_id ORDER BY ts) AS p FROM capped)
)"""

FEATURES = f"{READINGS}, {FEATURES_FROM_READINGS}"

SPLIT = f"""{FEATURES},
split AS (
    SELECT *, CASE WHEN ('0x' || md5(concat_ws('-', 42, station_id,
        floor(epoch_us(ts) / 1e6)::BIGINT))[:8])::BIGINT % 10 < 2 THEN 'test' ELSE 'train' END
        AS data_split
    FROM features
)"""

FEED = f"""
feed AS (
    SELECT reading_id, station_id, ts, received_at, provider_aqi,
        {nan_to_null("components.pm2_5")} AS pm2_5, {nan_to_null("components.pm10")} AS pm10,
        {aqi("components.pm2_5", "components.pm10")} AS aqi
    FROM hourly_feed
)"""

WEATHER_MEANS = ", ".join(
    f"avg({finite(name)}) AS mean_{name}"
    for name in ("temperature", "humidity", "wind_speed")
)
