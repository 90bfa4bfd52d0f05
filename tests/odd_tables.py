"""Edge-case input tables for a small network of monitoring stations.

All data, including the malformed payloads and files, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

NOW = datetime(2024, 1, 31)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

EDGE_CASE_NUMBERS = (None, nan, inf, -inf, -9999.0, -0.0, 0.0)
CONCENTRATIONS = (*EDGE_CASE_NUMBERS, 0.0, 12.0, 12.05, 12.1, 54.5, 500.4, 605.0)
WEATHER_VALUES = (*EDGE_CASE_NUMBERS, 291.15, 1e9)
EDGE_CASE_TIMESTAMPS = (
    None,
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1969, 12, 31, 19, 30),
    # New York DST transitions: the first local time does not exist, and the second occurs twice.
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
)
MALFORMED_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "<html>resting</html>",
    "{}",
    '{"list": null}',
    '{"list": []}',
    '{"list": {"dt": 1}}',
    '{"list": "[{\\"dt\\": 1}]"}',
    '{"List": [{"dt": 1}]}',
    '[{"list": [{"dt": 1}]}]',
    '{"list": [{"dt": 1}]',
    '{"list": [{"dt": 1}]} trailing',
    '{"list": [{"dt": 1}]}]',
    '{"list": [{"dt": 1}]},{"list": []}',
    "{'list': [{'dt': 1}]}",
    '{"list": [null, {"dt": 1}]}',
    '{"list": [7]}',
    '{"list": [[{"dt": 1}]]}',
    '{"list": [{"dt": "1", "main": 3, "wind": {"speed": 2}, "components": [1]}]}',
    '{"list": [{"dt": -5, "main": {"temp": "280.5", "humidity": 55.5, "aqi": true}}]}',
    '{"list": [{"main": {"temp": 3e2, "humidity": 3000000000, "aqi": 2, "Temp": 1}}]}',
    '\n{"list": [{"components": {"pm2_5": "NaN", "pm10": 7}, "wind": {"speed": false}}]}\n',
)
CSV_TEXTS = (
    None,
    "",
    "\n",
    "timestamp",
    "aqi,pm10\n1,2\n",
    "timestamp,PM10,pm10\n2023-01-01 00:00:00,1,2\n",
    " timestamp,aqi\n2023-01-01 00:00:00,1\n",
    "timestamp,aqi,pm2_5,pm10,temperature,humidity,wind_speed\r\n\r\n",
    "Wind Speed,remark,TIMESTAMP,Humidity,AQI\r\n"
    " 7 ,ok,2023-03-12 02:30:00,55.9,-2.9\r\n"
    "\r\n"
    "1e2,,2023-01-01 00:00:00,3e9,+4\r\n"
    ".5,,2023-01-01 00:00:00,2147483647.9,5.\r\n"
    "1e999,,2023-01-01 00:00:00,0x10,1d\r\n"
    "\t3,,2023-01-01 00:00:00,NaN,inf\r\n"
    "Wind Speed,remark,TIMESTAMP,Humidity,AQI\r\n"
    "1,2,2023-01-01 00:00:00",
    "timestamp,pm2_5\n"
    "2023-02-29 00:00:00,1\n"
    "2024-02-29 23:59:59,--\n"
    "2023-01-01 24:00:00,1\n"
    "2023-01-01 00:00:60,1\n"
    "2023-1-1 00:00:00,1\n"
    "2023-01-01T00:00:00,1\n"
    "2023-01-01 00:00:00.5,1\n"
    " 2023-01-01 00:00:00,1\n"
    "2023-01-01 00:00:00,1,\n"
    " \n"
    "2023-01-01 00:00:00,\n",
)


def _maybe_inject_edge_case(rng, value, edge_cases, probability=0.2):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_concentrations(rng):
    if rng.random() < 0.1:
        return 0.0, 0.0
    typical_values = (
        round(rng.uniform(0, upper_bound), 2) for upper_bound in (90, 300)
    )
    return tuple(
        _maybe_inject_edge_case(rng, value, CONCENTRATIONS) for value in typical_values
    )


def _generate_measures(rng):
    return (
        rng.choice([None, -9999, 1, 2, 3, 4, 5]),
        *_generate_concentrations(rng),
        _maybe_inject_edge_case(rng, round(rng.gauss(15, 8), 2), WEATHER_VALUES),
        _maybe_inject_edge_case(rng, rng.randint(20, 99), (None, 255, -9999)),
        _maybe_inject_edge_case(rng, round(rng.uniform(0, 9), 2), WEATHER_VALUES),
    )


def _assign_shuffled_ids(rng, rows, copies=0):
    """Assign ids in random order, add `copies` exact duplicates, and shuffle the result."""
    rng.shuffle(rows)
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=-3)]
    rows_with_ids += rng.choices(rows_with_ids, k=copies)
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _generate_timestamps(end, step, count):
    return [end - step * n for n in range(count)]


def _generate_observations(rng):
    station_timestamps = {
        1: [
            *_generate_timestamps(NOW - 60 * HOUR, HOUR * 0.75, 400),
            NOW - 132 * HOUR + MICROSECOND,
            *EDGE_CASE_TIMESTAMPS,
        ],
        2: [
            *_generate_timestamps(NOW - 37 * HOUR + MICROSECOND, 5 * HOUR, 30),
            NOW - 400 * HOUR,
        ],
        3: _generate_timestamps(NOW - 7 * HOUR, 24 * HOUR, 9),
        4: [NOW + 30 * HOUR],
        5: [None, None],
        6: _generate_timestamps(NOW - 5 * HOUR, 5 * HOUR + MICROSECOND, 3),
        -7: [
            *_generate_timestamps(NOW - 90 * HOUR, 5 * HOUR, 90),
            *[NOW - 90 * HOUR] * 60,
        ],
        99: EDGE_CASE_TIMESTAMPS,
    }
    rows = [
        (station, ts, *_generate_measures(rng))
        for station, series in station_timestamps.items()
        for ts in series
    ]
    rows += [
        (8, ts, 1, 5.0, None, inf, 40, nan)
        for ts in _generate_timestamps(NOW - 52 * HOUR, 5 * HOUR, 12)
    ]
    duplicates = rng.choices(rows, k=25)
    key_conflicts = [
        (*row[:2], *_generate_measures(rng)) for row in rng.choices(rows, k=25)
    ]
    return _assign_shuffled_ids(rng, rows + duplicates + key_conflicts)


def _generate_incoming_records(rng, observations):
    keys = [row[1:3] for row in rng.choices(observations, k=30)]
    keys += [
        (rng.choice([1, 2, 5, 9]), NOW - rng.randint(0, 99) * HOUR / 2)
        for _ in range(120)
    ]
    keys += [(2, None), (2, None), (5, None), (2, NOW - 900 * HOUR)]
    return _assign_shuffled_ids(
        rng, [(*key, *_generate_measures(rng), NOW) for key in keys]
    )


def _responses(rng, make_entry):
    ages = {1: 60 * HOUR, 2: 37 * HOUR - MICROSECOND, 8: 52 * HOUR, 9: 8760 * HOUR}
    slots = [
        (station, NOW - age + n * 5 * HOUR)
        for station, age in ages.items()
        for n in range(-1, 14)
    ]
    slots += [(1, NOW - 58 * HOUR), (3, NOW - 2 * HOUR), (99, NOW - 10 * HOUR)]
    bodies = [
        *MALFORMED_PAYLOADS,
        *(json.dumps({"list": [make_entry(), make_entry()]}) for _ in range(90)),
    ]
    responses = [(200, body) for body in bodies] + [
        (status, bodies[-1]) for status in (None, None, 429, 500)
    ]
    rows = [
        (*rng.choice(slots), rng.randint(1, 3), NOW, *response)
        for response in responses
    ]
    return _assign_shuffled_ids(rng, rows, copies=15)


def _generate_hourly_feed(rng):
    station_timestamps = {
        1: _generate_timestamps(NOW, HOUR / 3, 200),
        2: _generate_timestamps(NOW, HOUR, 1_100)[::-1][:-20],
        3: EDGE_CASE_TIMESTAMPS,
    }
    keys = [
        (station, ts)
        for station, series in station_timestamps.items()
        for ts in series
        if station == 3 or rng.random() < 0.8
    ]
    rows = []
    for station, ts in keys + rng.choices(keys, k=40):
        received_at = (ts or NOW).replace(minute=0) + _maybe_inject_edge_case(
            rng, HOUR, (3 * HOUR, 100 * HOUR)
        )
        concentrations = dict(zip(("pm2_5", "pm10"), _generate_concentrations(rng)))
        components = _maybe_inject_edge_case(rng, concentrations, [None], 0.05)
        rows.append((station, ts, received_at, rng.choice([None, 1, 5]), components))
    return _assign_shuffled_ids(rng, rows, copies=60)


def _generate_published_forecasts(rng):
    rows = []
    for station in (1, 2, 3, 4, 6, -7, 8, 99):
        for issued_at in _generate_timestamps(NOW - 70 * HOUR, 11 * HOUR, 5):
            for day_offset, day_label in enumerate(
                ("Today", "Tomorrow", "Day After")[: rng.randint(1, 4)]
            ):
                forecast_date = f"{issued_at + 24 * day_offset * HOUR}" + rng.choice(
                    ["", ".5", ".123456"]
                )
                lower_bound = rng.randint(-20, 300)
                fields = [
                    forecast_date,
                    day_label,
                    lower_bound,
                    lower_bound + rng.choice([5, 10, 200]),
                    20,
                    50,
                    3,
                ]
                if rng.random() < 0.12:
                    fields[rng.randrange(len(fields))] = None
                fields[0] = _maybe_inject_edge_case(
                    rng, fields[0], ("pending", f"{issued_at}.1234567"), 0.05
                )
                rows += [(station, issued_at, *fields)] * rng.choice([1, 1, 2])
    return _assign_shuffled_ids(rng, rows)


def _generate_prediction_log(rng):
    rows = []
    for station, n_hours in ((1, 40), (2, 6), (3, 1)):
        for model_family, config_id in (
            ("ridge", 1),
            ("ridge", 2),
            ("knn", 3),
            ("Ridge", 1),
            ("svr", 1),
        ):
            for ts in _generate_timestamps(NOW, HOUR, n_hours) + [NOW]:
                actual = 80.1 if station == 2 else rng.uniform(0, 500)
                predicted = (
                    actual if model_family == "knn" else actual + rng.gauss(0, 9)
                )
                predicted = (
                    nan
                    if model_family == "svr"
                    else _maybe_inject_edge_case(rng, predicted, (None, inf), 0.1)
                )
                split = rng.choice(["train", "train", "test", "test", "Test"])
                rows.append(
                    (station, ts, model_family, config_id, split, actual, predicted)
                )
    rows += [
        (4, *row[1:3], tied_config_id, *row[4:])
        for row in rows[1:40]
        for tied_config_id in (4, 2)
    ]
    return _assign_shuffled_ids(rng, rows, copies=20)


def generate_edge_case_rows():
    """Return deterministic rows for every input table, keyed by table name."""
    rng = random.Random(7)
    observations = _generate_observations(rng)

    def make_weather_entry():
        main = {"temp": round(rng.uniform(250, 310), 2), "humidity": rng.randint(5, 99)}
        return {
            "dt": rng.randrange(2**31),
            "main": main,
            "wind": {"speed": rng.choice([3, 0.25])},
        }

    def make_pollution_entry():
        components = {
            "pm2_5": round(rng.uniform(0, 90), 2),
            "pm10": rng.randint(0, 200),
        }
        return {
            "main": {"aqi": rng.randint(1, 5)},
            "components": components,
            "dt": 1_678_588_200,
        }

    return {
        "stations": [
            (n, rng.choice([None, " Quai é "]), None, 1.5) for n in (*range(1, 10), -7)
        ],
        "observations": observations,
        "incoming_records": _generate_incoming_records(rng, observations),
        "weather_responses": _responses(rng, make_weather_entry),
        "pollution_responses": _responses(rng, make_pollution_entry),
        "hourly_feed": _generate_hourly_feed(rng),
        "archive_files": [
            (n, n % 3, f"{n}.csv", text) for n, text in enumerate(CSV_TEXTS)
        ],
        "published_forecasts": _generate_published_forecasts(rng),
        "prediction_log": _generate_prediction_log(rng),
        "aqi_breakpoints": [
            (5, "pm2_5", 0.0, 12.0, 0.0, 50.0),
            (4, "pm2_5", 10.0, 40.0, 45.0, 110.0),
            (3, "pm2_5", 12.1, 12.1, 1.0, 2.0),
            (6, "pm2_5", 60.0, 80.0, 150.0, 200.0),
            (1, "PM10", 0.0, 54.0, 0.0, 50.0),
        ],
        "health_advice": [
            ("Good", 50.0, ["☀ one", None, " two "]),
            ("Moderate", 100.0, []),
            ("Hazardous", None, ["● three"]),
            ("hazardous", None, ["never shown"]),
        ],
    }
