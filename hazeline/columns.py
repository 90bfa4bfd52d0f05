"""Column names shared across jobs, in the order used by tables and models."""

STATION_COL = "station_id"
KEY_COLS = (STATION_COL, "ts")

POLLUTANT_COLS = ("pm2_5", "pm10")
WEATHER_COLS = ("temperature", "humidity", "wind_speed")
MEASURE_COLS = ("provider_aqi", *POLLUTANT_COLS, *WEATHER_COLS)
AQI_AND_MEASURE_COLS = ("aqi", *POLLUTANT_COLS, *WEATHER_COLS)

CALENDAR_COLS = ("hour", "day", "month", "weekday", "is_weekend")
CHANGE_COLS = ("aqi_change", "aqi_change_rate")
FEATURE_COLS = (*POLLUTANT_COLS, *WEATHER_COLS, *CALENDAR_COLS, *CHANGE_COLS)
LABEL_COL = "aqi"
