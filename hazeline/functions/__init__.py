"""Column expressions for AQI, health bands, calendar features, timestamps and numeric values."""
