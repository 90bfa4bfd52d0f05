"""Readers and writers for input tables, service payloads, CSV files and persistent stores."""
