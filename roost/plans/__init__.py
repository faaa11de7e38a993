"""Runnable jobs: each takes a Spark session and a data folder and returns its result."""
