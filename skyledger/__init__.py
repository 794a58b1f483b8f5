"""Daily and monthly climate statistics for weather-station networks, on Spark."""

__version__ = "0.1.0"
