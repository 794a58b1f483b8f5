"""Data quality checks on the feed, sensors and stored reports, to explain or prevent anomalies."""
