"""Individual report steps as standalone queries, for tracing a metric back to its readings."""
