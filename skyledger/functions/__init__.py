"""Column expressions: wall-clock time, calendar periods, weather measures and distances."""
