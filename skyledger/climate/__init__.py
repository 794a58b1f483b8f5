"""Per-station climate statistics: rain intensity, resampling, normals, records and seasons."""
