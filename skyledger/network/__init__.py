"""Cross-station analytics: regional aggregates, nearest neighbours, grids and event clustering."""
