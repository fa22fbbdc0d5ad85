"""DataFrame operators: single-geometry queries, grid joins, zone counts, hot cells, estimates."""
