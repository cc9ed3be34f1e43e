"""DataFrame -> DataFrame operators; columns, values and thresholds are parameters."""
