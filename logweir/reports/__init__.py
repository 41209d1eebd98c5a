"""Read-only reports. Each takes DataFrames, so it runs on a snapshot or on a live warehouse."""
