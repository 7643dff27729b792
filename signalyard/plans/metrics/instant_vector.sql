SELECT * EXCLUDE (space) FROM ${series_readings}
