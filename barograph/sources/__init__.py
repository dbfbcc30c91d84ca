"""Inputs: declared-schema table reads, the poll list, the weather-service fetch, the JDBC reader."""
