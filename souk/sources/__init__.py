"""Readers and writers at the edges of the library: Parquet, CSV, JDBC and the order topic."""
