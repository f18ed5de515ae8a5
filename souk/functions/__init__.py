"""Column expressions shared by the builders, reports and streams."""
