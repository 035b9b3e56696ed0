"""Column expressions shared by the reports. All use built-in Spark functions."""
