"""Sales and stock analytics for a retail chain's ERP tables, built on PySpark."""

__version__ = "0.1.0"
