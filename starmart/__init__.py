"""A sales and customer-opinion warehouse built from PySpark jobs."""

__version__ = "0.1.0"
