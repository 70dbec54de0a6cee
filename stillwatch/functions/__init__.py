"""Column functions. All are built-in Spark expressions except for the UDFs in ``images``."""
