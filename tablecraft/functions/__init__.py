"""Scalar expression helpers. Functions ending in ``_sql`` take and return Spark SQL strings."""
