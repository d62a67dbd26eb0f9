"""Scalar column expressions, built only from Spark SQL functions."""
