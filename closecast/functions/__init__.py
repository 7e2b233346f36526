"""Scalar SQL expressions, and the array routines that operators run inside Spark tasks."""
