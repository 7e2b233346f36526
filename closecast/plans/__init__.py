"""Batch jobs and reports.

Each takes a SparkSession, the input directory and optionally the store directory and settings, and returns a
DataFrame. Reports are read-only and lazily evaluated. Jobs write to the store eagerly and return their results.
"""
