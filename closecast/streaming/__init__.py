"""Structured Streaming jobs.

Each job processes all available input, updates its table in the store and returns that table. When restarted
with the same store, it resumes from its checkpoint.
"""
