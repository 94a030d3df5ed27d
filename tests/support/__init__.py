"""Shared test utilities: assertions, synthetic tables and reference implementations of the jobs."""
