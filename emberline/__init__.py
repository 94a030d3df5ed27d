"""Spark jobs that load oven sensor readings and keep customers' credit scores current."""

__version__ = "0.1.0"
