"""Tests for the emberline library."""
