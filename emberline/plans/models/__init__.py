"""Models trained on historical loans and sensor readings."""
