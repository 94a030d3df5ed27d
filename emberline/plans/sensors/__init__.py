"""Jobs that process oven temperature readings."""
