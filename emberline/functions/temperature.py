"""Temperature thresholds and unit conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan

# The sensors' measurement range and the oven overheating threshold, in degrees Celsius.
SENSOR_MIN_CELSIUS = 20.0
SENSOR_MAX_CELSIUS = 150.0
HOT_THRESHOLD_CELSIUS = 100.0


def has_measurement(celsius: Column) -> Column:
    """Return whether the value is neither null nor NaN."""
    return celsius.isNotNull() & ~isnan(celsius)


def is_in_sensor_range(celsius: Column) -> Column:
    """Return whether the value is within the measurement range, and so is not a fault code."""
    return celsius.between(SENSOR_MIN_CELSIUS, SENSOR_MAX_CELSIUS)


def is_normal(celsius: Column, threshold: float = HOT_THRESHOLD_CELSIUS) -> Column:
    """Return whether the value is strictly below `threshold`. Spark sorts NaN above all numbers."""
    return celsius < threshold


def is_hot(celsius: Column, threshold: float = HOT_THRESHOLD_CELSIUS) -> Column:
    """Return whether the value is at least `threshold` and not NaN."""
    return (celsius >= threshold) & ~isnan(celsius)


def celsius_to_fahrenheit(celsius: Column) -> Column:
    """Convert to unrounded Fahrenheit. `* 9 / 5` would differ from stored files in the last bit."""
    return celsius * 1.8 + 32
