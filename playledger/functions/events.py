"""Column expressions for gameplay event names and key/value parameters."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, floor, get, lit, nanvl


def has_event_name(*event_names: str) -> Column:
    """Check whether ``event_name`` exactly matches one of the given names."""
    return col("event_name").isin(*event_names)


def event_param(key: str, field: str) -> Column:
    """Extract a value field from the first parameter matching ``key``, or null if there is none.

    Unlike an array filter, an index lookup supports codegen and lets the scan prune the other
    value fields, which include long stack traces. This makes it twice as fast.
    """
    index = array_position("event_params.key", key).cast("int") - 1
    return get(f"event_params.value.{field}", index)


def level_number() -> Column:
    """Extract the event's level number. Some clients send it as a double, which is floored."""
    double_level = nanvl(event_param("level", "double_value"), lit(None))
    return coalesce(event_param("level", "int_value"), floor(double_level))


def store_product() -> Column:
    """Extract the product id from a store event."""
    return event_param("product_id", "string_value")
