"""Generator expressions for reshaping rows from wide to long format."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per record. Values are columns or Python literals.

    Reports with a fixed set of rows compute them all in one aggregation and unpivot it with this function,
    which takes a single pass and preserves rows that have no data.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def unpivot_dimensions(dimensions: Iterable[str]) -> Column:
    """Unpivot the given columns into ``(dimension, dimension_value)`` rows, casting values to string."""
    return explode_records(
        {"dimension": name, "dimension_value": col(name).cast("string")}
        for name in dimensions
    )
