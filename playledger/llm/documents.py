"""Shared helpers for operators on ``(doc_id, text)`` tables."""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, translate
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Chunks of this size keep NumPy's intermediate arrays within the CPU cache.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 10


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop null ids, for operators whose output references documents by id."""
    return select_texts(documents).where(col("doc_id").isNotNull())


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def iter_chunk_slices(*text_arrays: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``CHUNK_BYTES`` of text and at most ``CHUNK_ROWS`` rows. Texts are never split."""
    row_bytes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in text_arrays
    )
    chunk_ids = (
        np.cumsum(np.maximum(row_bytes, CHUNK_BYTES // CHUNK_ROWS)) // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(row_bytes)])


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into chunks whose size limits are independent of the session's Arrow settings."""
    for batch in batches:
        text_arrays = [
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        ]
        for chunk_slice in iter_chunk_slices(*text_arrays):
            yield batch[chunk_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column names to arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of a text table (see ``pieces``). It must return columns keyed by name."""
    return map_batches(df, lambda batches: map(func, pieces(batches)), schema)


def as_columns(records: list[tuple], schema: str) -> dict[str, list]:
    """Transpose row tuples into a dict of columns. The schema must not contain nested fields."""
    names = [field.split()[0] for field in schema.split(",")]
    return {
        name: [record[position] for record in records]
        for position, name in enumerate(names)
    }
