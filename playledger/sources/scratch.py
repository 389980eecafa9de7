"""Scratch storage that survives executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a warehouse subdirectory if all executors can access it."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        warehouse_dir.startswith("file:")
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"{warehouse_dir}/scratch"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a temporary directory under the shared checkpoint root. It is deleted on application exit."""
    scratch_dir = Folder(
        spark, f"{_get_shared_root(spark)}/playledger-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary()
    return scratch_dir.path


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch directory for a one-off run."""
    return create_scratch_dir(spark) if out_dir is None else str(out_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read them back, truncating lineage and freezing their values."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
