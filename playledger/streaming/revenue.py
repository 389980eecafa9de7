"""Streaming updates to the daily revenue fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.money import cast_decimals_to_double
from playledger.operators import marts
from playledger.plans.warehouse import MartTables, Warehouse
from playledger.sources.feeds import FeedStreams
from playledger.sources.scratch import cached, resolve_output_dir
from playledger.sources.tables import (
    StoredTable,
    collect_distinct_periods,
    create_empty_df,
)
from playledger.streaming.runner import (
    build_batch_metadata,
    consume_stream,
    is_batch_committed,
)
from playledger.vocabulary import DAY


def upsert_user_days(fact: StoredTable, signals: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the stored user-day rows, rewriting only the affected date partitions."""
    if is_batch_committed(fact, batch_id):
        return
    if not fact.exists:
        fact.replace(
            marts.build_stored_fact(marts.compact(signals)),
            build_batch_metadata(batch_id),
            arranged=True,
        )
        return
    with cached(marts.compact(signals)) as new_df:
        existing_df = marts.fact_to_signals(
            fact.read(collect_distinct_periods(new_df, DAY))
        )
        fact.replace_partitions(
            marts.build_stored_fact(existing_df.unionByName(new_df)),
            build_batch_metadata(batch_id),
            arranged=True,
        )


def stream_revenue_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the daily fact table from incoming gameplay, ad and purchase files."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_revenue"
    fact = MartTables.at(spark, job_dir).fact
    signals = Warehouse(
        FeedStreams(spark, data_dir, files_per_batch=files_per_batch)
    ).signals
    consume_stream(signals, partial(upsert_user_days, fact), job_dir, every_seconds)
    fact_df = (
        fact.read()
        if fact.exists
        else marts.user_days(create_empty_df(spark, signals.schema))
    )
    return cast_decimals_to_double(marts.to_fact_schema(fact_df))
