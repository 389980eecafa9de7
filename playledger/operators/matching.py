"""Match events by timestamp when the feeds have no shared correlation ID."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, sequence, when

from playledger.functions.dates import floor_div
from playledger.functions.events import has_event_name
from playledger.operators.sizing import repartition_by_keys
from playledger.vocabulary import TIME_US


@dataclass(frozen=True)
class MatchSpec:
    """An event to match between ``nearest_us`` and ``farthest_us`` after an anchor event, inclusive.

    Negative offsets look back in time.
    """

    event_name: str
    nearest_us: int
    farthest_us: int

    @property
    def looks_back(self) -> bool:
        """Whether the matching event precedes its anchor."""
        return self.farthest_us < self.nearest_us


def _nearest_match_time(spec: MatchSpec, partition_cols: Sequence[str]) -> Column:
    candidate_time = when(has_event_name(spec.event_name), col(TIME_US))
    window = Window.partitionBy(*partition_cols)
    if spec.looks_back:
        match_time = F.max(candidate_time).over(window.orderBy("_serves_from"))
    else:
        match_time = F.min(candidate_time).over(window.orderBy(desc("_serves_from")))
    return when(
        (match_time - col(TIME_US)).between(
            *sorted((spec.nearest_us, spec.farthest_us))
        ),
        match_time,
    )


def match_nearest(
    events: DataFrame,
    keys: Sequence[str],
    anchor: str,
    specs: Mapping[str, MatchSpec],
    cell_us: int,
) -> DataFrame:
    """For each distinct ``anchor`` event, return the timestamp of the nearest match per spec, or null.

    This is an as-of join with a tolerance, implemented with windows so no candidate pairs are built.
    Each candidate's timestamp is shifted by its ``nearest_us``, and a running minimum or maximum
    then propagates its original time to the anchors. Windows are partitioned by key and by time
    buckets of ``cell_us``. Rows are deduplicated first, so even for a hot key a partition holds at
    most one row per event name and microsecond. A candidate whose tolerance range crosses a bucket
    boundary is replicated into the adjacent bucket.

    The events are counted first, so larger inputs produce more tasks rather than larger ones.
    """
    if any(
        abs(spec.farthest_us - spec.nearest_us) > cell_us for spec in specs.values()
    ):
        raise ValueError("a cell must be at least as long as every partner's tolerance")

    def shift_time(offset_attr: str) -> Column:
        offsets = (
            when(has_event_name(spec.event_name), getattr(spec, offset_attr))
            for spec in specs.values()
        )
        return col(TIME_US) - coalesce(*offsets, lit(0))

    near_bucket = floor_div("_serves_from", cell_us)
    far_bucket = floor_div(shift_time("farthest_us"), cell_us)
    event_names = [anchor, *(spec.event_name for spec in specs.values())]
    valid_events = (
        events.filter(has_event_name(*event_names))
        .select(TIME_US, *keys, "event_name")
        .dropna()
    )
    shifted = valid_events.withColumn("_serves_from", shift_time("nearest_us"))
    bucketed = shifted.withColumn("_cell", explode(sequence(near_bucket, far_bucket)))
    # Deduplication and the windows share a single shuffle.
    deduped = repartition_by_keys(
        bucketed, valid_events.count(), "_cell", *keys
    ).distinct()
    matched = deduped.withColumns(
        {
            name: _nearest_match_time(spec, ["_cell", *keys])
            for name, spec in specs.items()
        }
    )
    return matched.filter(has_event_name(anchor)).select(*keys, TIME_US, *specs)
