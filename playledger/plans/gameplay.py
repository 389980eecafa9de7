"""Reports on sessions, activity and levels."""

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.dates import MINUTE_US
from playledger.functions.money import cast_decimals_to_double
from playledger.models.level_difficulty import fit_level_difficulty
from playledger.operators import levels, sampling, sessions
from playledger.plans.warehouse import open_warehouse
from playledger.sources.scratch import materialize, resolve_output_dir
from playledger.sources.tables import StoredTable
from playledger.vocabulary import USER


def user_day_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one session per user, day and country, with start and end times and a deterministic ID."""
    return sessions.build_daily_sessions(open_warehouse(spark, data_dir).gameplay)


def fct_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize events by inactivity gap and write the session fact table with engagement time, ads and purchases."""
    warehouse = open_warehouse(spark, data_dir)
    table = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/fct_sessions")
    table.replace(
        sessions.sessionize_events(
            warehouse.gameplay,
            warehouse.ads,
            warehouse.purchases,
            gap_minutes * MINUTE_US,
        )
    )
    return cast_decimals_to_double(table.read())


def user_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's activity span from first to last gameplay event."""
    return sessions.compute_activity_spans(open_warehouse(spark, data_dir).gameplay)


def exact_user_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.03,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return a seeded sample of an exact fraction of players, reproducible in any system that supports MD5."""
    sample = sampling.sample_by_fraction(
        user_spans(spark, data_dir), USER, fraction, seed
    )
    return sample.select(USER, "draw", "first_us", "last_us")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    sketches = sessions.build_daily_user_sketches(
        open_warehouse(spark, data_dir).gameplay
    )
    return sessions.estimate_active_users(materialize(sketches))


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down changes in daily active users into new, retained, resurrected and churned users."""
    return sessions.growth_accounting(open_warehouse(spark, data_dir).gameplay)


def first_day_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-day level completions between players who did and did not return the next day."""
    warehouse = open_warehouse(spark, data_dir)
    return levels.first_day_activation(
        warehouse.player_days_with(levels.activation_measures())
    )


def level_fail_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare level failures per start between first and later sessions, to see if difficulty is front-loaded."""
    return levels.compute_fail_ratio_by_phase(open_warehouse(spark, data_dir).gameplay)


def level_difficulty(
    spark: SparkSession, data_dir: str, inactivity_days: int = 7
) -> DataFrame:
    """Count starts, completions, failures and churned players per level, to find difficulty spikes."""
    warehouse = open_warehouse(spark, data_dir)
    return levels.compute_level_outcomes(
        warehouse.gameplay, warehouse.horizon, inactivity_days
    )


def level_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each level's failure rate for an average player, since only skilled players reach later levels."""
    return fit_level_difficulty(
        levels.count_attempts_per_player_level(open_warehouse(spark, data_dir).gameplay)
    )
