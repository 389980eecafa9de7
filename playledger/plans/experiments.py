"""A/B test planning and analysis for the starter-bundle price test, the day-1 push test and custom experiments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.functions.money import cast_decimals_to_double
from playledger.models import uncertainty
from playledger.operators import experiments, readouts
from playledger.operators.readouts import Experiment
from playledger.plans.warehouse import open_warehouse
from playledger.vocabulary import WHALE

ACTIVE_EXPERIMENTS = (
    Experiment("first_day_offer", 1, ("starter_bundle",)),
    Experiment("bundle_content", 7, ("starter_bundle",), entry_event="iap_attempt"),
    Experiment(
        "whale_event",
        14,
        ("mega_pack", "ultimate_bundle"),
        entry_date=date(2018, 9, 1),
        segment=WHALE,
    ),
)


def _load_price_test_players(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir)
    player_days = warehouse.player_days_with(
        purchases=experiments.price_test_measures()
    )
    return experiments.build_price_test_players(player_days, warehouse.horizon)


def assign_variant(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Assign each player to an arm of the price and push tests using a deterministic 50/50 split."""
    return experiments.assign_arms(open_warehouse(spark, data_dir, marts_dir).players)


def experiment_sample_size(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Estimate each test's sample size per arm and duration in days from observed baselines and the install rate."""
    warehouse = open_warehouse(spark, data_dir, marts_dir)
    baselines = experiments.compute_baselines(
        warehouse.player_days, warehouse.purchases
    )
    scenarios = experiments.build_planned_scenarios(
        col("starter_conversion"), col("day1_retention")
    )
    return experiments.compute_sample_sizes(baselines, scenarios)


def price_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per player, conversion, cannibalisation and day-7 retention for each price test arm."""
    return cast_decimals_to_double(
        experiments.compute_price_test_readout(
            _load_price_test_players(spark, data_dir)
        )
    )


def sequential_price_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that the cheaper bundle converts better as of each day, to support early stopping."""
    return uncertainty.with_win_probability(
        experiments.compute_interim_counts(_load_price_test_players(spark, data_dir))
    )


def price_test_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = 4000
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the effect on revenue per player, which whales skew heavily."""
    return uncertainty.bootstrap_difference(
        _load_price_test_players(spark, data_dir), "revenue_usd", resamples
    )


def push_test_readout(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Report push test retention lift on days 1, 2 and 7. A day-2 drop means return visits were only pulled forward."""
    return experiments.compute_retention_readout(
        open_warehouse(spark, data_dir, marts_dir).player_days
    )


def experiment_readout(
    spark: SparkSession, data_dir: str, tests: Sequence[Experiment] = ACTIVE_EXPERIMENTS
) -> DataFrame:
    """Report revenue, conversion and retention per arm for the given tests, with lift and its standard error."""
    warehouse = open_warehouse(spark, data_dir)
    player_days = warehouse.player_days_with(
        readouts.entry_measures(tests), readouts.conversion_measures(tests)
    )
    return readouts.compare_arms(
        readouts.compute_player_outcomes(player_days, warehouse.purchases, tests), tests
    )
