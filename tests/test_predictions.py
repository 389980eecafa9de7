"""Tests that evaluate the player models on held-out players and against simple baselines."""

import numpy as np
import pandas as pd
import pytest

from playledger.plans import predictions
from tests.compare import defined, collect_tuples
from tests.feeds import purchase_event, write_feeds, game_event

PLAYER_HISTORIES_SQL = """
    SELECT user_pseudo_id, max(observed_age) AS observed_age, md5(user_pseudo_id) < '4' AS held_out,
           sum(if(age = 0, gameplay_event_count, 0))::INT AS events_by_day_0,
           sum(if(age <= 1, gameplay_event_count, 0))::INT AS events_by_day_1,
           bool_or(age = 1 AND is_active_today) AS came_back,
           bool_or(age BETWEEN 2 AND 30 AND is_paying_today) AS paid_later,
           sum(if(age <= 7, total_revenue_usd, 0))::DOUBLE AS early,
           sum(if(age BETWEEN 8 AND 30, total_revenue_usd, 0))::DOUBLE AS later
    FROM (SELECT *, max(event_date) FILTER (is_active_today) OVER () - event_date + age AS observed_age FROM result)
    GROUP BY user_pseudo_id
"""


@pytest.fixture(params=["messy_data", "large_sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


def with_histories(predictions_df, data_dir: str, min_age: int) -> pd.DataFrame:
    histories = (
        defined("aged_fact", data_dir, PLAYER_HISTORIES_SQL)
        .to_pandas()
        .query(f"observed_age >= {min_age}")
    )
    predictions_pdf = predictions_df.toArrow().to_pandas()
    assert sorted(predictions_pdf.user_pseudo_id) == sorted(histories.user_pseudo_id)
    players = predictions_pdf.merge(histories, on="user_pseudo_id")
    assert players.is_test.equals(players.held_out)
    return players


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    return ((positives > negatives) + (positives == negatives) / 2).mean()


@pytest.mark.parametrize(
    "job",
    [
        predictions.day1_return_model,
        predictions.payer_propensity_model,
        predictions.ltv_forecast,
        predictions.player_clusters,
    ],
)
def test_models_handle_zero_one_and_two_players(spark, empty_data, data_dir, job):
    assert job(spark, empty_data).collect() == []
    write_feeds(
        data_dir,
        game_events=[game_event("b", 0), game_event("b", 1), game_event("b", 40)],
        iap_events=[purchase_event("b", 9)],
    )
    assert job(spark, data_dir).first()[-1] >= 0
    write_feeds(data_dir, game_events=[game_event("c", 0, "app_remove")])
    retained_prediction, churned_prediction = (
        row[-1] for row in collect_tuples(job(spark, data_dir))
    )
    assert retained_prediction > churned_prediction >= 0
