"""Backtest a candidate model against the current one, and promote it only if it is better."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.operators.evaluation import NDCG, ranking_quality
from offerscore.operators.events import count_user_offer_events
from offerscore.operators.scoring import SCORE_DECIMALS
from offerscore.plans.day import ScoringDay
from offerscore.plans.jobs import fit_model
from offerscore.primitives.staging import checkpoint, checkpoint_with_metrics
from offerscore.threads import run_in_parallel

log = logging.getLogger(__name__)


class EvaluatedModel(NamedTuple):
    """A model's ``weights``, per-user NDCG (``users``) and ``mean`` NDCG."""

    name: str
    weights: DataFrame
    users: DataFrame
    mean: float


class ModelComparison(NamedTuple):
    stored: EvaluatedModel
    candidate: EvaluatedModel

    @property
    def winner(self) -> EvaluatedModel:
        """The model with the higher mean NDCG; ties go to the stored model."""
        return max(self, key=lambda model: round(model.mean, SCORE_DECIMALS))


def promote_candidate(day: ScoringDay) -> ModelComparison:
    """Train a candidate in a separate directory, and backtest both models on the following week.

    Assignments, CTRs and scores are computed separately for each model. No date-partitioned
    table is written, and the saved model is replaced only if the candidate outperforms it.
    """
    baseline_run = ScoringDay(day.spark, day.date, day.settings)
    baseline_run.prepare("model", "profiles", "tag_sets")
    candidate_dir = day.warehouse.folder / "candidate_model" / f"run_date={day.date}"
    candidate_run = baseline_run.with_model_at(candidate_dir.path)
    fit_model(candidate_run)
    holdout_clicks = checkpoint(
        count_user_offer_events(day.later_events).filter("clicks > 0")
    )

    def backtest(name: str) -> EvaluatedModel:
        run = baseline_run if name == "stored" else candidate_run
        quality = ranking_quality(run.scorer, run.profiles, holdout_clicks).select(
            "user_id", NDCG
        )
        user_ndcg, metrics = checkpoint_with_metrics(quality, mean=F.avg(NDCG))
        return EvaluatedModel(
            name, run.model.weights, user_ndcg, metrics["mean"] or 0.0
        )

    comparison = ModelComparison(
        *run_in_parallel(day.spark, backtest, ModelComparison._fields)
    )
    log.info(
        "mean NDCG: %.6f in use, %.6f for the candidate",
        *(model.mean for model in comparison),
    )
    if comparison.winner is comparison.candidate:
        day.warehouse.model.write(comparison.candidate.weights)
    return comparison
