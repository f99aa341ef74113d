"""Machine learning alternatives to the cluster-based score."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from offerscore.functions.clicks import is_click_event
from offerscore.learning import factors, propensity
from offerscore.primitives.staging import checkpoint
from offerscore.queries.context import RUN_DATE, read_monthly_events, create_scoring_day


def click_propensity_model(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    weeks: int | None = None,
) -> DataFrame:
    """Predict the click probability for each offer shown to a user in the following week.

    The model is trained on all earlier weeks, or on the most recent ``weeks`` if given.
    """
    day = create_scoring_day(spark, source_dir, run_date)
    events = day.sources.read("ad_events")
    snapshots = day.sources.read("offer_snapshots")
    examples = checkpoint(propensity.build_examples(events, snapshots, run_date, weeks))
    model_path = (day.warehouse.folder / "click_propensity_model").path
    propensity.fit(examples).save(model_path)
    return propensity.predict(LogisticRegressionModel.load(model_path), examples)


def click_factor_scores(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE, rank: int = 8
) -> DataFrame:
    """Score every clicked offer for each user with clicks, using latent factors instead of tags."""
    return factors.predict_preferences(
        read_monthly_events(spark, source_dir, run_date).filter(is_click_event()), rank
    )
