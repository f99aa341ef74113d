"""Offline evaluation of a run's scores against subsequent user activity.

Each metric takes the run's scorer and profiles, and the event counts of the later holdout period.
"""

from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscore.functions.clicks import (
    count_clicks_and_impressions,
    ctr,
    sum_clicks_and_impressions,
)
from offerscore.functions.ids import OFFER_KEYS, USER_OFFER_KEYS, parse_content_id
from offerscore.operators.scoring import Scorer, score_sort_key
from offerscore.primitives.ordering import add_row_index, add_prefix_sum
from offerscore.primitives.staging import checkpoint, checkpoint_with_metrics

# Rank cutoff for counting a clicked offer as a hit.
TOP_K = 10
NDCG = f"ndcg_at_{TOP_K}"
DECILES = 10
CORRELATION_DECIMALS = 9


def ranking_quality(
    scorer: Scorer, profiles: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compute first-hit rank, hits@K and NDCG@K for each user who clicked a ranked offer."""
    clicked = _rank_clicked_offers(scorer, profiles, holdout)
    return clicked.groupBy("user_id").agg(
        F.count("*").alias("relevant"), *_ranking_metrics("rank")
    )


def compare_to_popularity_baseline(
    scorer: Scorer, profiles: DataFrame, holdout: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare ``ranking_quality`` with a baseline that ranks by overall CTR in ``events``."""
    rates = (
        events.groupBy(*OFFER_KEYS)
        .agg(*count_clicks_and_impressions())
        .select(*OFFER_KEYS, ctr())
    )
    offers = (
        scorer.contents.rows.select(*OFFER_KEYS)
        .distinct()
        .join(rates, OFFER_KEYS, "left")
        .fillna(0.0)
    )
    ranked = add_row_index(offers, "place", [F.desc("ctr"), *OFFER_KEYS])
    baseline = ranked.select(
        *OFFER_KEYS, (F.col("place") + 1).alias("baseline")
    ).for_join()
    metrics = [
        *_ranking_metrics("baseline", "baseline_"),
        *_ranking_metrics("rank", "model_"),
    ]
    clicked = _rank_clicked_offers(scorer, profiles, holdout).join(baseline, OFFER_KEYS)
    return clicked.groupBy("user_id").agg(F.count("*").alias("relevant"), *metrics)


def cold_start_correlation(
    cold_offers: DataFrame,
    affinity: DataFrame,
    assignments: DataFrame,
    holdout: DataFrame,
) -> DataFrame:
    """Compute the Spearman correlation between cold-offer affinity and holdout CTR per cluster.

    ``cold_offers`` lists offers with no history. Each uses its maximum affinity across pages.
    """
    keys = ["cluster_id", *OFFER_KEYS]
    by_page = affinity.select("cluster_id", "affinity", *parse_content_id("content_id"))
    estimates = by_page.groupBy(*keys).agg(
        F.max(score_sort_key("affinity")).alias("estimate")
    )
    observations = (
        holdout.join(cold_offers, OFFER_KEYS, "left_semi")
        .join(assignments.select("user_id", "cluster_id"), "user_id")
        .groupBy(*keys)
        .agg(*sum_clicks_and_impressions())
        .filter(F.col("impressions") > 0)
        .join(estimates, keys, "left")
        .withColumns({"estimate": F.zeroifnull("estimate"), "ctr": ctr()})
    )
    x, y = F.col("x"), F.col("y")
    correlation = F.try_divide(F.sum(x * y), F.sqrt(F.sum(x * x) * F.sum(y * y)))
    ranked = observations.withColumns(
        {"x": _centred_rank("estimate"), "y": _centred_rank("ctr")}
    )
    return ranked.groupBy("cluster_id").agg(
        F.count("*").alias("offers"),
        *sum_clicks_and_impressions(),
        F.round(correlation, CORRELATION_DECIMALS).alias("rank_correlation"),
    )


def decile_lift(scorer: Scorer, profiles: DataFrame, holdout: DataFrame) -> DataFrame:
    """Compute holdout CTR and lift for each score decile of exposures, highest scores first."""
    exposures, overall = checkpoint_with_metrics(
        _score_exposures(scorer, profiles, holdout),
        ctr=F.try_divide(F.sum("clicks"), F.sum("impressions")),
    )
    indexed = add_row_index(exposures, "number", [F.desc("score"), *USER_OFFER_KEYS])
    decile = F.expr(f"number * {DECILES} div {max(indexed.count, 1)} + 1").cast("int")
    return (
        indexed.rows.groupBy(decile.alias("decile"))
        .agg(F.count("*").alias("pairs"), *sum_clicks_and_impressions())
        .select("decile", "pairs", "impressions", "clicks", ctr())
        .withColumn("lift", F.try_divide("ctr", F.lit(overall["ctr"])))
    )


def auc_by_cluster(
    scorer: Scorer, assignments: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compute the exact ROC AUC of each cluster's exposures, giving ties half credit.

    Exposures are counted per score, and a prefix sum gives the number of negatives below each
    score. This avoids sorting a whole cluster in a single task.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts = checkpoint(
        _score_exposures(
            scorer, assignments.select("user_id", "profile", "cluster_id"), holdout
        )
        .groupBy("cluster_id", "score")
        .agg(
            F.count_if(F.col("clicks") > 0).alias("positives"),
            F.count_if(F.col("clicks") == 0).alias("negatives"),
        )
    )
    cumulative = add_prefix_sum(
        score_counts, "negatives", "below", ["cluster_id", "score"]
    )
    # The prefix sum spans all clusters, so each cluster's starting offset is subtracted.
    mean_below = F.try_divide(
        F.sum(positives * (F.col("below") + negatives / 2)), F.sum(positives)
    )
    return cumulative.groupBy("cluster_id").agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        F.try_divide(mean_below - F.min("below"), F.sum(negatives)).alias("auc"),
    )


def _rank_clicked_offers(
    scorer: Scorer, profiles: DataFrame, holdout: DataFrame
) -> DataFrame:
    offers = _offer_scores(scorer, profiles, holdout.filter(F.col("clicks") > 0))
    by_score = Window.partitionBy("user_id").orderBy(F.desc("score"), *OFFER_KEYS)
    return offers.withColumn("rank", F.row_number().over(by_score)).filter(
        F.col("clicks") > 0
    )


def _ranking_metrics(rank_col: str, prefix: str = "") -> list[Column]:
    """Build first-hit rank, hits@K and NDCG@K aggregates over a user's clicked offers."""
    rank = F.col(rank_col)
    dcg = F.sum(F.when(rank <= TOP_K, 1 / F.log2(rank + 1)).otherwise(0.0))
    ideal_dcgs = list(
        accumulate(1 / log2(position + 1) for position in range(1, TOP_K + 1))
    )
    idcg = F.element_at(
        F.lit(ideal_dcgs), F.least(F.count("*"), F.lit(TOP_K)).cast("int")
    )
    return [
        F.min(rank).cast("long").alias(f"{prefix}first_hit_rank"),
        F.count_if(rank <= TOP_K).alias(f"{prefix}hits_at_{TOP_K}"),
        (dcg / idcg).alias(f"{prefix}{NDCG}"),
    ]


def _centred_rank(col_name: str) -> Column:
    """Return a value's rank in its cluster minus the mean rank; ties get their average rank."""
    window = Window.partitionBy("cluster_id")
    min_rank = F.rank().over(window.orderBy(col_name))
    max_rank = F.count("*").over(window.orderBy(col_name))
    return (min_rank + max_rank - F.count("*").over(window) - 1) / 2


def _offer_scores(
    scorer: Scorer, profiles: DataFrame, event_counts: DataFrame
) -> DataFrame:
    """Return each offer's counts and maximum rounded ``score`` across pages, per user with counts."""
    scores = scorer.score_with_tallies(profiles, event_counts, "inner")
    user_cols = [name for name in profiles.columns if name != "profile"]
    max_score = F.max(score_sort_key()).alias("score")
    return scores.groupBy(*user_cols, *OFFER_KEYS, "clicks", "impressions").agg(
        max_score
    )


def _score_exposures(
    scorer: Scorer, profiles: DataFrame, holdout: DataFrame
) -> DataFrame:
    has_impressions = F.col("impressions") > 0
    return _offer_scores(scorer, profiles, holdout.filter(has_impressions)).filter(
        has_impressions
    )
