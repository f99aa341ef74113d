"""Score rankings: top offers per user, top users per content, and score explanations.

Scores are compared at the published precision, and ties are broken by the lowest id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.functions.ids import CONTENT_KEYS, OFFER_KEYS
from offerscore.operators.scoring import Scorer, score_sort_key
from offerscore.operators.similarity import shared_tag_similarities
from offerscore.primitives.ordering import top_n_per_group
from offerscore.primitives.sparse import POSITION_COLUMN
from offerscore.primitives.staging import Measured, checkpoint_with_size


def get_top_offers(scorer: Scorer, profiles: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` offers for each user and page."""
    scores = scorer.score_by_user(profiles)
    order_by = [score_sort_key().desc(), *OFFER_KEYS]
    top_offers = top_n_per_group(
        scores, ["user_id", "page_id"], order_by, n, "offer_rank"
    )
    return top_offers.select("user_id", "page_id", "offer_rank", *OFFER_KEYS, "score")


def first_place_shares(scorer: Scorer, profiles: DataFrame) -> DataFrame:
    """Return the number and share of users for whom each content ranks first on its page.

    Contents that never rank first are omitted.
    """
    user_counts = (
        get_top_offers(scorer, profiles, 1)
        .groupBy(*CONTENT_KEYS)
        .agg(F.count("*").alias("users"))
    )
    return user_counts.withColumn("share", F.col("users") / profiles.count())


def get_top_content(scorer: Scorer, profiles: DataFrame) -> DataFrame:
    """Return each user's top ``content_id`` and its ``score``; other columns pass through."""
    scores = scorer.shortlist(profiles).drop(*CONTENT_KEYS)
    return top_n_per_group(
        scores, ["user_id"], [score_sort_key().desc(), "content_id"], 1
    ).drop("rank")


def get_top_audiences(
    scorer: Scorer, profiles: DataFrame, event_counts: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` users per content, excluding user-offer pairs in ``event_counts``."""
    unseen = scorer.score_with_tallies(profiles, event_counts, "left").filter(
        F.isnull("impressions")
    )
    top_users = top_n_per_group(
        unseen, CONTENT_KEYS, [score_sort_key().desc(), "user_id"], n, "user_rank"
    )
    return top_users.select(*CONTENT_KEYS, "user_rank", "user_id", "score")


def get_top_contributors(
    scorer: Scorer, profiles: DataFrame, tag_sets: Measured, ratios: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` past contents that contribute most to the score of each user's top content.

    A past content's contribution is its similarity to the top content multiplied by the user's
    score for it, computed from its own click ratios. Contributions sum to the top content's score.
    """
    past_affinity = ratios.select(
        "content_id", "cluster_id", F.col("clicks_ratio").alias("affinity")
    )
    past_scorer = Scorer(scorer.model, tag_sets.rows.filter("is_old"), past_affinity)
    positions = past_scorer.contents.select(
        F.col("content_id").alias("old_content"), POSITION_COLUMN
    )
    similar_contents = (
        shared_tag_similarities(tag_sets.rows)
        .join(positions.for_join(), "old_content")
        .groupBy("new_content")
        .agg(
            F.collect_list(F.struct("old_content", POSITION_COLUMN, "sim")).alias(
                "similar"
            )
        )
    )

    def to_contribution(old: Column) -> Column:
        contribution = old["sim"] * F.col("scores")[old[POSITION_COLUMN].cast("int")]
        sort_keys = (-score_sort_key(contribution)).alias("order"), old[
            "old_content"
        ].alias("old_content")
        return F.struct(*sort_keys, contribution.alias("contribution"))

    # Filter and rank contributions within the array so that only the top n are exploded.
    contributions = F.filter(
        F.transform("similar", to_contribution), lambda x: x["contribution"] > 0
    )
    top_content = get_top_content(scorer, profiles).select("user_id", "content_id")
    return (
        past_scorer.vectors(
            profiles.join(top_content.toDF("user_id", "new_content"), "user_id")
        )
        .join(checkpoint_with_size(similar_contents).for_join(), "new_content")
        .select(
            "user_id",
            "new_content",
            F.posexplode(F.slice(F.sort_array(contributions), 1, n)),
        )
        .select(
            "user_id",
            F.col("pos") + 1,
            "new_content",
            "col.old_content",
            "col.contribution",
        )
        .toDF("user_id", "reason_rank", "new_content", "old_content", "contribution")
    )
