"""Similarity queries: contents by shared tags, tags by co-occurrence and offers by co-clicks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerscore.functions.clicks import is_click_event
from offerscore.learning.themes import find_themes
from offerscore.operators.catalog import tag_sets
from offerscore.operators.neighbours import (
    SEARCH_WINDOW,
    approximate_neighbours,
    nearest_past_contents,
)
from offerscore.operators.similarity import (
    coclick_cosines,
    content_cosines,
    tag_cosines,
)
from offerscore.operators.variants import find_variant_groups, find_variant_pairs
from offerscore.queries.context import (
    RUN_DATE,
    read_feed_tag_sets,
    read_monthly_events,
    create_scoring_day,
)


def content_cosine_pairs(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all non-zero tag-set cosine similarities among a run's past and live contents."""
    return content_cosines(
        create_scoring_day(spark, source_dir, run_date).tag_sets.rows
    )


def tag_cosine_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the cosine similarity between tags from their co-occurrence in feed contents."""
    return tag_cosines(read_feed_tag_sets(spark, source_dir))


def offer_coclick_similarity(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the co-click similarity between offers, which also works for untagged offers."""
    return coclick_cosines(
        read_monthly_events(spark, source_dir, run_date).filter(is_click_event())
    )


def similar_offer_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find all pairs of feed contents with a tag-set cosine similarity of at least 0.8."""
    return find_variant_pairs(read_feed_tag_sets(spark, source_dir))


def similar_offer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group content variants into the connected components formed by similar offer pairs."""
    return find_variant_groups(read_feed_tag_sets(spark, source_dir))


def nearest_old_contents(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE, count: int = 5
) -> DataFrame:
    """Find each feed content's most similar past contents, whose history can serve as a proxy."""
    past_tag_sets = tag_sets(
        create_scoring_day(spark, source_dir, run_date).past_contents.rows
    )
    return nearest_past_contents(
        read_feed_tag_sets(spark, source_dir), past_tag_sets, count
    )


def approx_nearest_offers(
    spark: SparkSession,
    source_dir: str,
    count: int = 5,
    search_window: int = SEARCH_WINDOW,
) -> DataFrame:
    """Find each feed content's approximate nearest neighbours within the feed."""
    return approximate_neighbours(
        read_feed_tag_sets(spark, source_dir), count, search_window
    )


def content_theme_clusters(
    spark: SparkSession, source_dir: str, themes: int = 8
) -> DataFrame:
    """Cluster the feed contents into themes based on their tags."""
    return find_themes(read_feed_tag_sets(spark, source_dir), themes)
