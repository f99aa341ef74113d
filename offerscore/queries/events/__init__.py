"""Event log queries: counts, click-through rates (CTR), attribution and data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscore.functions.clicks import has_required_fields, is_impression_event
from offerscore.learning.kmeans import default_cluster_count
from offerscore.operators import estimates, traffic
from offerscore.operators.attribution import attribute_clicks
from offerscore.operators.events import (
    clicked_ctr,
    count_by_type,
    count_user_offer_events,
)
from offerscore.operators.facts import user_tag_rates
from offerscore.queries.context import (
    RUN_DATE,
    read_monthly_events,
    create_scoring_day,
    read_source_table,
)


def event_window_extract(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the valid events in a run's one-month lookback window."""
    return read_monthly_events(spark, source_dir, run_date).drop("received_at")


def event_type_counts(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the month's events by user, offer and event type."""
    return count_by_type(read_monthly_events(spark, source_dir, run_date))


def clicked_offer_ctr(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the month's CTR for user-offer pairs with both impressions and clicks."""
    return clicked_ctr(
        count_user_offer_events(read_monthly_events(spark, source_dir, run_date))
    )


def user_tag_ctr(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute CTR per user and raw tag of the past contents; null where the user has no clicks."""
    day = create_scoring_day(spark, source_dir, run_date)
    tag_ctr = user_tag_rates(day.activity, day.past_contents)
    return tag_ctr.dense(ctr=None).withColumn("exec_date", F.lit(run_date))


def campaign_ctr_rollup(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll up the month's daily traffic and CTR per offer with offer, campaign and grand totals."""
    return traffic.ctr_rollup(read_monthly_events(spark, source_dir, run_date))


def tag_ctr_bias(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure how much counting only clicked offers inflates each tag's CTR."""
    day = create_scoring_day(spark, source_dir, run_date)
    return traffic.ctr_bias_by_tag(count_user_offer_events(day.events), day.old_tags)


def click_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each click with its attributed impression, if any."""
    return attribute_clicks(read_source_table(spark, source_dir, "ad_events"))


def event_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate, incomplete, misspelled, late and future-dated events by arrival date."""
    return traffic.quality_by_day(read_source_table(spark, source_dir, "ad_events"))


def uncatalogued_offer_events(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return traffic dropped from the monthly facts because its offer is in no past snapshot."""
    day = create_scoring_day(spark, source_dir, run_date)
    return traffic.uncatalogued_traffic(
        day.events, day.past_snapshots, day.live_snapshot
    )


def abnormal_users(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find shared IDs and click bots whose event volume or CTR would distort the clusters."""
    return traffic.find_suspicious_users(
        read_monthly_events(spark, source_dir, run_date)
    )


def approx_offer_reach(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the distinct users reached per offer, per campaign and across the catalog."""
    return estimates.reach(
        read_monthly_events(spark, source_dir, run_date).filter(is_impression_event())
    )


def approx_monthly_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly active users and the resulting default cluster count for each run date."""
    events = read_source_table(spark, source_dir, "ad_events").filter(
        has_required_fields()
    )
    user_counts = estimates.estimate_monthly_users(events)
    return user_counts.withColumn("default_k", default_cluster_count(F.col("users")))
