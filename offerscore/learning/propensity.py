"""Logistic regression model for the probability that a user clicks an offer in the next week.

An *example* is a user-offer pair with an impression in the week after a cut-off date. Its
features come from the month ending on that date. Training uses cut-offs a whole number of weeks
before the run date, so no data from after the run date leaks into the predictions.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.functions.clicks import (
    count_clicks_and_impressions,
    is_click_or_impression,
    has_required_fields,
)
from offerscore.functions.dates import (
    ONE_DAY,
    event_month_range,
    following_week_range,
    since,
    until,
    utc_day,
)
from offerscore.functions.ids import OFFER_KEYS, USER_OFFER_KEYS
from offerscore.functions.tags import standard_tag
from offerscore.primitives.staging import checkpoint, checkpoint_with_size

DAYS_PER_WEEK = 7
# A day falls in the label window of one cut-off and the feature windows of at most the next five.
CUT_OFFS_PER_DAY = 6
# Rates based on few offers are smoothed towards a prior rate, with the weight as its pseudo-count.
PRIOR_SHARE = 0.15
PRIOR_WEIGHT = 4
REGULARISATION = 0.001
FEATURES = ("user_lift", "offer_lift", "tag_lift", "repetition", "familiarity", "liked")


def build_examples(
    events: DataFrame,
    snapshots: DataFrame,
    run_date: date,
    num_weeks: int | None = None,
) -> DataFrame:
    """Build examples for all cut-offs, with ``is_training``, ``clicked`` and ``features``.

    Training examples cover every earlier week of the event log, or the last ``num_weeks`` if set.
    """
    pairs = checkpoint(_build_user_offer_histories(events, run_date, num_weeks))
    offer_key = ["cut_off", *OFFER_KEYS]
    user_key = ["cut_off", "user_id"]
    num_seen = F.sum("seen")
    num_clicked = F.sum("liked")
    rate = _smoothed_rate(num_clicked, num_seen, F.lit(PRIOR_SHARE))
    as_of_listings = F.filter(
        "listings", lambda listing: listing["since"] <= F.col("cut_off")
    )
    offers = checkpoint_with_size(
        pairs.groupBy(*offer_key)
        .agg(rate.alias("offer_share"))
        .join(_tag_listings(snapshots), OFFER_KEYS, "left")
        .select(*offer_key, "offer_share", as_of_listings["tag"].alias("tags"))
    )
    repetition = F.log1p(F.sum("past_impressions")) - F.log1p(num_seen)
    users = pairs.groupBy(*user_key).agg(
        rate.alias("user_share"), repetition.alias("repetition")
    )
    pair_tags = pairs.join(offers.for_join(), offer_key).withColumn(
        "tag", F.explode_outer("tags")
    )
    user_tag_stats = pair_tags.filter("seen > 0").groupBy(*user_key, "tag")
    user_tag_stats = user_tag_stats.agg(
        num_clicked.alias("tag_liked"), num_seen.alias("tag_seen")
    )

    # Join the per-user aggregates back so AQE can split a skewed user id across tasks.
    tag_rate = _smoothed_rate(
        F.zeroifnull("tag_liked"), F.zeroifnull("tag_seen"), F.col("user_share")
    )
    examples = (
        pair_tags.filter("shown")
        .join(checkpoint(users), user_key)
        .join(checkpoint(user_tag_stats), [*user_key, "tag"], "left")
        .withColumn(
            "tag_lift",
            F.when(F.isnotnull("tag"), F.log(tag_rate / F.col("user_share"))),
        )
        .groupBy("cut_off", *USER_OFFER_KEYS, "clicked")
        .agg(
            F.log(F.max("user_share") / PRIOR_SHARE).alias("user_lift"),
            F.log(F.max("offer_share") / PRIOR_SHARE).alias("offer_lift"),
            F.coalesce(F.avg("tag_lift"), F.lit(0.0)).alias("tag_lift"),
            F.max("repetition").alias("repetition"),
            F.log1p(F.max("past_impressions")).alias("familiarity"),
            F.max("liked").cast("double").alias("liked"),
        )
    )
    is_training = (F.col("cut_off") < run_date).alias("is_training")
    features = array_to_vector(F.array(*FEATURES)).alias("features")
    return examples.select(*USER_OFFER_KEYS, is_training, "clicked", features)


def fit(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression model on the training examples.

    One all-zero example per class acts as a prior, which keeps the fit well-defined for a week
    with no clicks or impressions.
    """
    labelled_df = examples.filter("is_training").select(
        F.col("clicked").cast("long"), "features"
    )
    zero_vector = array_to_vector(F.lit([0.0] * len(FEATURES)))
    train_df = labelled_df.union(
        examples.sparkSession.range(0, 2, 1, 1).select("id", zero_vector)
    )
    return LogisticRegression(labelCol="clicked", regParam=REGULARISATION).fit(train_df)


def predict(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Predict the click ``probability`` for each example in the week after the run date."""
    test_df = examples.filter(~F.col("is_training"))
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(test_df).select(*USER_OFFER_KEYS, "clicked", probability)


def _build_user_offer_histories(
    events: DataFrame, run_date: date, num_weeks: int | None
) -> DataFrame:
    """Aggregate events per cut-off, user and offer over the preceding month and following week."""
    day, cut_off = F.col("day"), F.col("cut_off")
    event_filter = has_required_fields() & until(
        "created_at", following_week_range(run_date).last
    )
    cut_off_filter = cut_off <= run_date
    if num_weeks is not None:
        min_cut_off = run_date - ONE_DAY * DAYS_PER_WEEK * num_weeks
        event_filter &= since("created_at", event_month_range(min_cut_off).first)
        cut_off_filter &= cut_off >= min_cut_off

    prev_cut_off = F.date_sub(
        day, F.pmod(F.datediff(day, F.lit(run_date)) - 1, DAYS_PER_WEEK) + 1
    )
    cut_offs = F.array(
        *[
            F.date_add(prev_cut_off, DAYS_PER_WEEK * week)
            for week in range(CUT_OFFS_PER_DAY)
        ]
    )
    in_feature_window = day <= cut_off
    in_label_window = day > cut_off
    has_click = F.col("clicks") > 0
    impressions = F.sum(F.when(in_feature_window, F.col("impressions")).otherwise(0))
    return (
        events.filter(event_filter & is_click_or_impression())
        .groupBy(*USER_OFFER_KEYS, utc_day("created_at").alias("day"))
        .agg(*count_clicks_and_impressions())
        .withColumn("cut_off", F.explode(cut_offs))
        .filter(cut_off_filter & (day > F.add_months(cut_off, -1)))
        .groupBy(*USER_OFFER_KEYS, "cut_off")
        .agg(
            impressions.alias("past_impressions"),
            F.least(impressions, F.lit(1)).alias("seen"),
            F.least(
                impressions, F.count_if(in_feature_window & has_click), F.lit(1)
            ).alias("liked"),
            F.bool_or(in_label_window & (F.col("impressions") > 0)).alias("shown"),
            F.bool_or(in_label_window & has_click).alias("clicked"),
        )
        .filter(F.col("shown") | (F.col("seen") > 0))
    )


def _tag_listings(snapshots: DataFrame) -> DataFrame:
    """Collect each offer's normalised tags and their first snapshot dates into ``listings``."""
    return (
        snapshots.select(
            *OFFER_KEYS, "snapshot_date", F.explode("offer_tags").alias("tag")
        )
        .filter(F.isnotnull("tag"))
        .groupBy(*OFFER_KEYS, standard_tag("tag").alias("tag"))
        .agg(F.min("snapshot_date").alias("since"))
        .groupBy(*OFFER_KEYS)
        .agg(F.collect_list(F.struct("tag", "since")).alias("listings"))
    )


def _smoothed_rate(num_clicked: Column, num_seen: Column, prior: Column) -> Column:
    return (num_clicked + PRIOR_WEIGHT * prior) / (num_seen + PRIOR_WEIGHT)
