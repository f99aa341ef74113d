"""Ad event filtering and aggregation.

Counts are plain grouped sums, so map-side aggregation handles skew, such as a shared id that
accounts for a third of the log.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerscore.functions.clicks import (
    count_clicks_and_impressions,
    ctr,
    has_required_fields,
    has_clicks_and_impressions,
    sum_clicks_and_impressions,
)
from offerscore.functions.columns import nested_literal
from offerscore.functions.dates import DateRange, event_month_range, utc_day
from offerscore.functions.ids import USER_OFFER_KEYS
from offerscore.primitives.staging import checkpoint


def filter_valid_events(events: DataFrame, date_range: DateRange) -> DataFrame:
    """Return events of any type created in ``date_range`` that have all required fields.

    Duplicates and late-arriving events are included.
    """
    return events.filter(has_required_fields() & date_range.covers("created_at"))


def count_by_type(events: DataFrame) -> DataFrame:
    """Count events per user, offer and exact type. Null types form a group with a count of 0."""
    total = F.count("event_type").alias("total_events")
    return events.groupBy(*USER_OFFER_KEYS, "event_type").agg(total)


def count_user_offer_events(events: DataFrame) -> DataFrame:
    """Count ``clicks`` and ``impressions`` for each user-offer pair with an event of any type."""
    return events.groupBy(*USER_OFFER_KEYS).agg(*count_clicks_and_impressions())


def clicked_ctr(event_counts: DataFrame) -> DataFrame:
    """Keep rows with both a click and an impression, and add their ``ctr``.

    All rates used in scoring derive from these rows only, so impressions of offers that the
    user never clicked are excluded from every denominator.
    """
    return event_counts.filter(has_clicks_and_impressions()).withColumn("ctr", ctr())


def count_monthly_user_offer_events(
    events: DataFrame, run_dates: DateRange
) -> DataFrame:
    """Count events per clicked user-offer pair over each ``exec_date``'s trailing month.

    The log is scanned once, pre-aggregating days that contribute to the same run dates. Only
    offers that the user clicked at least once are then exploded across those dates.
    """
    months = [event_month_range(day) for day in run_dates.days()]
    scan_range = DateRange(months[0].first, run_dates.last)
    # For each event date, find the indices of the first and last run dates it contributes to.
    runs_by_day = [
        [run for run, month in enumerate(months) if day in month]
        for day in scan_range.days()
    ]
    bounds = nested_literal(
        [[indices[0], indices[-1]] for indices in runs_by_day], "array<array<int>>"
    )
    run_bounds = bounds[F.datediff(utc_day("created_at"), F.lit(scan_range.first))]
    partial_counts = (
        filter_valid_events(events, scan_range)
        .groupBy(
            *USER_OFFER_KEYS, run_bounds[0].alias("first"), run_bounds[1].alias("last")
        )
        .agg(*count_clicks_and_impressions())
    )
    return (
        partial_counts.withColumn(
            "ever_clicked",
            F.max("clicks").over(Window.partitionBy(*USER_OFFER_KEYS)) > 0,
        )
        .filter("ever_clicked")
        .withColumn("run", F.explode(F.sequence("first", "last")))
        .groupBy(
            F.date_add(F.lit(run_dates.first), "run").alias("exec_date"),
            *USER_OFFER_KEYS
        )
        .agg(*sum_clicks_and_impressions())
        .filter(has_clicks_and_impressions())
    )


@dataclass(frozen=True)
class Activity:
    """A compact summary of the event data needed for scoring.

    ``users`` holds every user with an event of any type. ``clicked`` holds the counts for
    user-offer pairs with both an impression and a click.
    """

    users: DataFrame
    clicked: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> "Activity":
        """Summarise valid events with one scan and one shuffle."""
        is_user_total = F.isnull("offer_id")
        counts = events.groupingSets(
            [USER_OFFER_KEYS, ["user_id"]], *USER_OFFER_KEYS
        ).agg(*count_clicks_and_impressions())
        summary = checkpoint(
            counts.filter(is_user_total | has_clicks_and_impressions())
        )
        return cls(
            summary.filter(is_user_total).select("user_id"),
            summary.filter(~is_user_total),
        )
