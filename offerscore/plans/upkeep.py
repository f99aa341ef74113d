"""Maintenance jobs that backfill earlier dates or update stored tables incrementally.

Each is safe to rerun, after a failure or by mistake, without losing or duplicating rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.errors import MissingInputError
from offerscore.functions.clicks import (
    COUNT_COLUMNS,
    count_clicks_and_impressions,
    is_click_event,
    is_click_or_impression,
    has_required_fields,
    is_impression_event,
)
from offerscore.functions.dates import (
    ONE_DAY,
    DateRange,
    catalog_history_range,
    event_month_range,
    single_day_range,
    until,
    utc_today,
)
from offerscore.functions.ids import USER_OFFER_KEYS
from offerscore.learning.refit import refine_centroids
from offerscore.operators import feed
from offerscore.operators.catalog import past_contents_by_date
from offerscore.operators.events import Activity, count_monthly_user_offer_events
from offerscore.operators.facts import tag_totals
from offerscore.operators.scoring import to_score_table
from offerscore.operators.similarity import similarity_table
from offerscore.plans.day import ScoringDay
from offerscore.primitives.changes import DELETE, UPDATE, as_changes
from offerscore.primitives.staging import checkpoint, checkpoint_with_size
from offerscore.sources.warehouse import Warehouse

BACKFILL_DAYS = 7
# Similarities that differ by no more than this are treated as unchanged.
SIM_TOLERANCE = 1e-9


def ingest_all_responses(day: ScoringDay) -> None:
    """Ingest every raw feed response into the snapshot for its fetch date."""
    responses = checkpoint(feed.parse_responses(day.sources.read("campaign_feed")))
    day.warehouse.feed_quarantine.write_days(feed.get_rejected_records(responses))
    day.warehouse.snapshots.write_days(feed.build_live_snapshots(responses))


def backfill_catalog(day: ScoringDay) -> None:
    """Backfill the full catalog history from the feed, using source snapshots for missing dates."""
    ingest_all_responses(day)
    snapshots_table = day.warehouse.snapshots
    source_df = day.sources.read("offer_snapshots")
    snapshots_table.write_days(
        source_df.filter(~F.col("snapshot_date").isin(snapshots_table.days()))
    )


def backfill_tag_ctr(day: ScoringDay, days: int = BACKFILL_DAYS) -> None:
    """Rebuild the known tag CTRs for the last ``days`` run dates in one scan of the event log."""
    run_dates = DateRange(day.date - ONE_DAY * (days - 1), day.date)
    history_range = DateRange(catalog_history_range(run_dates.first).first, day.date)
    contents = checkpoint_with_size(
        past_contents_by_date(day.snapshots(history_range), run_dates)
    )
    event_counts = count_monthly_user_offer_events(
        day.sources.read("ad_events"), run_dates
    )
    tag_rates = tag_totals(event_counts, contents, per=["exec_date"]).filter(
        F.isnotnull("tag")
    )

    table = day.warehouse.tag_ctr_history
    written_dates = table.write_days(tag_rates)
    for run_date in run_dates.days():
        if run_date not in written_dates:
            table.write(tag_rates.limit(0), run_date)


def append_newcomers(day: ScoringDay) -> DataFrame:
    """Append scores for unscored users active in the following week, and return the new rows.

    Their profiles are built from that week's events. The model and affinities are unchanged.
    """
    table = day.warehouse.scores
    scored_users = (
        table.require(day.date).select(F.col("user_id").cast("long")).distinct()
    )
    profiles = day.profiles_of(Activity.of(day.later_events))
    unscored_profiles = checkpoint(profiles.join(scored_users, "user_id", "left_anti"))
    scores = to_score_table(day.scorer.score(unscored_profiles))
    if not unscored_profiles.isEmpty():
        table.append(scores, day.date)
    return scores


def refine_model(day: ScoringDay) -> DataFrame:
    """Refit the saved model to the day's profiles, warm-starting from its centroids, and save it.

    Returns the new weights with cluster sizes (``members``) and the iteration count (``rounds``).
    """
    day.prepare("model", "profiles")
    _, weights, num_iterations = refine_centroids(day.profiles, day.model)
    day.warehouse.model.write(weights)
    return weights.withColumn("rounds", F.lit(num_iterations))


def merge_daily_counts(day: ScoringDay) -> None:
    """Merge the events received on the run date into the daily counts."""
    received_events = day.sources.read("ad_events").filter(
        single_day_range(day.date).covers("received_at")
    )
    merge_load(day.warehouse, received_events, day.date.toordinal())


def merge_load(warehouse: Warehouse, events: DataFrame, load_id: int) -> None:
    """Upsert the daily counts for the keys in a load, rewriting only the affected partitions.

    The ledger deduplicates events. Counts are recomputed from the ledger instead of incremented,
    so a load can safely be replayed, even if the replay contains additional events.
    """
    ledger = warehouse.counted_events
    counts_table = warehouse.daily_counts
    affected_dates = ledger.admit(
        events.filter(has_required_fields() & is_click_or_impression()), load_id
    )
    key_cols = ["event_date", *USER_OFFER_KEYS]
    existing_dates = counts_table.days(affected_dates)
    ledger_df = ledger.read(affected_dates)
    existing_df = counts_table.read_days(existing_dates)
    if existing_dates:
        # Recompute every key in partitions that are new or left incomplete by an interrupted merge.
        is_stale = (F.col("load") == load_id) | ~F.col("event_date").isin(
            existing_dates
        )
        stale_keys = checkpoint(ledger_df.filter(is_stale).select(*key_cols).distinct())
        ledger_df = ledger_df.join(stale_keys, key_cols, "left_semi")
        existing_df = existing_df.join(stale_keys, key_cols, "left_anti")
    counts_table.write_days(
        existing_df.unionByName(
            ledger_df.groupBy(*key_cols).agg(*count_clicks_and_impressions())
        )
    )


def roll_ctr_window(day: ScoringDay) -> DataFrame:
    """Advance the monthly CTR window to the end of the run date, and return the changes.

    Only events that entered or left the window since the last update are aggregated. Counts for
    unclicked offers are stored too, because a later click adds those offers to the CTR table.
    The window never moves backwards: a date before the last update is a no-op.
    """
    if day.date >= utc_today():
        raise MissingInputError(
            f"{day.date} has not ended, so the roll would miss events"
        )
    counts_table = day.warehouse.window_tallies
    ctr_table = day.warehouse.window_ctr
    # The CTR table is written first, so it is ahead only if an update failed between the writes.
    if ctr_table.latest() != counts_table.latest():
        _roll_window_forward(day, ctr_table.latest())
    return _roll_window_forward(
        day, max(day.date.toordinal(), counts_table.latest() or 0)
    )


def merge_similarities(day: ScoringDay) -> DataFrame:
    """Update the current similarity table to the run date, and return the changes."""
    return day.warehouse.current_similarities.bring_to(
        similarity_table(day.tag_sets.rows),
        lambda earlier, later: F.abs(earlier["sim"] - later["sim"]) > SIM_TOLERANCE,
    )


def _roll_window_forward(day: ScoringDay, end_ordinal: int) -> DataFrame:
    """Advance the window to a date ordinal, adding new events and subtracting expired ones."""
    counts_table = day.warehouse.window_tallies
    last_ordinal = counts_table.latest()
    in_new_window = _in_window(date.fromordinal(end_ordinal))
    in_old_window = (
        F.lit(False)
        if last_ordinal is None
        else _in_window(date.fromordinal(last_ordinal))
    )
    sign = F.when(in_new_window, 1).otherwise(-1)
    deltas = (
        day.sources.read("ad_events")
        .filter(
            has_required_fields()
            & is_click_or_impression()
            & ((in_new_window & ~in_old_window) | (in_old_window & ~in_new_window))
        )
        .groupBy(*USER_OFFER_KEYS)
        .agg(
            F.sum(sign * is_click_event().cast("int")).alias("more_clicks"),
            F.sum(sign * is_impression_event().cast("int")).alias("more_impressions"),
        )
    )
    joined_df = checkpoint(deltas.join(counts_table.read(), USER_OFFER_KEYS, "left"))
    totals = {
        name: F.zeroifnull(name) + F.col(f"more_{name}") for name in COUNT_COLUMNS
    }
    changes = as_changes(
        joined_df,
        USER_OFFER_KEYS,
        _ctr_struct(*map(F.col, COUNT_COLUMNS)),
        _ctr_struct(*totals.values()),
    )
    day.warehouse.window_ctr.apply(changes, end_ordinal)
    action = F.when(F.greatest(*COUNT_COLUMNS) > 0, UPDATE).otherwise(DELETE)
    counts_table.apply(
        joined_df.withColumns(totals).withColumn("action", action), end_ordinal
    )
    return changes


def _ctr_struct(clicks: Column, impressions: Column) -> Column:
    """Return a struct of clicks, impressions and CTR, or null unless both counts are positive."""
    count_cols = clicks.alias("clicks"), impressions.alias("impressions")
    ctr = F.try_divide(clicks, impressions).alias("ctr")
    return F.when((clicks > 0) & (impressions > 0), F.struct(*count_cols, ctr))


def _in_window(run_date: date) -> Column:
    """Match events created in the run date's monthly window and received by the end of that day."""
    return event_month_range(run_date).covers("created_at") & until(
        "received_at", run_date
    )
