"""Maintain the latest state of each offer from the stream of campaign responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.functions.ids import CONTENT_KEYS
from offerscore.operators import feed
from offerscore.plans.day import ScoringDay
from offerscore.primitives.staging import checkpoint
from offerscore.sources.versioned import KeyedTable
from offerscore.sources.warehouse import CONTENT_SCHEMA
from offerscore.streaming.job import StreamingJob

STATE_COLUMNS = ["status", "offer_tags", "valid_from", "valid_to"]
# Sort keys that determine an offer's latest record, in order of precedence.
RECENCY_COLUMNS = ["fetched_at", "response_id", "campaign_position", "offer_position"]
SCHEMA = (
    f"{CONTENT_SCHEMA}, status string, offer_tags array<string>, valid_from string,"
    " valid_to string, fetched_at timestamp, response_id bigint, campaign_position int,"
    " offer_position int"
)


class CatalogUpsert(StreamingJob):
    """Upserts each offer's latest record. Late-arriving responses never overwrite newer ones."""

    name = "catalog_upsert"
    source = "campaign_feed"

    def __init__(self, day: ScoringDay):
        super().__init__(day)
        self.offers = KeyedTable(self.folder / "offers", SCHEMA, CONTENT_KEYS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        responses = checkpoint(feed.parse_responses(batch_df))
        self.set_aside(feed.get_rejected_records(responses), batch_id)

        latest = (
            feed.get_valid_offers(responses)
            .groupBy(*CONTENT_KEYS)
            .agg(F.max(F.struct(*RECENCY_COLUMNS, *STATE_COLUMNS)).alias("listing"))
            .select(*CONTENT_KEYS, "listing.*")
        )
        recency = F.struct(*RECENCY_COLUMNS)
        existing = self.offers.read(before=batch_id).select(
            *CONTENT_KEYS, recency.alias("stored")
        )
        is_newer = F.isnull("stored") | (recency > F.col("stored"))
        self.offers.upsert(
            latest.join(existing, CONTENT_KEYS, "left").filter(is_newer), batch_id
        )

    def read(self) -> DataFrame:
        return self.offers.read().select(*CONTENT_KEYS, *STATE_COLUMNS, "fetched_at")
