"""Parsing and validation of the campaign service's JSON responses into offer rows.

A response is an array of campaigns, a campaign lists offers, and an offer lists tags. Errors are
isolated: an invalid offer does not invalidate its campaign, nor an invalid campaign its response.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.functions.columns import all_not_null
from offerscore.functions.dates import utc_day
from offerscore.functions.ids import CONTENT_KEYS
from offerscore.primitives.staging import repartition_small_scan
from offerscore.session import bind_to_session, with_settings

# Leaf fields are variants so that JSON type mismatches are detected rather than coerced.
PAYLOAD_SCHEMA = """
    array<struct<
        id: variant, pageId: variant, status: variant, `from`: variant, `to`: variant,
        offers: array<struct<id: variant, tags: array<struct<name: variant>>>>
    >>
"""
# The statuses under which a campaign can be shown.
SERVABLE_STATUSES = ("LIVE", "PAUSED", "SCHEDULED")
REQUIRED_CAMPAIGN_FIELDS = ("page_id", "campaign_id", "valid_from", "valid_to")
VERDICT_OK = "ok"
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
# The parts of a response that can be rejected independently.
PARTS = ("payload", "campaign", "offer")


def parse_responses(feed: DataFrame) -> DataFrame:
    """Parse the feed into one row per response with its ``verdict`` and typed ``campaigns``.

    The verdict is 'missing', 'malformed', 'not_array' or 'ok'. Fields that are absent, null or
    of the wrong type become null. Only unparseable responses keep their ``payload``.
    """
    # The parser stops after the first value. To detect trailing text, wrap the payload in an
    # array that ends with its hash as a sentinel.
    sentinel = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    payloads = with_settings(
        repartition_small_scan(feed, "response_id"), ALLOW_DUPLICATE_KEYS_CONF
    )
    parsed = payloads.withColumn("document", F.try_parse_json(wrapped))
    documents = bind_to_session(parsed, feed.sparkSession)

    is_well_formed = F.try_variant_get("document", "$[1]", "bigint").eqNullSafe(
        sentinel
    )
    extracted = documents.withColumns(
        {
            "well_formed": is_well_formed,
            "raw": F.when(
                is_well_formed, F.try_variant_get("document", "$[0]", PAYLOAD_SCHEMA)
            ),
        }
    )
    verdict = (
        F.when(F.isnull("payload"), "missing")
        .when(~F.col("well_formed"), "malformed")
        .when(F.isnull("raw"), "not_array")
        .otherwise(VERDICT_OK)
    )
    return extracted.select(
        "response_id",
        "fetched_at",
        verdict.alias("verdict"),
        F.when(F.isnull("raw"), F.col("payload")).alias("payload"),
        F.transform("raw", _parse_campaign).alias("campaigns"),
    )


def parse_offers(responses: DataFrame) -> DataFrame:
    """Return one row per offer, valid or not, with its campaign and position in the response."""
    offers = _explode_offers(responses).filter(F.isnotnull("offer_position"))
    return offers.select(
        "response_id",
        "fetched_at",
        "campaign_position",
        "offer_position",
        *CONTENT_KEYS,
        "status",
        "offer_tags",
        "valid_from",
        "valid_to",
    )


def get_valid_offers(responses: DataFrame) -> DataFrame:
    """Return offers that have an id and whose campaign has a page, an id and both dates."""
    return parse_offers(responses).filter(
        all_not_null(*REQUIRED_CAMPAIGN_FIELDS, "offer_id")
    )


def build_live_snapshots(responses: DataFrame) -> DataFrame:
    """Return the offers that were live on the UTC date their response was fetched.

    Only the date part of a campaign's start and end is used, compared as a string.
    """
    day = F.col("snapshot_date").cast("string")
    in_period = day.between(
        F.substring("valid_from", 1, 10), F.substring("valid_to", 1, 10)
    )
    return (
        get_valid_offers(responses)
        .withColumn("snapshot_date", utc_day("fetched_at"))
        .filter(F.col("status").isin(*SERVABLE_STATUSES) & in_period)
        .select("snapshot_date", *CONTENT_KEYS, "offer_tags", "valid_from", "valid_to")
    )


def get_rejected_records(responses: DataFrame) -> DataFrame:
    """Return each rejected ``part`` (payload, campaign or offer) with the reason and its text."""
    verdict = F.col("verdict")
    missing_fields = F.concat_ws(
        ", ", *[F.when(F.isnull(name), name) for name in REQUIRED_CAMPAIGN_FIELDS]
    )
    rejections = F.array(
        F.when(
            verdict != VERDICT_OK,
            _rejection_struct("payload", verdict, F.col("payload")),
        ),
        # A campaign has one row per offer here; report it only on the first to avoid duplicates.
        F.when(
            F.isnotnull("campaign_position")
            & (F.coalesce("offer_position", F.lit(0)) == 0)
            & ~all_not_null(*REQUIRED_CAMPAIGN_FIELDS),
            _rejection_struct(
                "campaign",
                F.concat(F.lit("no "), missing_fields),
                F.to_json("campaign"),
            ),
        ),
        F.when(
            F.isnotnull("offer_position") & F.isnull("offer_id"),
            _rejection_struct("offer", F.lit("no offer_id"), F.to_json("offer")),
        ),
    )
    location_cols = ["response_id", "fetched_at", "campaign_position", "offer_position"]
    return (
        _explode_offers(responses)
        .select(
            utc_day("fetched_at").alias("fetched_date"),
            *location_cols,
            F.inline(rejections),
        )
        .filter(F.isnotnull("part"))
        .withColumn(
            "offer_position", F.when(F.col("part") == "offer", F.col("offer_position"))
        )
    )


def build_validation_report(responses: DataFrame) -> DataFrame:
    """Report each response's verdict and, if it parsed, its campaign and offer quality counts."""

    def count_where(
        array_col: Column | str, condition: Callable[[Column], Column]
    ) -> Column:
        return F.array_size(F.filter(array_col, condition))

    def is_incomplete(campaign: Column) -> Column:
        return reduce(
            operator.or_, [campaign[name].isNull() for name in REQUIRED_CAMPAIGN_FIELDS]
        )

    def is_untagged(offer: Column) -> Column:
        return F.forall(offer["offer_tags"], F.isnull)

    offers = F.flatten("campaigns.offers")
    return responses.select(
        "response_id",
        "verdict",
        F.array_size("campaigns").cast("long").alias("campaigns"),
        count_where("campaigns", is_incomplete).cast("long").alias("bad_campaigns"),
        F.array_size(offers).cast("long").alias("offers"),
        count_where(offers["offer_id"], F.isnull).cast("long").alias("bad_offers"),
        count_where(offers, is_untagged).cast("long").alias("untagged_offers"),
    )


def _rejection_struct(part: str, reason: Column, text: Column) -> Column:
    return F.struct(
        F.lit(part).alias("part"), reason.alias("reason"), text.alias("text")
    )


def _explode_offers(responses: DataFrame) -> DataFrame:
    # Outer explodes keep the optimizer from adding filters that would parse each payload again.
    campaigns = F.posexplode_outer("campaigns").alias("campaign_position", "campaign")
    offers = F.posexplode_outer("offers").alias("offer_position", "offer")
    per_campaign = responses.select("*", campaigns).select("*", "campaign.*")
    return per_campaign.select("*", offers).select("*", "offer.*")


def _parse_campaign(campaign: Column) -> Column:
    return F.struct(
        _cast_if_type(campaign["pageId"], "BIGINT").alias("page_id"),
        _cast_if_type(campaign["id"], "BIGINT").alias("campaign_id"),
        _cast_if_type(campaign["status"], "STRING").alias("status"),
        _cast_if_type(campaign["from"], "STRING").alias("valid_from"),
        _cast_if_type(campaign["to"], "STRING").alias("valid_to"),
        F.coalesce(F.transform(campaign["offers"], _parse_offer), F.array()).alias(
            "offers"
        ),
    )


def _parse_offer(offer: Column) -> Column:
    names = F.transform(offer["tags"], lambda tag: _cast_if_type(tag["name"], "STRING"))
    # Stored snapshots list an offer's tags in reverse order.
    tags = F.coalesce(F.reverse(names), F.array())
    return F.struct(
        _cast_if_type(offer["id"], "BIGINT").alias("offer_id"), tags.alias("offer_tags")
    )


def _cast_if_type(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type`` if it holds that type; otherwise return null."""
    return F.when(F.schema_of_variant(value) == data_type, value.try_cast(data_type))
