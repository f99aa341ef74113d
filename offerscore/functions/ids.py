"""Key columns and id helpers.

An *offer* is keyed by campaign id and offer id. A *content* is an offer on a page.
Events reference offers; catalogs and scores reference contents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFER_KEYS = ["campaign_id", "offer_id"]
CONTENT_KEYS = ["page_id", *OFFER_KEYS]
USER_OFFER_KEYS = ["user_id", *OFFER_KEYS]

SEPARATOR = "_"


def content_id() -> Column:
    """Build the composite ``page_campaign_offer`` id, or null if any component is null."""
    return F.expr(f" || '{SEPARATOR}' || ".join(CONTENT_KEYS)).alias("content_id")


def parse_content_id(id_col: Column | str) -> list[Column]:
    """Split a content id into numeric page, campaign and offer ids."""
    parts = F.split(id_col, SEPARATOR)
    return [
        parts[index].cast("long").alias(name) for index, name in enumerate(CONTENT_KEYS)
    ]


def fingerprint(*cols: Column | str) -> Column:
    """Compute a 128-bit hash, giving equal values the same compact key without a shuffle."""
    hashes = [F.hex(F.xxhash64(F.lit(seed), *cols)) for seed in (1, 2)]
    return F.unhex(F.concat(*hashes))
