"""Synthetic source tables that are small enough to score by hand."""

import json
from datetime import date

from tests.support import utc

RUN_DATE = date(2024, 1, 20)
PERIOD = ("2024-01-01", "2024-01-31")


def events(
    *specs: tuple, at: str = "2024-01-15 12:00", first_id: int = 1
) -> list[tuple]:
    """Build one event per (user, campaign, offer, type) tuple, created and received at ``at``."""
    return [
        (first_id + i, *spec, utc(at), utc(at), "/") for i, spec in enumerate(specs)
    ]


def campaign(
    page_id: int, campaign_id: int, tags_by_offer: dict[int, list], **overrides: object
) -> dict:
    offers = [
        {"id": offer_id, "tags": [{"name": tag} for tag in tags]}
        for offer_id, tags in tags_by_offer.items()
    ]
    defaults = {"status": "LIVE", "from": PERIOD[0], "to": PERIOD[1], "offers": offers}
    return {"id": campaign_id, "pageId": page_id, **defaults, **overrides}


LIVE = json.dumps([campaign(1, 20, {200: ["cine"]}), campaign(2, 20, {201: ["Motor"]})])

TABLES = {
    "ad_events": events(
        # User 1 has one click on two impressions of offer 100, and no clicks on offer 101.
        *[(1, 10, 100, "impression")] * 2,
        (1, 10, 100, "click"),
        *[(1, 10, 101, "impression")] * 5,
        # User 2 has one click on one impression of offer 101.
        (2, 10, 101, "impression"),
        (2, 10, 101, "click"),
        # User 3 is active but has no impressions.
        (3, 10, 100, "close"),
    ),
    "campaign_feed": [
        (1, utc("2024-01-20 05:00"), LIVE),
        (2, utc("2024-01-21 05:00"), LIVE),
    ],
    "offer_snapshots": [
        (date(2024, 1, 10), 1, 10, 100, ["Cine"], *PERIOD),
        (date(2024, 1, 10), 1, 10, 101, ["Cine", "Fútbol"], *PERIOD),
        (date(2024, 1, 11), 1, 10, 100, ["Retagged"], *PERIOD),
        (RUN_DATE, 1, 20, 200, ["cine"], *PERIOD),
        (RUN_DATE, 2, 20, 201, ["Motor"], *PERIOD),
    ],
    "cluster_model": [
        (0, "cine", 0.5),
        (2, "cine", 1.0),
        (2, "futbol", 0.5),
        (7, "golf", 9.0),
    ],
    "serving_store": [
        ("1", "[{ 1: { 10: [ {100: 0.500000} ] } } ]", None),
        ("lapsed", "x", utc("2024-01-20 06:00")),
        ("alive", "y", utc("2024-01-20 06:00:01")),
    ],
}
