"""Small source tables covering nulls, ties, duplicates, boundary values and malformed records.

All data is synthetic, including the corrupted payloads and serving store entries.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.example import PERIOD, campaign
from tests.support import utc

MAX_BIGINT = 2**63 - 1
SHARED_USER = 7
TAGS = [
    *["Fútbol", "FUTBOL", "fútbol sala", "España", "Cine", "cine ", "Motor", "Viajes"],
    *["", "a.b`c", "user id", "Café, té", "Café", "🎬", "Ａ", "tab\there", None],
]
OFFERS = [
    (campaign_id, offer_id)
    for campaign_id in (3, 30, 4)
    for offer_id in (5, 50, 6, MAX_BIGINT)
]
EVENT_TYPES = (
    ["impression"] * 12 + ["click"] * 2 + ["close", "Click", " impression ", "", None]
)
AT_ONCE = timedelta(0)
MICRO = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(days=1)
# Window boundaries: many events fall on or just before midnight on these dates.
BOUNDARY_DATES = "2023-12-14 2023-12-20 2023-12-21 2024-01-20 2024-01-21 2024-01-28 1970-01-01".split()


def build_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "ad_events": _make_events(rng),
        "campaign_feed": _make_responses(rng),
        "offer_snapshots": _make_snapshots(rng),
        "cluster_model": _make_model(rng),
        "serving_store": _make_store_entries(),
    }


def _make_events(rng: Random) -> list[tuple]:
    users = [None, -4, 0, MAX_BIGINT, *range(8, 44)] + [SHARED_USER] * 20
    offers = [*OFFERS, (99, 1), (None, 5), (3, None), (8, 80)]
    boundary_times = [
        utc(day) + offset for day in BOUNDARY_DATES for offset in (-MICRO, AT_ONCE)
    ]
    click_delays = [AT_ONCE, MICRO, HALF_HOUR, HALF_HOUR + MICRO]
    events = [(SHARED_USER, *OFFERS[0], "click", None)]
    for _ in range(450):
        user_offer_key = rng.choice(users), *rng.choice(offers)
        random_time = utc("2023-12-12") + timedelta(minutes=rng.randrange(47 * 1440))
        created_at = rng.choice(boundary_times) if rng.random() < 0.3 else random_time
        if created_at >= utc("2024-01-21") and rng.random() < 0.2:
            user_offer_key = rng.choice([100, 101, 102]), *user_offer_key[1:]
        events += [
            (*user_offer_key, rng.choice(EVENT_TYPES), created_at)
            for _ in range(rng.randint(1, 3))
        ]
        for delay in rng.sample(click_delays, rng.choice([0, 0, 1, 2])):
            events.append((*user_offer_key, "click", created_at + delay))
    rng.shuffle(events)

    arrival_delays = [timedelta(seconds=1)] * 10 + [-MICRO, DAY, DAY + MICRO, 6 * DAY]
    rows = []
    for event_id, event in enumerate(events, start=-5):
        received_at = (event[-1] or boundary_times[0]) + rng.choice(arrival_delays)
        rows.append((event_id, *event, received_at, rng.choice(["/", None])))
    return (
        rows
        + rng.sample(rows, 60)
        + [next(row for row in rows if None not in row)] * 40
    )


def _make_snapshots(rng: Random) -> list[tuple]:
    days = [
        date(2023, 12, 10) + DAY * offset
        for offset in range(43)
        if offset not in (17, 30)
    ]
    content_keys = [
        (page_id, *offer) for offer in OFFERS for page_id in rng.sample([3, 30, 4], 2)
    ]
    rows = [(date(2024, 1, 20), 4, 8, 80, ["Cine", "Novedad"], None, None)]
    for content_key in content_keys:
        tags = _make_tag_list(rng)
        for day in days[rng.choice([0, 0, 10, 25]) : rng.choice([11, 41, 43, 43, 43])]:
            tags = _make_tag_list(rng) if rng.random() < 0.1 else tags
            tag_lists = rng.choice(
                [[tags]] * 6 + [[], [tags, tags], [tags, _make_tag_list(rng)]]
            )
            rows += [(day, *content_key, tag_list, *PERIOD) for tag_list in tag_lists]
    tied_tag_lists = [["Motor"], [None, "Motor"], [None, "Motor", "Cine"], ["Cine"]]
    rows += [
        (date(2023, 12, 20), 9, *OFFERS[0], tag_list, *PERIOD)
        for tag_list in tied_tag_lists
    ]
    rng.shuffle(rows)
    return rows


def _make_tag_list(rng: Random) -> list | None:
    if rng.random() < 0.08:
        return None
    return rng.choices(TAGS, k=rng.choice([0, 1, 2, 3, 3, 5]))


def _make_responses(rng: Random) -> list[tuple]:
    overrides = [
        *[
            {"status": status}
            for status in ("PAUSED", "SCHEDULED", "ENDED", "live", None, 1)
        ],
        *[
            {field: value}
            for field in ("id", "pageId")
            for value in (None, "3", 3.5, 2**63)
        ],
        *[
            {"from": "2024-01-24T23:00:00-05:00"},
            {"to": "2024-01-22T00:00:00Z"},
            {"to": 20240131},
        ],
        *[
            {"offers": offers}
            for offers in (None, [], "[]", {"id": 1}, [None, 4, {"id": "5"}])
        ],
        {
            "offers": [
                {"id": 5, "tags": [None, {}, {"name": 1}, {"name": "Cine"}]},
                {"id": 6},
            ]
        },
        {"offers": [{"tags": [{"name": "Only here"}]}], "budget": {"unknown": [1.5]}},
    ]
    edge_case_payloads = [
        None,
        "",
        "[]",
        "<html>",
        '{"error": 503}',
        "null",
        '[{"id": 3, "pageId"',
        "[] []",
    ]
    payloads = list(edge_case_payloads)
    for override in overrides * 2:
        campaigns = [
            campaign(
                rng.choice([3, 30, 4]),
                rng.choice(
                    [3, 30, 4, 1000 + rng.randrange(40), 1000 + rng.randrange(40)]
                ),
                {
                    rng.choice([5, 50, 6, MAX_BIGINT]): _make_tag_list(rng) or []
                    for _ in range(2)
                },
                **fields,
            )
            for fields in (override, {})
        ]
        payloads.append(
            json.dumps(campaigns * rng.randint(1, 2), indent=rng.choice([None, 1]))
        )
    cold_start_campaigns = [
        campaign(3, 99, {1: ["Cine", "Motor"]}),
        campaign(4, 8, {80: ["Fútbol"]}),
    ]
    payloads.append(json.dumps(cold_start_campaigns))
    fetch_times = [
        "2024-01-21",
        "2024-01-21 23:59:59.999999",
        "2024-01-22",
        "2024-01-24",
        "2024-01-25",
    ]
    return [
        (response_id, utc(rng.choice(fetch_times)), payload)
        for response_id, payload in enumerate(payloads)
    ]


def _make_model(rng: Random) -> list[tuple]:
    tags = [
        "futbol",
        "cine",
        "españa",
        "motor",
        "",
        "a.b`c",
        "user_id",
        "🎬",
        "retired",
        "Cine",
    ]
    rows = [
        (cluster, tag, rng.random())
        for cluster in (-1, 2, 2**40)
        for tag in rng.sample(tags, 5)
    ]
    duplicate_centroid = [
        (5, tag, weight) for cluster, tag, weight in rows if cluster == 2
    ]
    return [*rows, *duplicate_centroid, (3, "cine", 0.0), (9, "retired", 50.0)]


def _make_store_entries() -> list[tuple]:
    valid_value = (
        "[{ 3: { 3: [ {5: 1.5},{50: 3.5E-4},{5: 2.0E7} ],4: [ {6: 0.0} ] },"
        "0: { 0: [ {0: 00.10} ] } } ]"
    )
    keys = [
        "7",
        "8",
        "0",
        "500",
        str(MAX_BIGINT),
        str(MAX_BIGINT + 1),
        "-4",
        "09",
        "x:1",
    ]
    entries = {
        **dict.fromkeys(keys, valid_value),
        "10": valid_value[:-2],
        "11": valid_value + "\n",
        "12": valid_value.replace("1.5", "1"),
        "13": valid_value.replace("{50:", f"{{{MAX_BIGINT + 1}:"),
        "14": valid_value.replace("{50:", f"{{{MAX_BIGINT}:"),
        "15": valid_value.replace("},{", "}, {"),
        "16": "[{ 77: { 77: [ {77: 0.5} ] } } ]",
        "17": "",
    }
    publish_time = utc("2024-01-20 06:00")
    expiries = [
        None,
        publish_time,
        publish_time + MICRO,
        publish_time + 2 * DAY,
        publish_time - DAY,
    ]
    return [(*entry, expiries[i % 5]) for i, entry in enumerate(entries.items())]
