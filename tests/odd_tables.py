"""Small test tables with a high density of edge cases.

All data is synthetic, and the malformed messages and lines are intentional.
Low-cardinality values and timestamps on window boundaries make ties, duplicates
and gaps exactly at a threshold common.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from tests.builders import timestamp_at

PRODUCTS = [
    *["p1"] * 6,
    *[
        "p2",
        "p3",
        "p4",
        "p5",
        "p6",
        "twice",
        "blank",
        "bare",
        "P1",
        " p1",
        "p1,p2",
        " p2 , p2,,",
    ],
    *["", None, "é", "é", "～", "\U0001f3ab", 'a"b\\c'],
]
GENRES = [("7", "Jazz")] * 4 + [
    ("7", "jazz "),
    ("8", "Jazz"),
    (None, None),
    ("", ""),
    ("9", None),
]
VISITORS = ["crawler"] * 5 + ["v1", "v2", "v3", "v4", "V1", "u1", " ", "", None]
USERS = [None] * 30 + ["", "u1", "u2", "v2", "U1"]
PAGES = ["home", "cart", "a\n", ""]
EVENT_NAMES = ["productView"] * 3 + ["addToCart", "purchase", "Purchase", None]
REFERERS = [
    None,
    "",
    "no url",
    "https://www.tickets.example/genre/7/",
    "HTTP://Me:pw@WWW.Search.Example:8080/a@b?genreId=12#x",
    "https://bücher.example?from=/genre/5/",
    "https://ÄB.example:/ x",
    "http://[::1]:80",
    "ftp://files.example/genre/3",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"ping",
    b"\x1f\x8b\x08\xff",
    b'[{"events":[]}]',
    b'{"events":[{"properties":{"core:productView":"1","products":"p1"}}]',
    b'{"events":[{"properties":{"core:productView":"1","products":"p1"}}]}{}',
    b'{"events":[{"properties":{"core:productView":"1","products":"p1"}},5]}',
    b'{"events":[{"properties":{"core:productView":"1","products":"p1"}}],"context":""}',
]
LOOKUP_LINES = [
    *[
        "p1,Hall",
        "p2,Hall,gate 4",
        "p3,Hall",
        "p4,Hall",
        "p2,Arena",
        "p5,",
        "p5,Arena",
        "p6,,Hall",
    ],
    *[
        "twice,Park",
        "twice,Park",
        "blank, ",
        "bare",
        ",Nowhere",
        "",
        '"p1","Hall"',
        " p1,Dome\r",
    ],
    *["é,Bühne", "～,Hall", "\U0001f3ab,Hall", 'a"b\\c,"Park, East"'],
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of every table, keyed by table name."""
    rng = Random(seed)
    snapshot_times = [timestamp_at(1800), timestamp_at(3607.5), timestamp_at(12_000)]
    return {
        "tracking_messages": _generate_messages(rng),
        "envelope_history": _generate_history(rng),
        "location_lines": list(enumerate(LOOKUP_LINES)),
        "location_editions": [
            (snapshot_time, line_number, line)
            for snapshot_time in snapshot_times
            for line_number, line in enumerate(
                rng.sample([*LOOKUP_LINES, "p1,Moved", "P1,New"], 13)
            )
        ],
        "archive_lines": _generate_archive(rng),
        "visitor_labels": [
            ("crawler", True, timestamp_at(-2e6)),
            ("v1", False, timestamp_at(-2e6)),
            ("v2", None, timestamp_at(-2e6)),
            ("", True, timestamp_at(0)),
            ("nobody", True, timestamp_at(0)),
        ],
        "erasure_requests": [
            (n, u, timestamp_at(0)) for n, u in enumerate(["u1", "u1", "", None, " u2"])
        ],
        "person_records": [
            (1, 2, "Ada, Jr.", 36, None),
            (2, 2, "Ada, Jr.", 36, None),
            (3, -1, "Line\r\nBreak", -4, ""),
            (4, 7, None, None, None),
            (5, 7, ' "Zoë" ', 200, "x\n"),
        ],
    }


def _random_boundary_time(rng: Random, num_windows: int, window_seconds: int) -> float:
    """Return a random time, in seconds, at or near a multiple of ``window_seconds``."""
    return rng.randrange(num_windows) * window_seconds + rng.choice(
        [0, 0, 0, -1e-6, 1e-6, 10, 59.5]
    )


def _generate_envelope(rng: Random, seconds: float) -> dict:
    millis = int(timestamp_at(seconds).timestamp() * 1000)
    timestamps = [
        str(millis - lag) for lag in (0, 600_000, 600_001, -5, 40_000_000_000)
    ]
    timestamps += [None, "junk", str(millis // 1000), f"{millis}\n"]

    def generate_event() -> dict | None:
        genre_id, genre = rng.choice(GENRES)
        properties = {
            "core:productView": rng.choice(["1"] * 8 + ["0", "true", " 1", "01", None]),
            "products": rng.choice(PRODUCTS),
            "genreId": genre_id,
            "genre": genre,
            "category": rng.choice(["Music", "Music", "Sport", "", None]),
            "subCategory": rng.choice(["Club", "Open air", "", None]),
            rng.choice(["pageName"] * 5 + ["pagename"]): rng.choice(PAGES),
        }
        event = {
            "name": rng.choice(EVENT_NAMES),
            "properties": rng.choice([properties] * 20 + [None, {}]),
            "timestamp": rng.choice(timestamps),
        }
        return rng.choice([event] * 20 + [None])

    context = {
        "visitorId": rng.choice(VISITORS),
        "userId": rng.choice(USERS),
        "ipaddress": rng.choice(["192.0.2.1"] * 5 + ["192.0.2.1, 192.0.2.2", "", None]),
        "referer": rng.choice(REFERERS),
        "userAgent": rng.choice(["Glide/1.0 (DeskOS 10; x64)", "", None]),
        "serverTimestamp": rng.choice(timestamps),
    }
    events = [generate_event() for _ in range(rng.choice([0, 1, 2, 3, 6, 14]))]
    return {
        "account": rng.choice(["web"] * 5 + ["", None]),
        "events": rng.choice([events] * 20 + [None]),
        "context": rng.choice([context] * 20 + [None, {}]),
    }


def _generate_messages(rng: Random) -> list[tuple]:
    rows = []
    offsets = {0: -70, 1: 2**40}
    for index in range(260):
        seconds = _random_boundary_time(rng, 16, 600) + rng.choice([0, 0, 0, 16_200])
        value = json.dumps(
            _generate_envelope(rng, seconds), indent=rng.choice([None, 1])
        ).encode()
        if index < len(MALFORMED_PAYLOADS):
            value = MALFORMED_PAYLOADS[index]
        for delay in rng.choice([[0]] * 6 + [[0, 0], [0, 600, 1200, 1800.000001]]):
            partition = rng.choice([0, 1])
            offsets[partition] += rng.choice([1] * 8 + [2, 64])
            key = rng.choice([None, b"", "vé".encode()])
            arrived_at = timestamp_at(seconds) + timedelta(seconds=delay)
            row = (partition, offsets[partition], arrived_at, key, value)
            rows += [row] * rng.choice([1] * 9 + [3])
    rows += [
        (2, 0, timestamp_at(-4000), None, b"first"),
        (3, 0, timestamp_at(28_000), None, b"last"),
    ]
    rng.shuffle(rows)
    return rows


def _generate_history(rng: Random) -> list[tuple]:
    rows = []
    for envelope_id in rng.sample(range(-50, 5000), 400):
        days_back = rng.choice([1, 2, 8, 9, 22, 29, 30])
        seconds = _random_boundary_time(rng, 6, 1800) - days_back * 86_400
        rows.append(
            (
                envelope_id,
                timestamp_at(seconds),
                *_generate_envelope(rng, seconds).values(),
            )
        )
    return rows


def _generate_archive(rng: Random) -> list[tuple]:
    lines = [
        "",
        "",
        "  ",
        "{}",
        "[{}]",
        "null",
        '{"userId":"u2"',
        '{"userId":"u2"}{"userId":"u1"}',
    ]
    for _ in range(80):
        genre_id, genre = rng.choice(GENRES)
        record = {
            "coreProductView": rng.choice(["1", "1", "1", 1, "0", True]),
            "serverTimestamp": rng.choice(
                [1740000000000, -1, "17", 1.5, 2**63, None, [1]]
            ),
            "products": rng.choice([*PRODUCTS, 12]),
            "genreId": genre_id,
            "genre": genre,
            "visitorId": rng.choice(VISITORS),
            "userId": rng.choice(USERS[-8:]),
            "unknown": {"a": 1},
        }
        lines += [json.dumps(record)] * rng.choice([1, 1, 2, 5])
    line_ids = rng.sample(range(1000), len(lines))
    days = ["20250217", "20250218", "020"]
    return [(line_id, rng.choice(days), line) for line_id, line in zip(line_ids, lines)]
