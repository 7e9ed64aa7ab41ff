"""A small forum full of ties, repeats, nulls and damage. All of it is made up for the tests."""

import json
import random
from datetime import datetime
from pathlib import Path

from tests.support import LEXICON, at, epoch, message, write_tables

COMMUNITIES = ["OstravalePolitics", "Ostravalepolitics", "tax_porch", "007"]
AUTHORS = ["ana", "Ana", "bo", "émile", "zed", "😀", "", "None", None]
MODIFIERS = {"not": -50, "very": 130, "utterly": 400, "bad": 50}
TERMS = ["tax", "syntax", "a", "very good", "😀", "(", "never used"]

_WORDS = [
    *LEXICON,
    *MODIFIERS,
    "Velmor",
    "DRASK",
    "velmorton",
    "velmordrask",
    "syntax",
    "economy",
]
_WORDS += [
    "bad",
    "awful",
    "SCHÖN",
    "выборы",
    "rent",
    "2024",
    "😀",
    '"',
    "\\",
    "good's",
    "(good)",
]
_SEPARATORS = [" ", " ", " ", "\n", "-", "\u00a0", "3"]
_BLANK_TEXTS = [None, "", " \t\n", "\u3000\u00a0", "\u200b", "!!!"]
_INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-11-05T10:00:00",
    "2024-11-05 10:00:00 ",
    "",
    None,
]
_BOUNDARY_TIMESTAMPS = [
    "2024-01-01 00:00:00",
    "2024-01-01 00:00:01",
    "2024-11-05 00:00:00",
]
_INVALID_INTEGERS = ["12", 3.5, True, 2**31, None, [1], {"n": 1}, ""]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b'[{"id":"p1"}]',
    b'{"id":"p1"',
    b'{"id":"p1"} x',
]
_MALFORMED_PAYLOADS += [b'{"id":"\xff"}', b"{'id':'p1'}", b"{}", b'{"ID":"p1"}']


def write_edge_case_forum(
    output_dir: Path, parts: int | None = None, seed: int = 7
) -> str:
    """Generate all forum tables and write them to `output_dir`. See `write_tables`."""
    rng = random.Random(seed)
    titles = [_text(rng) for _ in range(60)]
    posts = {f"p{i}": (rng.choice(titles), _random_timestamp(rng)) for i in range(150)}
    post_topics = [
        f"posts_{candidate}_{community}"
        for candidate in ("velmor", "drask")
        for community in COMMUNITIES
    ]
    post_topics += [
        "posts_velmor",
        "posts_other_007",
        *["posts_drask_OstravalePolitics"] * 4,
    ]
    feed_topics = ["candidate", "policy", "raw"]
    end_times = [None, at(), at(seconds=-1), at(microseconds=1500)]
    listings = [
        _random_listing(rng, posts, run_id=i % 12, minute=i) for i in range(400)
    ]
    race_titles = [
        "Nurses good",
        "nurses, TENANTS bad",
        "tenants plain",
        "teachers good",
    ] * 3
    listings += [
        {**listings[n], "id": f"race{n}", "title": title}
        for n, title in enumerate(race_titles)
    ]
    return write_tables(
        output_dir,
        parts,
        post_listings=listings + listings[:30],
        fetch_runs=[
            *((run_id, "007", at(), rng.choice(end_times)) for run_id in range(2, 15)),
            *(
                (n, "tax_porch", at(hours=n // 2, days=n // 40), at())
                for n in range(20, 50)
            ),
        ],
        post_messages=[
            _random_message(rng, post_topics, _random_post(rng, posts))
            for _ in range(600)
        ],
        feed_messages=[
            _random_message(rng, feed_topics, _random_post(rng, posts))
            for _ in range(120)
        ],
        comment_messages=[
            _random_message(rng, ["comments"], _random_comment(rng, posts))
            for _ in range(300)
        ],
        offset_commits=[
            (
                n,
                rng.choice("ab"),
                rng.choice(feed_topics),
                rng.randrange(4),
                rng.randrange(9),
                at(),
            )
            for n in range(12)
        ],
        title_ratings=[
            (
                n,
                f"p{rng.randrange(160)}",
                rng.randrange(5),
                rng.choice([-1, 0, 1, None]),
                at(),
            )
            for n in range(300)
        ],
        lexicon=[*LEXICON.items(), ("very good", 9000)],
        lexicon_next=[*{**LEXICON, "good": 5001, "bad": 0}.items(), ("not", -1000)],
        word_modifiers=MODIFIERS.items(),
        communities=[
            ("OstravalePolitics", "states"),
            ("007", "policy"),
            ("tax_porch", None),
            ("Unused", "news"),
        ],
        watch_terms=[(term,) for term in TERMS],
    )


def _maybe_edge_case(rng: random.Random, edge_cases: list, default: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _text(rng: random.Random) -> str | None:
    words = rng.choices(_WORDS, k=rng.randint(1, 10))
    return _maybe_edge_case(
        rng, _BLANK_TEXTS, "".join(word + rng.choice(_SEPARATORS) for word in words)
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample from a small set of timestamps spaced at or just beyond the jobs' time thresholds."""
    seconds = rng.choice([0, 0.5, 600, 601, 1800, 3600, 3601, 5402])
    return at(
        days=rng.choice([-92, -40, -25, -10, -1, 0, 4, 4, 5, 17, 18, 31]),
        seconds=seconds,
    )


def _random_listing(rng: random.Random, posts: dict, run_id: int, minute: int) -> dict:
    post_id = rng.choice(list(posts))
    title, created_at = posts[post_id]
    return {
        "id": post_id,
        "run_id": run_id,
        "community": rng.choice(COMMUNITIES),
        "fetched_at": at(days=32, minutes=minute // 12),
        "title": _maybe_edge_case(rng, _BLANK_TEXTS, title),
        "selftext": _text(rng),
        "created_utc": epoch(created_at),
        "author": rng.choice(AUTHORS),
        "score": rng.choice([None, -(2**31), -3, 0, 7, 2**31 - 1]),
        "num_comments": rng.choice([None, -1, 0, 2, 2, 2**31 - 1]),
    }


def _random_post(rng: random.Random, posts: dict) -> dict:
    post_id = rng.choice(list(posts))
    title, created_at = posts[post_id]
    return {
        "id": _maybe_edge_case(rng, [None, ""], post_id),
        "title": _maybe_edge_case(rng, _BLANK_TEXTS, title),
        "selftext": _text(rng),
        "timestamp": _maybe_edge_case(
            rng,
            _INVALID_TIMESTAMPS + _BOUNDARY_TIMESTAMPS,
            f"{created_at:%Y-%m-%d %H:%M:%S}",
        ),
        "created_utc": _maybe_edge_case(
            rng, [None, "1730000000", 1730000000], epoch(created_at)
        ),
        "author": rng.choice(AUTHORS),
        "score": _maybe_edge_case(rng, _INVALID_INTEGERS, rng.randint(-3, 9)),
        "num_comments": _maybe_edge_case(
            rng, _INVALID_INTEGERS, rng.choice([-1, 0, 2, 2, 2**31 - 1])
        ),
        "month_key": _maybe_edge_case(rng, [None, "", "soon"], f"{created_at:%Y-%m}"),
        "candidate_key": rng.choice(["velmor", "drask", "Drask", "", None]),
        "policy_key": rng.choice(["tax", "", None]),
        "sentiment": rng.choice([0.25, -1, "0.5", None]),
    }


def _random_comment(rng: random.Random, posts: dict) -> dict:
    post_id = rng.choice(list(posts)[:12])
    delay_seconds = rng.choice([-1, 0, 1800, 3600, 3601])
    return {
        "id": _maybe_edge_case(rng, [None], f"c{rng.randrange(150)}"),
        "post_id": _maybe_edge_case(rng, [None, "unlisted"], post_id),
        "parent_id": rng.choice(
            [None, f"c{rng.randrange(150)}", f"c{rng.randrange(20)}"]
        ),
        "title": posts[post_id][0],
        "text": _text(rng),
        "author": rng.choice(AUTHORS),
        "created_utc": _maybe_edge_case(
            rng, [None, "now"], epoch(posts[post_id][1]) + delay_seconds
        ),
    }


def _random_message(rng: random.Random, topics: list[str], payload: dict) -> dict:
    fields = {name: value for name, value in payload.items() if rng.random() > 0.03}
    encoded = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
    return message(
        _maybe_edge_case(rng, _MALFORMED_PAYLOADS, encoded),
        rng.choice(topics),
        partition_no=rng.randrange(2),
        offset_no=rng.randrange(8),
        appended_at=_random_timestamp(rng),
        msg_key=rng.choice([None, b"velmor", b"drask", b"\xff"]),
    )
