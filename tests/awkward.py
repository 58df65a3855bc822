"""A small synthetic catalogue of edge cases. All names, texts and data defects are fictional."""

import math
import random
from datetime import timedelta

from gamekin.sources.catalogue import SCHEMAS
from tests.support import parse_utc_timestamp

CHANNELS = ["Desktop", "Mobile", "Desktop,Mobile"] * 6 + [
    "Mobile App",
    "Desktop ",
    "desktop",
    "Retail",
    "",
    None,
]
CLASSES = (
    ["Slots"] * 8 + ["Table games"] * 4 + ["Bingo", "Table  games", "slots", "", None]
)
PROVIDERS = [
    "Nyx",
    "NyxCasino",
    "Big Studio",
    "Big Studio",
    "null",
    "",
    None,
    "Ünï",
    "\U0001f3b0",
]
PROVIDERS += [f"Maker{number}" for number in range(5)]
MARKER_TAGS = [
    "Massive Symbols",
    "Cascade",
    "Colossal Reels",
    "Reel control",
    "Minigame",
]
EDGE_CASE_TAGS = [
    None,
    "",
    " ",
    "cascade",
    "Cascade ",
    "Free  spins",
    "Free\tspins",
    "Free spins",
]
EDGE_CASE_TAGS += [
    "Free\vspins",
    "Free spins",
    "ÉTÉ",
    "été",
    "～",
    "\U0001f3b0",
    "long " * 40,
]
THEMES = [
    [f"{theme} {n}" for n in "abcdef"] for theme in ("Egypt", "Fruit", "Space", "Happy")
]
GAME_IDS = [*range(1, 76), -7, 0, 2**40, 2**63 - 1]
NEW_GAME_IDS = list(range(500, 508))


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tags, games = _make_tags(rng), _make_games(rng)
    aliases = [
        ("Nyx", "NyxCasino"),
        ("Nyx", "NyxCasino"),
        ("Maker0", "Maker1"),
        ("Maker1", "Maker3"),
        ("Maker1", "Maker4"),
        ("Maker3", "Maker2"),
        ("Maker2", "Maker3"),
        ("Ünï", "Ünï"),
        ("Big Studio", None),
        ("", "Nyx"),
    ]
    groups = [("east", 1, "XA"), ("east", 2, None), (None, 3, "XB"), ("east", 2, None)]
    game_lists = {
        "top": [1, 2, 2, 3, 9, 70, -1, 9999],
        "sample": [1, 70, 9999],
        "spot": [4, 70],
    }
    damped = {
        "provider": ["Big Studio", "Nobody"],
        "tag": ["Happy a", "big"],
        "other": ["Egypt"],
    }
    return {
        "game_tags": tags,
        "games": games,
        "game_tag_changes": _make_tag_changes(rng, tags),
        "game_changes": _make_game_changes(rng, games),
        "customer_groups": _to_records("tablename brandid countrycode", groups),
        "listed_games": _to_records(
            "listname walletgameid", _flatten_to_pairs(game_lists)
        ),
        "damped_labels": _to_records("listname label", _flatten_to_pairs(damped)),
        "provider_aliases": _to_records("oldname newname", aliases),
        "documents": _documents(rng),
        "embeddings": _make_embeddings(rng),
        **_make_event_logs(rng, games),
    }


def _flatten_to_pairs(lists):
    return [(name, value) for name, values in lists.items() for value in values]


def _to_records(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _random_past_timestamp(rng):
    timestamps = [
        parse_utc_timestamp("2022-01-01") + timedelta(hours=rng.randrange(17_000))
        for _ in range(8)
    ]
    return rng.choice(
        [
            None,
            parse_utc_timestamp("2023-07-01"),
            parse_utc_timestamp("2022-12-31 23:59:59"),
            *timestamps,
        ]
    )


def _make_tags(rng):
    rows = []
    for game in GAME_IDS:
        if 70 <= game <= 75:
            continue
        names = rng.sample(rng.choice(THEMES), rng.randint(1, 6)) + ["Autoplay"]
        names += rng.sample(MARKER_TAGS, rng.choice([0, 0, 1, 2, 4])) + rng.sample(
            EDGE_CASE_TAGS, 1
        )
        channel = rng.choice(CHANNELS)
        if 10 <= game < 30:
            names = THEMES[0] + ["Cascade"] + ["Autoplay"] * (game % 5 == 0)
            rows += [(game, name, "Slots", "Desktop,Mobile") for name in names]
            continue
        if game in (40, 41):
            names, channel = names + [f"filler{n}" for n in range(130)], "Desktop"
        rows += [(game, name, rng.choice(CLASSES), channel) for name in names]
    unmatched = [
        (rng.choice([-1] * 9 + [None]), *row[1:]) for row in rng.choices(rows, k=350)
    ]
    rows += unmatched + rng.sample([row for row in rows if not 10 <= row[0] < 30], 30)
    rows = [(rng.randrange(300), *row, _random_past_timestamp(rng)) for row in rows]
    return _to_records(
        "gametagid walletgameid tagname classification channel taggedat", rows
    )


def _make_games(rng):
    words = ["gold", "Gold,", "reel-7", "ÉTÉ", "龍", "x_y", "sun.", "moon", "٣", "²"]
    rows = []
    for game in [*GAME_IDS, -1, None, 0, 0]:
        for listing in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
            text = rng.choice(
                [None, "", "..."] + [" ".join(rng.choices(words, k=5))] * 12
            )
            values = (rng.choice(PROVIDERS), rng.choice(CLASSES), rng.choice(CHANNELS))
            if game in range(10, 30):
                values = ("Big Studio", "Slots", "Desktop,Mobile")
            gameid = 1000 + len(rows) - (rng.random() < 0.1)
            rows.append(
                (
                    gameid,
                    game,
                    *values,
                    f"Game {listing}",
                    text,
                    _random_past_timestamp(rng),
                )
            )
    columns = "gameid walletgameid providername classification channel gamename description addedat"
    return _to_records(columns, rows + rng.sample(rows, 6))


def _simulate_delivery(rng, rows):
    """Add change IDs and timestamps, with ties, late arrivals, boundary values and duplicates."""
    events = []
    for change_id, row in enumerate(rows):
        changed_at = parse_utc_timestamp("2024-01-01") + timedelta(
            minutes=30 * rng.randrange(150)
        )
        changed_at += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        delay = timedelta(hours=rng.choice([0, 0, 0, 1, 24, 25, 200]))
        events.append((change_id, *row, changed_at, changed_at + delay))
    return events + rng.sample(events, len(events) // 10)


def _make_tag_changes(rng, tags):
    rows = []
    for _ in range(500):
        tag_row = rng.choice(tags[:60] if rng.random() < 0.5 else tags)
        game = tag_row["walletgameid"]
        name = tag_row["tagname"]
        channel = tag_row["channel"]
        if rng.random() < 0.25:
            game = rng.choice(NEW_GAME_IDS)
            channel = rng.choice(CHANNELS[:3])
            name = rng.choice([*THEMES[1][:3], "Cascade", "Unheard of", ""])
        elif rng.random() < 0.2:
            game, name, channel = -1, "Autoplay", "Desktop"
        change_type = rng.choice(["add"] * 10 + ["remove"] * 7 + ["ADD", None])
        rows.append(
            (
                change_type,
                game,
                name,
                rng.choice(CLASSES) if change_type == "add" else None,
                channel,
            )
        )
    columns = "changeid changetype walletgameid tagname classification channel changedat receivedat"
    return _to_records(columns, _simulate_delivery(rng, rows))


def _make_game_changes(rng, games):
    rows = []
    for _ in range(80):
        change_type = rng.choice(["upsert"] * 10 + ["delete"] * 3 + ["drop", None])
        gameid = rng.choice(
            [rng.choice(games[:25])["gameid"], rng.randrange(5000, 5020)]
        )
        game = rng.choice([*GAME_IDS[:10], *NEW_GAME_IDS, -1, 0, None])
        values = (
            game,
            rng.choice(PROVIDERS),
            rng.choice(CLASSES),
            rng.choice(CHANNELS),
        )
        values = [None] * 4 if change_type == "delete" else values
        rows.append((change_type, None if rng.random() < 0.05 else gameid, *values))
    columns = (
        "changeid changetype gameid walletgameid providername classification channel"
    )
    return _to_records(f"{columns} changedat receivedat", _simulate_delivery(rng, rows))


def _documents(rng):
    words = [f"w{number}" for number in range(300)] + [
        "The",
        "the",
        "the,",
        "",
        "a\nb",
    ] * 20
    texts = [
        " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 400]))) for _ in range(30)
    ]
    texts += [texts[0]] * 24 + [texts[1].upper(), texts[2] + " end", None, "", " "]
    rows = [
        (n, text, rng.choice(["en"] * 9 + [None, ""]), "web")
        for n, text in enumerate(texts)
    ]
    return _to_records("doc_id text lang source", rows)


def _make_embeddings(rng):
    vectors = [
        [rng.gauss(0, rng.choice([0.1, 0.2])) for _ in range(64)] for _ in range(90)
    ]
    vectors += [vectors[0]] * 25 + [[5.0] * 64, [0.0] * 64, None, [], [1.0] * 63]
    vectors += [
        [invalid] + [0.0] * 63 for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows = [
        (n, vector, rng.choice([1] * 6 + [2, 3, None]))
        for n, vector in enumerate(vectors)
    ]
    return _to_records("vec_id embedding label", rows)


def _make_event_logs(rng, games):
    """Generate impressions and plays around the training cutoff, with a bot, ties and duplicates."""
    listing_ids = [game["gameid"] for game in games] + [None, 9999]

    def make_events(count, *column_choices):
        rows = []
        for event_id in range(count):
            player = rng.choice([None, *[1] * 12, *range(2, 26)])
            device = rng.choice(["Desktop", "Mobile"] * 9 + ["desktop", "", None])
            event_time = parse_utc_timestamp("2024-01-24 18:00") + timedelta(
                minutes=15 * rng.randrange(40)
            )
            rows.append(
                (
                    event_id,
                    player,
                    device,
                    *map(rng.choice, column_choices),
                    event_time,
                    event_time,
                )
            )
        return rows + rng.sample(rows, count // 10)

    impressions = make_events(400, listing_ids, listing_ids, [1, 2, 3, None])
    plays = make_events(1_500, listing_ids, [None] * 900 + list(range(300, 420)))
    return {
        "list_impressions": _to_records(
            " ".join(SCHEMAS["list_impressions"]), impressions
        ),
        "game_plays": _to_records(" ".join(SCHEMAS["game_plays"]), plays),
    }
