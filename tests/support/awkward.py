"""Synthetic tables covering the edge cases that the schema allows. All text is fictitious, and the
malformed CSV records are intentional.
"""

import random
from datetime import datetime, timedelta, timezone
from functools import cache

from shelfscope.schema import CATALOG_COLUMNS, FEATURES

NAN, INF = float("nan"), float("inf")

TEXTS = [
    *(
        None,
        "",
        " ",
        "  padded  ",
        "\t",
        "\xa0",
        "plain",
        "None",
        "null",
        "\\N",
        "#first",
    ),
    *('"', '""', 'say "hi"', "a,b", "back\\", '\\"', "50% {x} %s $1", "nul\0byte"),
    *("two\nlines", "two\r\nlines", "ends\r", "\n"),
    *("x" * 20, "x" * 21, "x" * 30, "x" * 31, "🎲" * 25, "e\u0301" * 16, "星砂の塔"),
]
STUDIOS = [
    None,
    "",
    "  ",
    "Acme",
    " ACME ",
    "acme",
    "Ácme",
    "İzmir",
    "\xa0Acme",
    "Straße",
    "Зор",
]
LISTS = [
    *(
        None,
        "",
        ",",
        " , ",
        "Action",
        "action, ACTION ,Puzzle",
        "Puzzle,,Éclair",
        "éclair,\tIndie",
    ),
    *(
        "Indie: 5, Puzzle: 3",
        "indie:1:2, :7, Zed",
        "Zed: , zed",
        "🎲: 1, ～: 1",
        "a,b,c,d,e,f,g,h",
    ),
]
DATES = [
    *(
        "2018/1/5",
        "2018/01/05",
        "2019-07-04",
        "2019-7-4",
        "Jun 9, 2021",
        "mAR 07, 2016",
        "2022",
    ),
    *(
        " 2020/2/29 ",
        "1996/1/1",
        "2023-12-31",
        "1995/12/31",
        "2024",
        "0201/1/1",
        "1582-10-10",
    ),
    *(
        None,
        "",
        " ",
        "TBA",
        "2021/2/29",
        "2020/13/1",
        "2020/1-1",
        "0000",
        "0000-01-01",
        "20222",
    ),
    *(
        "2020/1/1\n",
        "\t2020",
        "June 9, 2021",
        "Foo 9, 2021",
        "Feb 30, 2021",
        "Jan 1, 0000",
    ),
    *("2019/7", "２０２０", "2020-01-01 10:00", "+2020", "2020/001/1"),
]
PRICES = [None, -1, -500, 0, 0, 0, 99, 499, 500, 799, 799, 1499, 1999, 4999, 9900]
REVIEWS = [None, -3, 0, 0, 0, 1, 2, 10, 50, 50, 63, 64, 600, 8000, 90_000]
DISCOUNTS = [None, 0.0, 12.5, 25.0, -5.0, NAN, INF, -INF]
APPIDS = [None, -7, 0, 2**62 + 1, 2**62 + 2, *[10] * 12, *range(20, 400, 10)]
SELECTIONS = [
    *(None, [], [None], ["Name", "row_no"], ["*"], ["name", "*", None]),
    *(
        ["price", "name", "price"],
        ["discount", "nope", None, "appid"],
        ["required_age"],
    ),
]
KEYS = [
    None,
    "",
    "10.0",
    "1e1",
    "+10",
    "-7",
    " 0010 ",
    "10\n",
    "\t10",
    "١٠",
    "9" * 19,
    "0" * 30,
]
NUMBER_FIELDS = [
    *(
        "",
        "0",
        "-0",
        "007",
        "-12",
        "+5",
        " 5",
        "5\n",
        "19.99",
        "1,204",
        "free",
        "nan",
        "1e3",
    ),
    *(
        "5.",
        ".5",
        "٥",
        str(2**31),
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "9" * 400,
    ),
]

# Covers distance ties for many games, an empty cluster, and non-contiguous cluster IDs.
CENTRES = {
    "k2": {0: (0, 0, 0), 1: (2000, 10**10, 0)},
    "k5": {
        0: (99, 50, 10),
        1: (1499, 50, 10),
        2: (4999, 600, 150),
        3: (-(10**7), 0, 0),
        6: (2000, 90_000, 12_000),
    },
    "k7": {i: (400 * i, 20 * 4**i, 5) for i in range(6)} | {6: (900_000, 0, -(10**9))},
    "Single": {0: (1, 1, 1)},
}

START = datetime(2023, 1, 31, 23, tzinfo=timezone.utc)


@cache
def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables deterministically from the seed."""
    rng = random.Random(seed)
    games = _generate_games(rng)
    return {
        "games": games,
        "export_records": _generate_records(rng),
        "game_updates": _shuffle_with_duplicates(rng, _generate_updates(rng)),
        "hover_events": _shuffle_with_duplicates(rng, _generate_hovers(rng, games)),
        "game_lookups": _generate_lookups(rng),
        "cluster_requests": _generate_requests(),
        "preset_centres": [
            {"model_name": name, "centre_no": centre_no, **dict(zip(FEATURES, centre))}
            for name, centres in CENTRES.items()
            for centre_no, centre in centres.items()
        ],
        "embeddings": _generate_embeddings(rng),
    }


def _generate_features(rng: random.Random) -> dict:
    return dict(zip(FEATURES, map(rng.choice, (PRICES, REVIEWS, REVIEWS))))


def _generate_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp within an hour of midnight, drawn from a small set to force ties."""
    return START + timedelta(days=rng.randrange(0, 70, 7), hours=rng.randrange(3))


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=40) + rows[:1] * 30
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_games(rng: random.Random) -> list[dict]:
    rows = [
        {
            **{name: rng.choice(TEXTS) for name in CATALOG_COLUMNS},
            **_generate_features(rng),
            "appid": rng.choice([rng.choice(APPIDS), 1000 + i]),
            "developer": rng.choice(STUDIOS),
            "publisher": rng.choice(STUDIOS),
            "genre": rng.choice(LISTS),
            "tags": rng.choice(LISTS),
            "initial_price": rng.choice([None, 2**63 - 1, 2**63 - 2, -(2**63)]),
            "discount": rng.choice(DISCOUNTS),
            "ccu": rng.choice(REVIEWS),
            "release_date": rng.choice(DATES),
            "required_age": rng.choice([None, 0, 18]),
            "website": None,
        }
        for i in range(360)
    ]
    rows[0] |= {"short_description": 'very "long", ' * 4000}
    rows[1] |= dict(zip(FEATURES, (5999, 4 * 10**9, 3 * 10**7)), release_date="2018")
    rows = _shuffle_with_duplicates(rng, rows[1:]) + rows[:1]
    row_numbers = rng.sample(range(-50, 2**40, 2**29), len(rows))
    return [{**row, "row_no": row_no} for row, row_no in zip(rows, row_numbers)]


def _generate_records(rng: random.Random) -> list[dict]:
    def format_field(text: str | None) -> str:
        text = text or ""
        should_quote = rng.random() < 0.3 or any(char in text for char in '",\r\n')
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def make_record(num_fields: int = len(CATALOG_COLUMNS)) -> str:
        return ",".join(
            format_field(rng.choice(TEXTS + NUMBER_FIELDS)) for _ in range(num_fields)
        )

    empty_fields = "," * 21
    records = [make_record() for _ in range(200)] + [
        *(
            "appID" + empty_fields,
            '"APPID"' + empty_fields,
            "appid,",
            " appID" + empty_fields,
            '"appid,"' + empty_fields,
            empty_fields,
        ),
        *(
            "",
            " ",
            "export failed",
            make_record(21),
            make_record(23),
            make_record(21) + ',"cut off',
        ),
        *(
            'a"b' + empty_fields,
            '"a"b' + empty_fields,
            ' "a"' + empty_fields,
            '"a" ' + empty_fields,
            empty_fields + "\n",
            "a\rb" + empty_fields,
        ),
        '1,"' + 'many ""quotes"", ' * 5000 + '"' + "," * 20,
    ]
    return [
        {
            "record_id": record_id,
            "file_name": rng.choice(["a.csv", "A.csv", ""]),
            "record_text": text,
        }
        for record_id, text in enumerate(rng.sample(records, len(records)))
    ]


def _generate_updates(rng: random.Random) -> list[dict]:
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(20),
    ]
    timestamps = [_generate_timestamp(rng) for _ in range(400)]
    return [
        {
            "update_id": 2**40 + i,
            "appid": rng.choice([*APPIDS[1:], 5000, 5001, 5002]),
            "changed_at": changed_at,
            "received_at": changed_at + rng.choice(delays),
            "removed": rng.random() < 0.15,
            "name": rng.choice(TEXTS),
            "release_date": rng.choice(DATES),
            **_generate_features(rng),
            "price": rng.choice([None, 0, 0, 799, 4999]),
        }
        for i, changed_at in enumerate(timestamps)
    ]


def _generate_hovers(rng: random.Random, games: list[dict]) -> list[dict]:
    def make_coordinate(game: dict, axis: str | None) -> float | None:
        if axis == "year":
            return rng.choice(
                [None, NAN, INF, 200, 201, 2017, 2018, 2018.5, 2024, 2025, 1e300]
            )
        if axis not in FEATURES or game[axis] is None or rng.random() < 0.1:
            return rng.choice([None, NAN, INF, -0.0, 99.0, 1e308])
        if axis == "price":
            return game[axis] / 100 + rng.choice([0, 0, 0, 1e-7, -1e-7, 0.003])
        return float(game[axis])

    axes = [*FEATURES * 4, "year", "year", "Price", "ccu", None]
    rows = []
    for event_id in range(500):
        game, x_axis, y_axis = rng.choice(games), rng.choice(axes), rng.choice(axes)
        rows.append(
            {
                "event_id": event_id,
                "hovered_at": _generate_timestamp(rng),
                "x_axis": x_axis,
                "y_axis": y_axis,
                "x": make_coordinate(game, x_axis),
                "y": make_coordinate(game, y_axis),
                "selection": rng.choice(SELECTIONS),
            }
        )
    return rows


def _generate_lookups(rng: random.Random) -> list[dict]:
    keys = [*KEYS, *map(str, APPIDS), "5000", "6000", *map(str, range(1000, 1040))]
    return [
        {
            "lookup_id": lookup_id,
            "asked_at": _generate_timestamp(rng)
            - timedelta(microseconds=rng.randrange(2)),
            "app_key": rng.choice(keys),
            "selection": rng.choice(SELECTIONS),
        }
        for lookup_id in range(-5, 400)
    ]


def _generate_requests() -> list[dict]:
    price, positive, negative = FEATURES
    configs = [
        ([price, positive, negative], 3, price, price),
        ([negative, price], 7, price, negative),
        ([price, negative], 7, negative, price),
        ([price], 2, price, price),
        *(
            (features, 3, price, price)
            for features in (None, [], [None], [price, None])
        ),
        *(
            (features, 1, None, None)
            for features in ([price, price], ["Price"], [price, "ccu"])
        ),
        *(([price], k, None, None) for k in (None, -1, 1, 8)),
        *(
            ([price], 2, *axes)
            for axes in ((None, price), (price, None), (price, positive))
        ),
    ]
    return [
        dict(
            zip(
                ("request_id", "features", "k", "x_axis", "y_axis"),
                (request_id, *config),
            )
        )
        for request_id, config in enumerate(configs)
    ]


def _generate_embeddings(rng: random.Random) -> list[dict]:
    valid_vectors = [
        [rng.gauss(i % 7 == dim, 0.1) for dim in range(64)] for i in range(120)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 63,
        [0.0] * 65,
        *([1.0] * 63 + [x] for x in (None, NAN, INF, -INF)),
    ]
    vectors = (
        valid_vectors + valid_vectors[:10] + [[0.0] * 64, [-0.0] * 64] + invalid_vectors
    )
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
