"""Small landing tables that cover all known edge cases.

All data is synthetic, including the malformed JSON and CSV.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

from filmloom.sources.tables import CATALOG_COLUMNS
from tests.support import infobox, listing, numbered_records, numbered_rows, rating_rows

NAN = float("nan")
SECONDS_PER_DAY = 86_400

MONEY = [
    "$12.5 million",
    "$ 2 billion",
    "$3 millon",
    "$5 Million",
    "$5[1] million",
    "$10–12 million",
    "$6 million-plus",
    "$5 million (1998–99)",
    "$1-\n$7 million",
    "$1.234",
    "$1.234.567",
    "$1,234,567 million",
    "$1,234 Million or $8,000",
    "$0,000",
    "$12M",
    "",
    ["$4 million", "(US)"],
    ["$4 million", None],
    [],
    7,
    None,
]
DATES = [
    "July 14, 1999",
    "July 4, 1996",
    "1996/07/14",
    "1996-13-14",
    "14 July 2001",
    "February 31, 1996",
    "0000",
    "0001",
    "TBA",
    ["1995 (festival)", "July 14, 1996"],
    1996,
    None,
]
DURATIONS = [
    "1h 30m",
    "2 hrs",
    "1.5 hours",
    "90 Minutes",
    "0 min",
    "",
    ["95 m", "1 h"],
    90,
    None,
]
NAMES = [
    " Ann ",
    ["Ann", "Ann ", "", "Bo"],
    [],
    ["Bo", 1],
    {"name": "Cy"},
    None,
    "Ünï 名",
]

# Upload 3 arrives exactly 45 days after upload 1, across a DST transition. Upload 4 misses the
# 45-day window of upload 2 by one second. Upload 6 is missing from the upload log.
RECEIVED_AT_BY_UPLOAD = {
    1: datetime(2024, 2, 1, 6),
    2: datetime(2024, 2, 20, 6),
    3: datetime(2024, 2, 1, 6) + timedelta(days=45),
    4: datetime(2024, 2, 20, 6) + timedelta(days=45, seconds=1),
    5: datetime(2024, 9, 2, 0, 0, 0, 500_000),
    7: datetime(2024, 10, 1),
}


def build_edge_case_tables() -> dict[str, list[dict]]:
    tables = {
        "infoboxes": numbered_records(_records()),
        "film_catalog": numbered_rows(_catalog_rows()),
        "film_ratings": rating_rows(_ratings()),
        "upload_log": [
            {"upload_no": upload_no, "received_at": ts}
            for upload_no, ts in RECEIVED_AT_BY_UPLOAD.items()
        ],
        "infobox_uploads": _uploaded_records(),
        "catalog_uploads": _uploaded_catalog_rows(),
        "rating_uploads": _uploaded_ratings(),
        "infobox_files": _files(_json_files()),
        "catalog_files": _files(_catalog_files()),
        "rating_files": _files(_rating_files()),
    }
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    return tables


def _cycle(values: list, index: int):
    return values[index % len(values)]


def _make_varied_infobox(film_no: int) -> str:
    overrides = {
        "Box office": _cycle(MONEY, film_no),
        "Budget": _cycle(MONEY, film_no + 1),
        _cycle(["Release date", "Released", "Release Date"], film_no): _cycle(
            DATES, film_no
        ),
        _cycle(["Running time", "Length"], film_no): _cycle(DURATIONS, film_no),
        _cycle(["Story by", "Written by", "Writer(s)"], film_no): _cycle(
            NAMES, film_no
        ),
        "Screenplay by": "Dee",
        "Productioncompany ": _cycle(
            ["Acme", ["Acme Films", "acme", "", "acme"], []], film_no
        ),
        "Language": _cycle(
            ["Common", ["Common"], ["Rare", "Common"], None, 5], film_no
        ),
        "year": _cycle([1996, None], film_no),
        "budget": "a key that differs only in case",
        "Overview": _cycle(["x", None, ""], film_no),
        "Rated a.k.a. `R`": True,
    }
    if film_no % 4 == 0:
        overrides |= {"French": "Le film", "McCune–Reischauer": _cycle(NAMES, film_no)}
    return infobox(film_no, overrides)


def _records() -> list[str]:
    return [
        *(_make_varied_infobox(film_no) for film_no in range(1, 45)),
        infobox(1, {"title": "Crawled again"}),
        infobox(50, {"imdb_link": "/name/nm0000001/", "title": "No id"}),
        infobox(51, {"imdb_link": None, "title": "Film 12"}),
        infobox(52, {"imdb_link": ["tt0000052"], "title": "  FILM \t13 "}),
        infobox(53, {"imdb_link": "tt00000531"}),
        infobox(53, {"imdb_link": "tt00000532"}),
        infobox(53),
        infobox(53),
        infobox(
            54,
            {"Directed by": None, "Director": "Loses", "Based on": "Too rare to keep"},
        ),
        infobox(55, {"No. of episodes": None}),
        infobox(56, {"Directed By": "Other case"}, without=("Directed by",)),
        infobox(
            57, {"title": "The Long Night of the 🎬 Reels"}, without=("imdb_link",)
        ),
        infobox(
            58,
            {"alt_titles": {"Own": "map"}, "imdb_id": "own", "record_no": 1, "": "x"},
        ),
        infobox(59, {"alt_titles": None, "Polish": None, "title": 59}),
        infobox(60, {"Release date": "January 10, 1996", "title": "[]"}),
        infobox(61, {"Release date": "1996"}),
        infobox(62, {"Budget": "HK$3 million", "Running time": "1 hour, 30 minutes"}),
        infobox(63, {"title": "ab"}),
        json.dumps(json.loads(infobox(64)), indent=2),
        "{}",
        "[]",
        "null",
        '"text"',
        "",
        infobox(70)[:-5],
        infobox(71) + " and more",
        infobox(72).replace('"', "'"),
    ]


def _catalog_rows() -> list[dict]:
    zero_placeholders = {"budget": "0", "revenue": "0", "runtime": "0.0"}
    return [
        *(listing(film_no, **zero_placeholders) for film_no in range(1, 23)),
        *(
            listing(film_no, release_date=f"{1960 + film_no % 3 * 5}-01-01")
            for film_no in range(23, 33)
        ),
        listing(1),
        listing(1),
        listing(2, id="902"),
        listing(3, imdb_id="tt0000004"),
        listing(
            33, budget=" +12 ", id=" 33", popularity="1e2", release_date=" 0001-01-01 "
        ),
        listing(
            34, revenue="1,500", runtime="1e999", vote_average="7d", vote_count="3.0"
        ),
        listing(
            35, revenue="1e300", runtime="-.5", vote_average="5.", id=None, title="N/A"
        ),
        listing(
            36, title=" ", overview='He said "hi",\r\nthen\n\\left\r\0\\', tagline='"'
        ),
        listing(
            37, genres="[{'name': 'A'}, {'name': 'A'}, {'name': \"B's\"}]", revenue=None
        ),
        listing(38, genres=None, production_companies=None, original_language="nan"),
        listing(39, overview="é名🎬 " * 9000, release_date=None, popularity=None),
        listing(40, budget=None),
        listing(41, budget="1.0", id="9223372036854775808"),
        listing(42, popularity="Infinity", release_date="2001-02-30"),
        listing(43, release_date="0000-01-01", budget=" NA", id="\t43"),
        listing(44, release_date="2001-2-3", vote_count="7\n"),
        listing(50, imdb_id=None),
        listing(51, imdb_id=""),
        listing(52, imdb_id="0", title="The Long Nights of the 🎬 Reels"),
        listing(53, imdb_id="tt00000531", title="ab"),
        listing(54),
        listing(58),
        listing(59, title=None),
        listing(60, release_date="1964-12-31"),
        listing(61, release_date="1964-12-31"),
        listing(62, adult="True"),
        listing(64, imdb_id="tt0000064\n"),
        listing(80, adult=None, budget="junk"),
        listing(81, adult="false", video="true"),
        listing(82, adult="False ", id="1997-08-20"),
        listing(83, video=None),
        listing(84, video="yes"),
    ]


def _ratings() -> list[tuple]:
    rng = random.Random(2)
    valid_ratings = [
        (
            user_id,
            movie_id,
            rng.randint(1, 10) / 2,
            1_600_000_000 + rng.randrange(10**7),
        )
        for user_id in range(1, 26)
        for movie_id in (1, 2, 3, 23, 37, *rng.sample(range(4, 45), 3))
    ]
    return [
        *valid_ratings,
        *valid_ratings[:3],
        (None, 54, 4.0, 1),
        (1, None, 4.0, 1),
        (1, 58, None, 1),
        (1, 59, NAN, 1),
        (1, 60, 3.25, 0),
        (2, 60, 10.0, 1_700_000_000_000),
        (3, 60, 0.0, None),
        (4, 83, 2.0, 253_402_300_799),
        (4, 83, 3.0, 253_402_300_800),
        (5, 999, 1.0, -(2**63)),
        (5, 902, 1.0, -62_135_596_800),
        (None, None, None, None),
    ]


def _uploaded_records() -> list[dict]:
    records = [
        (1, infobox(1, {"title": "Known already"})),
        (2, infobox(100, {"title": "Later upload, lower number"})),
        (1, infobox(100, {"Budget": "$12M"})),
        (1, infobox(100, {"title": "Same upload, later record", "Budget": "$7M"})),
        (1, infobox(83, {"Running time": "1:42:00", "Release dates": "1999"})),
        (2, infobox(101, {"Based on": "Kept, as nothing is pruned"})),
        (2, infobox(102, {"imdb_link": "no id"})),
        (3, "not JSON"),
        (4, infobox(103, {"No. of episodes": 3})),
        (5, _make_varied_infobox(104)),
        (6, infobox(105)),
        (7, infobox(106)),
    ]
    return [
        {"upload_no": upload_no, "record_no": record_no, "record_json": text}
        for record_no, (upload_no, text) in enumerate(records, 1)
    ]


def _uploaded_catalog_rows() -> list[dict]:
    chained_id_rows = [
        (5, listing(200 + i // 2, imdb_id=f"tt9{(i + 1) // 2:06d}")) for i in range(24)
    ]
    rows = [
        (2, listing(23, vote_count="12")),
        (1, listing(23, vote_count="11", tagline="New")),
        (1, listing(24, title="First of two")),
        (1, listing(24, title=None)),
        (1, listing(1)),
        (2, listing(25, adult="True")),
        (3, listing(100)),
        (4, listing(101)),
        (4, listing(26, adult="True")),
        (4, listing(27, budget="junk")),
        (4, listing(28, id=None, imdb_id=None)),
        (5, listing(25)),
        (5, listing(62)),
        (5, listing(104)),
        (5, listing(106)),
        (6, listing(105)),
        (7, listing(29, adult="junk")),
        *chained_id_rows,
    ]
    return numbered_rows([row | {"upload_no": upload_no} for upload_no, row in rows])


def _uploaded_ratings() -> list[dict]:
    rows = []
    for upload_no, received_at in (
        RECEIVED_AT_BY_UPLOAD | {6: datetime(2024, 9, 15)}
    ).items():
        received_ts = int(received_at.replace(tzinfo=UTC).timestamp())
        ages = (
            -1,
            0,
            1,
            3 * SECONDS_PER_DAY,
            20 * SECONDS_PER_DAY,
            90 * SECONDS_PER_DAY - 1,
            90 * SECONDS_PER_DAY,
            90 * SECONDS_PER_DAY + 1,
        )
        batch = [
            (30 + age % 7, 1 + age % 2 * 99, 4.5, received_ts - age) for age in ages
        ]
        batch += [
            _ratings()[upload_no],
            (1, 1, upload_no / 2, 1_700_000_000),
            (2, 1, 5.0, 5),
            (3, 60, 1.0, None),
            (None, 2, 3.0, received_ts),
            (4, None, 3.0, received_ts),
            (4, 3, NAN, received_ts),
            (4, 700 + upload_no, 0.25 * upload_no, received_ts),
            (4, 4, 2.0, 2**63 - 1),
            (1, 59, NAN, 1),
            (None, None, None, None),
        ]
        rows += rating_rows(batch, upload_no=upload_no)
    return rows


def _files(texts: list[str]) -> list[dict]:
    return [{"file_no": 3 * i - 4, "file_text": text} for i, text in enumerate(texts)]


def _json_files() -> list[str]:
    return [
        f"[{infobox(1, {'title': 'From the first file'})}]",
        "[" + ",".join(_make_varied_infobox(film_no) for film_no in range(1, 25)) + "]",
        json.dumps([None, json.loads(infobox(36)), "{}", [], {}, 1], indent=2) + "\n",
        f"[{infobox(1)}, {infobox(1)}]",
        "[]",
        "",
        " ",
        infobox(2),
        f"[{infobox(37)}, {infobox(38)[:-9]}",
        f"[{infobox(39)}] and more",
    ]


def _to_csv(rows: list[list], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n"} | dialect).writerows(rows)
    return buffer.getvalue()


def _catalog_files() -> list[str]:
    def build_csv(header: list[str], rows: list[dict], **dialect) -> str:
        return _to_csv(
            [header, *([row.get(name) for name in header] for row in rows)], **dialect
        )

    columns = list(CATALOG_COLUMNS)
    rows = _catalog_rows()
    row_values = list(listing(5, overview='"\n\n,"').values())
    return [
        build_csv(columns, rows),
        build_csv(columns[::-1], rows[:3], lineterminator="\r\n").removesuffix("\r\n"),
        build_csv(
            ["extra", *columns, "ex,tra", "extra"], rows[39:40], quoting=csv.QUOTE_ALL
        ),
        "\n\r\n"
        + _to_csv(
            [
                [*columns, "id"],
                [*row_values, "second id"],
                [],
                row_values[:9],
                [*row_values, 1, 2],
            ]
        ),
        build_csv(
            [name.upper() if name == "id" else name for name in columns], rows[:2]
        ),
        build_csv(columns[1:], rows[:2]),
        build_csv(columns, []) + ' \n""\n',
        build_csv(columns, []),
        "",
        "\n",
    ]


def _rating_files() -> list[str]:
    header = "userId,movieId,rating,timestamp"
    return [
        _to_csv([header.split(","), *_ratings()]),
        "\r\n".join(
            [
                header,
                "1,1,4.0,5",
                "",
                "1,1",
                "1,1,4.0,5,",
                header,
                ",N/A,nan,",
                '1,1,"3,5",5',
            ]
        ),
        '"timestamp","channel","movieId","rating","userId"\n"5","a\nb","2"," 4 ","+7"\n',
        f"{header}\nu1,1,4,5\n1,1,four,5\n1,1,4,2001-01-01\n{2**63},1,4,5\n1,1,1e999,5\n1,1.0,4,5",
        "userId,movieId,RATING,timestamp\n1,1,4,5\n",
        "userId, movieId,rating\n1,1,4\n",
        header,
        "",
    ]
