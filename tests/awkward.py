"""A small dataset in which nearly every value is an edge case. All of it, including malformed text, is synthetic.

Only the basic invariants hold: keys of stored tables are unique, and rows that share a number are exact duplicates.
"""

from __future__ import annotations

import json
import random
import uuid
from datetime import date, datetime, timedelta

LONG_TITLE = "The long way past the old harbour wall, " * 6
TITLES = [
    *(
        "Kiln",
        "Kiln",
        "Kiln",
        "kiln",
        "Kiln ",
        "K.iln",
        "\u00a0Kiln\u3000",
        "Kiln\t",
        "Dr. Vale",
        "Dr Vale",
    ),
    *(
        "",
        " ",
        ".",
        "N/A",
        "All",
        'O\'Neil "Q", a; b|c\\',
        "İZ",
        "iz",
        "ΟΔΟΣ",
        "οδοσ",
        "庭",
        "🎈 Up",
        "Ａ Up",
    ),
    *(LONG_TITLE, "Amber", "Birch", "Cedar", "Delta", "Ember", "Fjord"),
]
MISSPELLED_TITLES = [
    "Kilns",
    "iKln",
    "xxKiln",
    "Ambar",
    "Cedra",
    "🎈🎈 Up",
    LONG_TITLE[2:],
    LONG_TITLE + "xyz",
    "Unheard of",
]
DISTRIBUTORS = [
    "Acme",
    "Acme",
    "ACME",
    "Acme.",
    " Acme",
    "-",
    "",
    "N/A",
    "Bolt & Co.",
    "bolt & co",
    "Żubr",
    "Corvo",
]
GENRES = [
    "Drama",
    "Drama",
    "drama",
    "Children's",
    "All",
    "N/A",
    "",
    "Sci.Fi",
    "SciFi",
    "War\t",
    " War",
    "Noir",
]
NAMES = [
    "A. Bel",
    "A Bel",
    "a bel",
    "N/A",
    "",
    ".",
    "Jr.",
    "\u2003Cy Dunn",
    "Cy Dunn",
    "Éva Ü",
    *"FGHIJKLMNOPQRS",
]
YEARS = ["2019", "2019", "2020", "2014–2016", "201", "٢٠١٩", "N/A", "", None]
DATE_STRINGS = [
    "07 Mar 2014",
    "7 Mar 2014",
    "29 Feb 2019",
    "07 mar 2014",
    "07 March 2014",
    "07 Mar 2014\n",
    None,
]
NUMBER_STRINGS = [
    "57",
    "007",
    "7.3",
    "8.1",
    "7.",
    "-1",
    "12,407",
    "1,,2",
    ",1",
    " 5",
    "1e3",
    "9" * 25,
    "N/A",
    "",
    None,
]
RATINGS = ["7.3/10", "64%", "57/100", "3/0", "150.5%", "B+", "7.3/10 ", "", None]
ROLES = ("director", "writer", "actor")
EDGE_CASE_DATES = [
    date(1999, 12, 31),
    date(2000, 1, 1),
    date(2030, 12, 31),
    date(2031, 1, 1),
    date(1969, 12, 31),
    None,
]
EDGE_CASE_DATE_IDS = [19991231, 20000101, 20160230, 20161301, 20301231, 20310101, 0, -5]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"Title": "Kil',
    "[]",
    '[{"Response": "True"}]',
    "null",
    "7",
    "{}",
    "{} x",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    ids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(700)]
    return {
        "revenue_reports": _add_duplicates(
            rng,
            [_random_report(rng, row_no, ids[:300]) for row_no in range(-5, 1000, 2)],
        ),
        "film_documents": _add_duplicates(
            rng, [_random_document(rng, doc_no) for doc_no in range(-3, 90)]
        ),
        "revenue_csv_lines": _random_csv_lines(rng, ids),
        "film_responses": [
            _random_response(rng, response_id) for response_id in range(-1, 70)
        ],
        "stored_revenue": [_random_fact(rng, revenue_id) for revenue_id in ids[250:]],
        "stored_films": [
            (movie_id, *_random_film(rng)) for movie_id in range(0, 60, 2)
        ],
        "stored_distributors": list(enumerate(DISTRIBUTORS[:9], start=3)),
        "stored_genres": list(enumerate(GENRES[1:8], start=-1)),
        "stored_film_genres": sorted(
            {(rng.randrange(44), rng.randrange(-1, 8)) for _ in range(130)}
        ),
        "stored_people": [
            (n, name, role)
            for role in ROLES
            for n, name in enumerate(rng.sample(NAMES, 20))
        ],
        "stored_credits": _random_credits(rng),
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.07 else value


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = (
        rows + rng.sample(rows, len(rows) // 8) + [rng.choice(rows)] * (len(rows) // 3)
    )
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> datetime:
    """Return one of a few timestamps, often exactly 30 days apart, to exercise ties and boundary conditions."""
    return datetime(2021, 12, 2) + timedelta(
        days=15 * rng.randrange(8), microseconds=rng.choice([0, 0, 1, -1])
    )


def _random_delimited_list(rng: random.Random, pool: list[str]) -> str | None:
    return _maybe_null(
        rng,
        rng.choice([",", ", ", " ,\u00a0"]).join(rng.choices(pool, k=rng.randrange(4))),
    )


def _random_report(rng: random.Random, row_no: int, ids: list[str]) -> dict:
    typical_date = date(2021, 12, 25) + timedelta(days=rng.randrange(20))
    return dict(
        row_no=row_no,
        id=_maybe_null(
            rng, rng.choice([ids[0], ids[-1], str(row_no + 2), *rng.choices(ids, k=6)])
        ),
        report_date=(
            rng.choice(EDGE_CASE_DATES) if rng.random() < 0.15 else typical_date
        ),
        title=_maybe_null(rng, rng.choice(TITLES + MISSPELLED_TITLES)),
        revenue=_maybe_null(
            rng, rng.choice([0, -7, 100, 100, 2**40, rng.randrange(1000)])
        ),
        theaters=_maybe_null(rng, rng.choice([0, -1, 1, 3, 2**31 - 1])),
        distributor=_maybe_null(rng, rng.choice(DISTRIBUTORS)),
        received_at=_random_timestamp(rng),
    )


def _random_film(rng: random.Random) -> tuple:
    runtime = rng.choice(["98 min", "98 min", "1 h 38 min", "9999999999 min", None])
    return (
        rng.choice(TITLES),
        rng.choice(YEARS),
        rng.choice(["R", None]),
        rng.choice(DATE_STRINGS),
        runtime,
    )


def _random_document(rng: random.Random, doc_no: int) -> dict:
    title, release_year, rated, released, runtime = _random_film(rng)
    ratings = [
        _maybe_null(rng, (rng.choice(["Poll", None]), rng.choice(RATINGS)))
        for _ in range(rng.randrange(6))
    ]
    return dict(
        doc_no=doc_no,
        fetched_at=_random_timestamp(rng),
        title=_maybe_null(rng, title),
        release_year=release_year,
        rated=rated,
        released=released,
        runtime=runtime,
        dvd=rng.choice(DATE_STRINGS),
        genre=_random_delimited_list(rng, GENRES),
        **{
            name: _random_delimited_list(rng, NAMES)
            for name in ("director", "writer", "actors", "languages", "country")
        },
        **{
            name: rng.choice(NUMBER_STRINGS)
            for name in ("metascore", "imdb_rating", "imdb_votes")
        },
        box_office=_maybe_null(rng, f"${rng.choice(NUMBER_STRINGS)}"),
        imdb_id=rng.choice(
            ["N/A", "", None, "hot", *(f"zq{number}" for number in range(30))]
        ),
        plot=rng.choice(["A kiln cools.", "The war ends.", "...", "N/A", "", None]),
        ratings=_maybe_null(rng, ratings),
    )


def _random_csv_lines(rng: random.Random, ids: list[str]) -> list[tuple]:
    header = "id,date,title,revenue,theaters,distributor"
    files = {
        "plain.csv": (",", header),
        "a/b c=%20é*.csv": (";", header.replace(",", ";")),
        "_hidden" + "x" * 300: ("\t", header.replace(",", "\t")),
        "": ("|", header.replace(",", "|")),
        "swapped.csv": (",", "date,id,title,revenue,theaters,distributor"),
        "marked.csv": (",", "\ufeff" + header),
        "headless.csv": (",", None),
    }
    lines = [("only-header.csv", 1, header), ("only-blank.csv", 1, "")]
    for name, (separator, file_header) in files.items():
        lines += [(name, 1, file_header)] if file_header else []
        for line_no in range(2, 120, 2):
            record = separator.join(
                _format_csv_field(rng, text, separator)
                for text in _random_csv_values(rng, ids)
            )
            malformed = [
                "",
                header,
                record[:45],
                record + separator,
                record + '"',
                record + "\r",
            ]
            lines.append(
                (
                    name,
                    line_no,
                    rng.choice(malformed) if rng.random() < 0.15 else record,
                )
            )
    return rng.sample(lines, len(lines))


def _random_csv_values(rng: random.Random, ids: list[str]) -> list[str]:
    def maybe_edge_case(default: str, *edge_cases: str) -> str:
        return rng.choice(["", *edge_cases]) if rng.random() < 0.2 else default

    report_id = rng.choice(ids[:90])
    return [
        maybe_edge_case(
            report_id,
            report_id.upper(),
            report_id[1:],
            f" {report_id}",
            report_id.replace("-", ""),
        ),
        maybe_edge_case(
            "2020-02-29",
            "2021-02-29",
            "2020-2-9",
            "1500-01-01",
            "1582-10-10",
            "9999-12-31",
            "2020-02-29 00:00",
        ),
        rng.choice(TITLES),
        maybe_edge_case(
            "120", "-0", "0012", "+1", "1.0", "1e3", str(-(2**50)), str(2**63), "١٢"
        ),
        maybe_edge_case("3", "-3", str(2**31 - 1), str(2**31), "3 "),
        rng.choice(DISTRIBUTORS),
    ]


def _format_csv_field(rng: random.Random, text: str, separator: str) -> str:
    should_quote = rng.random() < (0.9 if '"' in text or separator in text else 0.15)
    return '"' + text.replace('"', '""') + '"' if should_quote else text


def _random_response(rng: random.Random, response_id: int) -> tuple:
    fields = {
        "Title": rng.choice(
            [*TITLES, None, 1917, True, ["Kiln"], {"en": "Kiln"}, "[1]"]
        ),
        "Year": rng.choice(YEARS),
        "Genre": _random_delimited_list(rng, GENRES),
        **{
            key: _random_delimited_list(rng, NAMES)
            for key in ("Director", "Writer", "Actors")
        },
        "Ratings": rng.choice(
            ["N/A", [None], *([{"Source": "Poll", "Value": 7.5}] * n for n in range(5))]
        ),
        "Response": rng.choice([*["True"] * 8, "False", "true", True, None]),
    }
    extras = {
        "Error": rng.choice(["No such film.", 5]),
        "title": "x",
        "Ratings_0_Source": "y",
        "a": {"b": [[1], {}]},
    }
    pairs = [*fields.items(), *rng.sample(sorted(extras.items()), rng.randrange(3))]
    body = json.dumps(dict(rng.sample(pairs, len(pairs))), indent=rng.choice([None, 1]))
    body = rng.choice(MALFORMED_BODIES) if rng.random() < 0.2 else body
    return (
        response_id,
        _random_timestamp(rng),
        rng.choice(TITLES),
        rng.choice([*[200] * 8, 503, None]),
        body,
    )


def _random_fact(rng: random.Random, revenue_id: str) -> tuple:
    day = date(2016, 11, 1) + timedelta(days=rng.randrange(120))
    date_id = (
        rng.choice(EDGE_CASE_DATE_IDS)
        if rng.random() < 0.1
        else int(day.strftime("%Y%m%d"))
    )
    revenue = rng.choice(
        [0, -50, 100, 100, rng.randrange(1, 100_000), rng.randrange(1, 100_000)]
    )
    movie_id = rng.choice([2, 4, rng.randrange(44), rng.randrange(44)])
    return (
        revenue_id,
        movie_id,
        date_id,
        rng.randrange(2, 13),
        revenue,
        rng.choice([None, 0, 1, 3, 2**31 - 1]),
    )


def _random_credits(rng: random.Random) -> list[tuple]:
    credits = {
        (rng.randrange(30), rng.randrange(22), rng.choice(ROLES)) for _ in range(130)
    }
    sequel_credits = {
        (movie_id + 30, person_id, role)
        for movie_id, person_id, role in sorted(credits)
        if rng.random() < 0.7
    }
    return sorted(credits | sequel_credits)
