"""Small synthetic test tables covering edge cases: nulls, duplicates, ties, unusual text and key skew."""

import random
from pathlib import Path

from tests.pages import payload
from tests.support import at, write_tables

BIG_ID = 2**60

COUNTRIES = [
    "Avaria",
    "Avaria",
    "Avaria",
    "avaria ",
    "Borduria",
    "Côte d'Or, Republic of",
    "",
    None,
]
PLACES = [
    "Alba",
    "Albi",
    "Alb",
    "Brno",
    "Bru",
    "Céret",
    "Céret",
    "Дубна",
    "東京",
    "京都",
    "Eger",
    "Ely",
    "Fano",
]
CITIES = [
    *["Alba"] * 12,
    *PLACES,
    " ALBA\xa0",
    "Alba[1]",
    "Alba [[2]3]",
    "Brno[a]",
    "Alba, Brno",
    "Brno, Eger, Nowhere",
    "Eger,,Eger",
    "Fano,\tEly",
    "Nowhere, Elsewhere",
    "Abla",
    "Fanno",
    "大阪",
    "South Kensington, LONDON",
    "Vatican City, Rome",
    ", ,",
    "[4]",
    "",
    None,
]
NAMES = [
    *["Salt Museum"] * 6,
    "salt  museum[2]",
    "Salt Museun",
    "Sal Museun",
    "Salt Muesum",
    "Hall of 🏛",
    "Hall of 🏰",
    'The "Ink", Paper\r\nand \\ Rooms',
    " Kites ",
    "NA",
    "Very long name " * 300,
    "",
    "x",
    None,
]
CELLS = [
    "2,825,000",
    "1,250,000",
    "1,250,001[7]",
    "4.1 million",
    "2,5\xa0MILLION [in 2024]",
    "3,000,000 (2023)",
    "3,000,000 (2023/24)",
    "1,700,000 (20[1]24)",
    "9,000,000,000",
    "99,999,999,999,999,999,999",
    "2.825.000",
    "ca. 5",
    ",",
    " \t",
    "",
    None,
]
HEADERS = [
    ["Name", "City", "Country", "Visitors in 2024"],
    ["NAME\xa0", " City", "Country", "Visitors in 2024"],
    ["Name", "City", "Country", "Visitors per year", "Visitors"],
    ["Museum name", "Capacity", None, "Visitors  2024"],
    ["City", "Name", "Country", "Visitors"],
    ["City name", "Où", "Country", "Visitors"],
    ["Name", "Name", "🏛", "ｚ", "Attendance"],
    [],
    None,
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    pick = rng.choice

    def make_population():
        return pick(
            [
                None,
                0,
                -1,
                50_000,
                50_000,
                rng.randrange(1, 9_000_000),
                rng.randrange(1, 9_000_000),
            ]
        )

    def make_place():
        return pick(
            [("Vatican Hill", "The VATICAN"), *[(pick(CITIES), pick(COUNTRIES))] * 30]
        )

    def make_listing_title():
        return pick(["Main", "Main", "main", "Other", ""])

    def make_time():
        return at(pick([0, 0, 23.99, 24, 30.5, 100, 820, 820.5, rng.randrange(800)]))

    def make_ids(n):
        return rng.sample([*range(-5, 2 * n), *range(BIG_ID, BIG_ID + n)], n)

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def make_body():
        rows = [
            [pick(NAMES), *make_place(), pick(CELLS[:5]), pick(CELLS)][
                : pick([2, 4, 5, 5])
            ]
            for _ in range(12)
        ]
        return pick([None, [], rows, rows, rows + [None, []] + rows[:3]])

    def make_coordinates():
        latitude, longitude = pick(
            [
                (10, 179.95),
                (10, -179.95),
                (89.95, rng.uniform(-180, 180)),
                (45, 7),
                (45, 7),
            ]
        )
        nearby = (
            latitude + rng.uniform(-0.2, 0.05),
            longitude + rng.uniform(-0.05, 0.05),
        )
        return pick(
            [
                nearby,
                nearby,
                nearby,
                (latitude, longitude),
                (None, 3.0),
                (float("nan"), 3.0),
                (999.0, 999.0),
            ]
        )

    stored_places = list(
        dict.fromkeys(
            place for place in (make_place() for _ in range(60)) if None not in place
        )
    )
    cities = [
        (id_, *place, make_population())
        for id_, place in zip(make_ids(60), stored_places + stored_places[:2])
    ]
    city_ids = [city[0] for city in cities]
    skewed_city_id = next(city[0] for city in cities if city[3] and city[3] > 0)
    visitor_counts = [0, 800_000, 800_000, 1_300_000, 2_000_000, 6_000_000_000]

    def make_museum(id_):
        count = pick([*visitor_counts, *(rng.randrange(5_000_000) for _ in range(12))])
        return (
            id_,
            pick(NAMES[:-1]),
            count,
            rng.randrange(2020, 2025),
            pick([skewed_city_id, pick(city_ids), pick(city_ids + [-99])]),
        )

    def make_enriched_row(id_):
        count_and_year = pick([*visitor_counts, None]), pick([2023, 2024, 2024, None])
        return (
            id_,
            id_ // 40,
            make_time(),
            pick(NAMES),
            *make_place(),
            *count_and_year,
            make_population(),
        )

    def make_geocoder_reply(id_):
        place = pick([*PLACES, "Alba", " alba"]), pick(COUNTRIES[:-1])
        return (
            id_,
            *place,
            make_time(),
            pick([True, False, False, None]),
            pick(["said", None]),
            make_population(),
        )

    def make_search_reply(id_):
        query = pick(
            ["alba, avaria", "ALBA, Avaria", f"{pick(PLACES)}, {pick(COUNTRIES)}"]
        )
        return (
            id_,
            query,
            make_time(),
            pick([True, False, False, False, None]),
            pick([*["quota used up"] * 2, None]),
            make_population(),
        )

    def make_title():
        return pick(
            [
                make_listing_title(),
                f"Page {rng.randrange(40)}",
                f"Page {rng.randrange(40)}",
            ]
        )

    def make_api_response(id_):
        response_body = pick([*[payload("<p>")] * 3, payload(""), "{", None])
        return (
            id_,
            make_title(),
            make_time(),
            pick([200, 200, 404, None]),
            response_body,
        )

    known_places = [("Rome", "Italy"), ("london\t", "UNITED KINGDOM"), (None, "Avaria")]
    known_places += [(pick(PLACES), pick(COUNTRIES)) for _ in range(60)]
    return write_tables(
        folder,
        scraped_tables=[
            (id_, make_listing_title(), make_time(), pick(HEADERS), make_body())
            for id_ in make_ids(70)
        ],
        raw_museums=[
            (
                id_,
                make_listing_title(),
                make_time(),
                pick(NAMES),
                *make_place(),
                pick(CELLS),
            )
            for id_ in make_ids(900)
        ],
        gazetteer=[
            (id_, *place, make_population(), *make_coordinates())
            for id_, place in zip(make_ids(63), known_places)
        ],
        geocoder_replies=add_duplicates(
            [make_geocoder_reply(id_) for id_ in make_ids(250)]
        ),
        enriched_rows=add_duplicates([make_enriched_row(id_) for id_ in make_ids(400)]),
        cities=cities,
        museums=[make_museum(id_) for id_ in make_ids(400)],
        saved_models=[
            (1, at(0), 900_000.5, 0.0),
            (2, at(0), 900_000.5, 0.0),
            (3, at(1), 1e19, 1.0),
            (BIG_ID, at(2), -30_000.5, 0.5),
            (BIG_ID + 1, at(3), float("nan"), 1.0),
            (BIG_ID + 2, at(3), 1.0, float("-inf")),
        ],
        city_requests=[(id_, *make_place()) for id_ in make_ids(60)],
        search_replies=add_duplicates(
            [make_search_reply(id_) for id_ in make_ids(500)]
        ),
        api_responses=[make_api_response(id_) for id_ in make_ids(90)],
        page_redirects=[
            (id_, make_title(), pick([make_title(), make_title(), None]), make_time())
            for id_ in make_ids(90)
        ],
    )
