"""A small edge-case dataset. All data, including the malformed JSON, is synthetic.

Values are sampled from short lists so that ties, duplicates and collisions are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from tests.support import to_json_array, record

_START = datetime(2025, 3, 8, 18, 10)

_FIELD_VALUES = {
    "name": [
        "Oak Brewing",
        "oak brewing!",
        "Oak Brewin",
        "Ok Brewig",
        "Elm Tavern",
        "a",
        "b",
        "醸造",
        "x" * 900,
        None,
    ],
    "brewery_type": [
        "micro",
        "micro",
        "brewpub",
        "closed",
        "planning",
        "Micro",
        "micro ",
        "",
        None,
    ],
    "address_1": ["1 Main St.", "1 MAIN ST", "2 Mill Road, Unit 4", "--", None],
    "address_2": [None, None, "Suite 2"],
    "city": [
        "Port Town",
        "Port Town",
        "PORT TOWN.",
        "Port  Town",
        "Zürich",
        "Zürich",
        "東京",
        "",
        None,
    ],
    "state": ["North", "North", "North", "north\t", "South", "", None],
    "state_province": ["North", "North", "NORTH", None],
    "postal_code": ["12345", "12-345", "", None],
    "country": [
        "Examplia",
        "Examplia",
        "Examplia",
        "examplia!",
        "Käldmark",
        "SÃO TELUVIA",
        "042",
        "42",
        "日本",
        None,
    ],
    "phone": [
        "555 0100 111",
        "(555) 0100-111",
        "5550100222",
        "0000000000",
        "12345",
        "n/a",
        None,
        None,
        None,
    ],
    "website_url": [
        " HTTP://www.oak.example/a",
        "oak.example:80",
        "https://www.www.elm.example?\n",
        "http://",
        None,
    ],
    "street": ["1 Main St.", "3 Quay", "4 Quay", "5 Quay", "6 Quay", "", None],
}
_COORDINATES = [
    *[(f"40.00{step}", "-100.5") for step in range(6)] * 2,
    ("40,001", " -100,5 "),
    ("-100.5", "40.002"),
    ("4.01e1", "-100.5"),
    ("10.5", "179.9995"),
    ("10.5", "-179.9995"),
    ("90.000001", "12"),
    ("89.999", "-168"),
    ("-0.0", "0"),
    ("NaN", "-Infinity"),
    ("1.234,5", ""),
    ("12", None),
    (None, None),
]
_BROKEN_JSON = [
    "",
    " \n",
    "[",
    '[{"id": "cut',
    "[] trailing",
    "[][]",
    "[]]",
    "[],[]",
    "null",
    "7",
    '"text"',
    "<html>",
]
_EDGE_CASE_RECORDS = [
    {},
    record(
        "typed",
        latitude=40.25,
        phone=5550100,
        website_url=False,
        address_2={"b": [1, None], "a": "é"},
    ),
    record(None, name=None, City="Elsewhere", tags=[]),
    {**record("keys"), "a.b": 1, "": None, "record_side": "x", "rating": 4.5},
    record(7, name='brackets ] [ "quoted", and\nlines 🍺'),
]


def _generate_listing(rng: random.Random, listing_id: str | None) -> dict:
    latitude, longitude = rng.choice(_COORDINATES)
    values = {name: rng.choice(choices) for name, choices in _FIELD_VALUES.items()}
    return record(listing_id, latitude=latitude, longitude=longitude, **values)


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    ids = [*(f"id{number:02}" for number in range(70)), "", "ID01", "é", None]
    listings = {listing_id: _generate_listing(rng, listing_id) for listing_id in ids}
    rows = []
    # Ingest dates arrive out of order, one date is missing, and the feeds overlap.
    for day_offset in (0, 1, 4, 2, 6, 5):
        scheduled_at = _START + timedelta(days=day_offset)
        for feed_id, listing_ids in enumerate([ids[:50], ids[40:], ids[45:48], [None]]):
            if feed_id and rng.random() < 0.3:
                continue
            load_metadata = dict(feed_id=feed_id, ingest_date=scheduled_at.date())
            for listing_id in [
                *rng.choices(listing_ids, k=len(listing_ids)),
                *["id00"] * 20 * (feed_id == 0),
            ]:
                if rng.random() < 0.3:
                    field = rng.choice(list(_FIELD_VALUES))
                    listings[listing_id] = {
                        **listings[listing_id],
                        field: rng.choice(_FIELD_VALUES[field]),
                    }
                delay = timedelta(
                    seconds=rng.choice([-0.5, 0, 60, 86_400, 86_400.9, 86_401, 200_000])
                )
                rows.append(
                    {
                        **listings[listing_id],
                        **load_metadata,
                        "record_id": len(rows),
                        "loaded_at": scheduled_at + delay,
                    }
                )
            rows.append(
                {**load_metadata, "record_id": len(rows), "loaded_at": scheduled_at}
            )
    return _with_duplicates(rng, rows)


def _generate_api_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_page_body(start: int, count: int) -> str:
        return to_json_array(
            *(
                record(f"p{number}", city=f"City {number % 3}")
                for number in range(start, start + count)
            )
        )

    ok_response = (200, make_page_body(0, 2))
    totals = [
        "-1",
        "2.0",
        '"2.0"',
        '" 2"',
        "true",
        "[2]",
        "null",
        '"99999999999999999999"',
        '"002"',
        "0",
        '"2\\n"',
    ]
    runs = [
        (
            '{"total": 1150}',
            [[(200, make_page_body(page_index * 95, 97))] for page_index in range(12)],
        ),
        (
            '{"total": "1001"}',
            [
                [(200, make_page_body(page_index * 100, 100 if page_index < 10 else 1))]
                for page_index in range(11)
            ],
        ),
        (
            '{"total": 201}',
            [
                [(200, "[ ]")],
                [(200, to_json_array(None, *_EDGE_CASE_RECORDS, '{"id": "x"}', [1]))],
                [ok_response],
            ],
        ),
        (
            '{"total": 2}',
            [[(500, None), (None, None), ok_response], [(200, make_page_body(1, 2))]],
        ),
        ('{"total": 2}', [[ok_response, (429, "[]")]]),
        ('{"total": 2}', [[(503, ""), (503, ""), (503, ""), ok_response]]),
        ('{"total": 2}', [[(200, to_json_array(record("fine"), None))]]),
        (
            '{"total": 1400}',
            [[], [(200, "{}")], *([(200, body)] for body in _BROKEN_JSON)],
        ),
        *((f'{{"total": {total}}}', [[ok_response]]) for total in totals),
        *(
            (body, [[ok_response]])
            for body in (None, '{"Total": 2}', '[{"total": 2}]', '{"total": 2} x')
        ),
        *[('{"total": 2}', [[ok_response]])] * 3,
    ]
    metadata, responses = [], []
    for run_id, (body, pages) in enumerate(runs):
        # The last runs are reruns of the same feed, and the final one times out.
        run = dict(
            run_id=run_id,
            feed_id=min(run_id, len(runs) - 3),
            ingest_date=_START.date(),
            requested_at=_START,
        )
        metadata.append(
            {
                **run,
                "status_code": 200 if run_id < len(runs) - 1 else None,
                "body": body,
            }
        )
        for page_number, attempts in enumerate(pages, start=1):
            for status, page_body in attempts:
                fetched_at = _START + timedelta(
                    seconds=rng.choice([0, 599.999, 600, 7200, 7200.001])
                )
                response = dict(
                    run_id=run_id,
                    page=page_number,
                    fetched_at=fetched_at,
                    status_code=status,
                    body=page_body,
                )
                responses.append(
                    {
                        **response,
                        "response_id": len(responses),
                        "elapsed_ms": rng.randrange(900),
                    }
                )
    return {"api_meta": metadata, "api_pages": _with_duplicates(rng, responses)}


def _generate_landing_tables(rng: random.Random) -> dict[str, list[dict]]:
    relocated_record = record("id01", country="Newland")
    runs = [
        (
            3,
            [
                to_json_array(record("id01"), record("new")),
                to_json_array(relocated_record),
            ],
        ),
        (2, [to_json_array(record("id02"), record("id02", name="Second"))]),
        (1, [json.dumps([record("id03")], indent=2), "[]"]),
        (0, []),
        (None, []),
        (5, [to_json_array(record("short"))]),
        (1, [json.dumps(record("lone"))]),
        (
            2,
            [
                to_json_array(record("good"), None),
                to_json_array(record("good"), "text"),
                to_json_array([record("nested")]),
            ],
        ),
        (
            10,
            [
                json.dumps(_EDGE_CASE_RECORDS, indent=1),
                json.dumps(_EDGE_CASE_RECORDS, ensure_ascii=False),
            ],
        ),
        (0, _BROKEN_JSON),
    ]
    file_names = [
        "PART_1.json",
        "PART_2.json",
        "_hidden.json",
        "PART_1.JSON",
        "PART_1.json.bak",
    ]
    run_rows, file_rows = [], []
    for run_id, (total, contents) in enumerate(runs):
        # One valid run predates the archive and must not overwrite it.
        run = dict(
            run_id=run_id,
            ingest_date=date(2025, 3, 1 if run_id == 2 else 14 + run_id % 2),
        )
        run_rows.append({**run, "feed_id": run_id, "expected_total": total})
        for file_index, content in enumerate(contents):
            file = dict(
                file_id=len(file_rows),
                file_name=file_names[file_index % len(file_names)],
                content=content,
            )
            file_rows.append(
                {
                    **run,
                    **file,
                    "landed_at": _START + timedelta(seconds=rng.random() * 40_000),
                }
            )
    return {"landing_runs": run_rows, "landing_files": file_rows}


def _generate_reviews(rng: random.Random, ids: list[str]) -> list[dict]:
    pairs = [rng.sample([*ids, "unknown"], 2) for _ in range(20)]
    labels = [True, False, None]
    return [
        dict(
            review_id=review_id,
            left_id=left,
            right_id=right,
            reviewed_at=_START,
            is_same=labels[review_id % 3],
        )
        for review_id, (left, right) in enumerate([*pairs, *map(reversed, pairs)])
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(all_rows, len(all_rows))
