"""Small edge-case tables with many nulls, ties, duplicates, orphaned foreign keys and hot keys.

All names, addresses and phone numbers here are made up for the tests.
"""

import random
from datetime import datetime, timedelta

NAMES = ["Ann", "ann", " Ann ", "Zoë", "Straße", "STRASSE", "Юля", ""]
TITLES = [
    "Alpha",
    "Alpha ",
    "alpha",
    "Atlas",
    "Ärger",
    " Apex",
    "\U0001f3ac Cut",
    "～",
    "NULL",
    "",
    "L" * 70,
]
TEXTS = [
    "a quiet tale",
    'say "hi", twice',
    "back\\slash\\",
    "one\ntwo\r\nthree\r",
    " padded\t",
    "\\N",
    "NULL",
    "",
]
EMAILS = [
    "a@one.example",
    " A@One.Example ",
    "b@two.example",
    "c@x@y",
    "d@",
    "@",
    "no-at",
    "É@É.example",
    "",
]
PHONES = ["+999 555-0101", "(999) 5550101", "999 555 0102", "555 0103", "12345", "n/a"]
AMOUNTS = ["0.99", "0.99", "2.99", "4.99", "-2.99", "0.00", "299.00"]
# Default job cutoffs, month ends, and the two US daylight saving time transitions.
BASE_TIMESTAMPS = [
    "2023-12-31 23:30",
    "2024-03-10 01:30",
    "2024-05-31 23:30",
    "2024-06-30 23:30",
    "2024-09-30 23:30",
    "2024-11-03 00:30",
    "2024-11-27 23:30",
    "2024-11-30 23:30",
]
OFFSETS = [0, 0, 300, 300.000001, 1_800, 1_800, 3_600, 3_600.000001, 5_400, 7_200]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def pick_foreign_key(max_id):
        """Return a foreign key that may be null or unmatched, and is the hot key 1 about a third of the time."""
        return pick_or_null([1] * (max_id // 2) + list(range(1, max_id + 2)))

    def add_random_offset(start):
        return (
            None
            if start is None
            else pick_or_null([start + timedelta(seconds=offset) for offset in OFFSETS])
        )

    def make_timestamp():
        return add_random_offset(datetime.fromisoformat(rng.choice(BASE_TIMESTAMPS)))

    def make_person():
        return {
            "first_name": pick_or_null(NAMES),
            "last_name": pick_or_null(NAMES[:5]),
            "store_id": pick_or_null([1, 1, 2, 3]),
        }

    def make_bridge_rows(left_key, max_left_id, right_key, max_right_id, count):
        pairs = {
            (pick_foreign_key(max_left_id) or 1, pick_foreign_key(max_right_id) or 1)
            for _ in range(count)
        }
        return [
            {left_key: left_id, right_key: right_id}
            for left_id, right_id in sorted(pairs)
        ]

    def make_film():
        return {
            "title": pick_or_null(TITLES),
            "description": pick_or_null(TEXTS),
            "release_year": pick_or_null([1999, 2009, 2010, 2019, 2020]),
            "rental_duration": pick_or_null([0, 1, 3, 3, 7]),
            "rental_rate": pick_or_null(["0.00", "0.99", "2.99", "4.99"]),
            "length": pick_or_null([-1, 0, 59, 60, 90, 120, 121, 1440]),
            "replacement_cost": pick_or_null(["9.99", "999.99"]),
            "rating": pick_or_null(["G", "PG", "PG-13", "R", "NC-17", "g", " R", ""]),
        }

    def make_rental():
        rental_date = make_timestamp()
        return_date = rng.choice(
            [add_random_offset(rental_date), make_timestamp(), make_timestamp(), None]
        )
        return {
            "rental_date": rental_date,
            "inventory_id": pick_foreign_key(50),
            "customer_id": pick_foreign_key(30),
            "return_date": return_date,
        }

    def make_payment():
        rental = rentals[min(pick_foreign_key(300) or 1, 300) - 1]
        return {
            "customer_id": pick_or_null(
                [rental["customer_id"], rental["customer_id"], pick_foreign_key(30)]
            ),
            "staff_id": pick_foreign_key(8),
            "rental_id": pick_or_null([rental["rental_id"]] * 20 + [999]),
            "amount": pick_or_null(AMOUNTS),
            "payment_date": rng.choice(
                [add_random_offset(rental["rental_date"])] * 3 + [make_timestamp()]
            ),
            "recorded_at": make_timestamp(),
        }

    def make_change_event():
        op = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        changed_at = datetime(2025, 1, rng.randint(10, 20))
        timestamps = {
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(days=rng.randint(0, 12)),
        }
        return {
            "op": op,
            "rental_id": 280 + (pick_foreign_key(30) or 1),
            **timestamps,
            **({} if op == "delete" else make_rental()),
        }

    def make_payment_import_line():
        row = rng.choice(
            [
                rng.choice(payments),
                make_payment() | {"payment_id": 390 + (pick_foreign_key(20) or 1)},
            ]
        )
        row = row | {
            "payment_date": row["payment_date"]
            and row["payment_date"].replace(microsecond=0)
        }
        columns = (
            "payment_id",
            "customer_id",
            "staff_id",
            "rental_id",
            "amount",
            "payment_date",
        )
        fields = ["" if row[column] is None else str(row[column]) for column in columns]
        if rng.random() < 0.3:
            fields[rng.randrange(6)] = rng.choice(
                ["x", " 1", "1,5", "payment_id", "2025-02-30 10:00:00", ""]
            )
        return {"file_name": "tills.csv", "raw_line": pick_or_null([",".join(fields)])}

    def make_rows(id_column, count, make_row):
        return [{id_column: row_id, **make_row()} for row_id in range(1, count + 1)]

    rentals = make_rows("rental_id", 300, make_rental)
    payments = make_rows("payment_id", 400, make_payment)
    changes = make_rows("change_id", 90, make_change_event)
    category_names = ["Comedy", "Comedy", "comedy", "Comedy ", None, "Drama", "影絵"]
    return {
        "film": make_rows("film_id", 40, make_film),
        "category": [
            {"category_id": category_id, "name": name}
            for category_id, name in enumerate(category_names, start=1)
        ],
        "film_category": make_bridge_rows("film_id", 40, "category_id", 7, 110),
        "actor": make_rows("actor_id", 30, make_person),
        "film_actor": make_bridge_rows("actor_id", 30, "film_id", 40, 60),
        "inventory": make_rows(
            "inventory_id",
            50,
            lambda: {"film_id": pick_foreign_key(40), "store_id": pick_or_null([1, 2])},
        ),
        "rental_customer": make_rows(
            "customer_id",
            30,
            lambda: {
                **make_person(),
                "email": pick_or_null(EMAILS + [None] * 6),
                "phone": pick_or_null(PHONES + [None] * 6),
                "account_type": pick_or_null(
                    ["personal"] * 8 + ["business", "Personal"]
                ),
            },
        ),
        "staff": make_rows("staff_id", 8, make_person),
        "rental": rentals,
        "payment": payments + rng.choices(payments[:10], k=40),
        "rental_change": changes + rng.choices(changes, k=15),
        "payment_import": make_rows("line_id", 80, make_payment_import_line),
    }
