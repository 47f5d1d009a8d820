"""Small synthetic test tables of edge-case values that commonly break jobs.

Values are drawn from short lists, so key collisions, tied counts and duplicate rows are frequent.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from starloom.model import DIMENSIONS, F_ORDER, ORDER_FEED
from starloom.sources.records import LOOKUP_TABLES, ORDER_TABLES

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES = ["Ann", "ann", " Ann", "Anna", "Zoé", "Zoé", "Яна", "", "An～", "An\U0001f9f6"]

PRICES = [
    "0",
    "-0.05",
    "-25",
    "0.01",
    "24.99",
    "25",
    "4.95",
    "199999999.99",
    "9999999999999.99",
]

VALUES_BY_FIELD = {
    "name": NAMES,
    "email": [
        "a@example.com",
        "A@Example.com ",
        "É@example.com",
        "é@example.com",
        "",
        " ",
    ],
    "address": ['1 "Mill", Lane', "2 Mill\r\nLane\\", "\t", "", "～", "\U0001f3e0"],
    "birthday": [date(1900, 1, 1), date(1980, 2, 29), date(2001, 12, 31)],
    "description": ["", "x" * 30_000 + "a", "x" * 30_000 + "b"],
    "type": ["toys", "Toys", "toys ", "decor", "", "разное"],
    "price": [Decimal(price) for price in PRICES],
    "status": [
        "created",
        "in progress",
        "delivery",
        "done",
        "done",
        "Done",
        "done ",
        "",
        "lost",
    ],
    "created_date": [
        date(2021, 12, 31),
        date(2024, 2, 29),
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2024, 7, 31),
        date(2024, 9, 30),
        date(2024, 10, 1),
    ],
}

# Boundary values at and around the watermarks, run dates and load time used by the trial runs.
TIMESTAMPS = [
    datetime(1900, 1, 1),
    datetime(2023, 1, 14, 2, 30),
    datetime(2023, 1, 15),
    datetime(2024, 1, 14),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 10, 1),
    datetime(2024, 10, 1),
    datetime(2024, 10, 1, 0, 0, 0, 1),
    datetime(2025, 1, 1, 2),
]


def generate_edge_case_tables(seed: int):
    """Generate rows for all thirteen tables, enforcing only the warehouse's few constraints."""
    rng = Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_values(columns):
        return {
            name: maybe_null(rng.choice(VALUES_BY_FIELD[name.split("_", 1)[1]]))
            for name in columns
        }

    def random_order_state():
        state = random_values(["order_created_date", "order_status"])
        days = rng.choice([None, None, -3, 0, 1, 4, 400])
        start = state["order_created_date"] or date(2024, 1, 1)
        return state | {
            "order_completion_date": None if days is None else start + timedelta(days)
        }

    tables = {}
    for entity, size in (("craftsman", 14), ("product", 30), ("customer", 60)):
        table = DIMENSIONS[entity]
        keys = [random_values(table.natural_key) for _ in range(size)]
        tables[table] = [
            {table.id_column: index, "load_dttm": rng.choice(TIMESTAMPS)}
            | rng.choice(keys)
            | random_values(table.attributes)
            for index in range(-1, size)
        ]

    def random_member_id(table):
        # Skew towards low ids. The two highest ids are orphans with no dimension row.
        return int(rng.random() ** 2 * (len(tables[table]) + 2)) - 1

    facts = [
        {table.id_column: random_member_id(table) for table in DIMENSIONS.values()}
        | random_order_state()
        for _ in range(400)
    ]
    tables[F_ORDER] = [
        row | {"order_id": index * 3, "load_dttm": rng.choice(TIMESTAMPS)}
        for index, row in enumerate(facts + rng.sample(facts, 40))
    ]

    def random_source_row():
        existing_fact = rng.choice(facts[:40])
        row = random_order_state() | {
            "order_id": maybe_null(rng.randrange(60) << rng.choice([0, 0, 40]))
        }
        if rng.random() < 0.7:
            row["order_created_date"] = existing_fact["order_created_date"]
        for table in DIMENSIONS.values():
            members = tables[table]
            row |= members[(existing_fact[table.id_column] + 1) % len(members)]
            row |= random_values(
                rng.choice([(), (), table.attributes, table.natural_key])
            )
            row[table.id_column] = maybe_null(rng.randrange(7))
        return row

    for source_tables, size in ((ORDER_TABLES, 120), (LOOKUP_TABLES, 9)):
        for table in source_tables:
            rows = [random_source_row() for _ in range(size)]
            tables[table] = rows + rng.sample(rows, size // 4)

    # The first delivery predates most stored load timestamps, and update times can tie or fall after it.
    delivery_times = [
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 10, 1, 0, 0, 0, 1),
        TIMESTAMPS[-1],
    ]
    messages = [
        random_source_row()
        | {
            "order_id": maybe_null(rng.randrange(25) << rng.choice([0, 40])),
            "source": rng.choice(["src1", "Src1", "ext"][: 2 + index % 2]),
            "updated_at": maybe_null(rng.choice(TIMESTAMPS[3:])),
            "delivered_at": delivered_at,
        }
        for index, delivered_at in enumerate(delivery_times)
        for _ in range(90)
    ]
    tables[ORDER_FEED] = messages + rng.sample(messages, 40)
    return tables
