"""A small synthetic retail dataset that covers edge cases.

Values are sampled from short lists so that ties, duplicates and boundary cases are common.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

CATEGORIES = [
    (1, "Accessories"),
    (3, "Grocery"),
    (4, "grocery"),
    (5, "Body Care"),
    (6, "Whls_Grocery"),
    (7, "WHLS_SELLING SUPPLIES"),
    (8, "Local Love"),
    (9, "events"),
    (10, " Gift Card"),
    (11, None),
    (12, None),
    (13, "WhlsXGrocery"),
]
SUBCATEGORIES = [
    *[
        (category_id, f"Shelf {category_id % 7}", category_id)
        for category_id, _ in CATEGORIES
    ],
    (20, None, 3),
    (21, "No parent", None),
    (22, "Lost parent", 77),
    (26, "Sundries", 6),
]
EDGE_CASE_PRODUCT_IDS = [*range(1, 25), 86, 2000, -5, 2**62]
PRODUCT_NAMES = [
    "Oats",
    "oats",
    " Oats",
    "Rye whls",
    "WHLS Rice",
    "100% cocoa",
    "100x cocoa",
    "NØRD salt",
    "🌾 Spelt",
    "",
    None,
]
DESCRIPTIONS = [
    'a "b", c',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    " pad ",
    "",
    '""',
    "\\N",
    None,
]
PRODUCT_RULES = [
    (1, "each", "ACCESSORIES"),
    (2, "each", None, None, "WHLS"),
    (3, "each", None, None, "0%", 3, 4),
    (4, "each", None, None, None, 4, 5),
    (5, "each", None, None, None, 9, None),
    (6, "each", None, None, None, 12, 10),
    (7, "Each", "Grocery"),
    (8, "local", None, 20, "nørd"),
    (9, "local", None, None, None, -9, 1),
]
CATALOG_EDITS = [
    ("name_category", {"category_id": 16, "new_name": "Other"}),
    ("name_category", {"category_id": 12, "new_name": "Body Care"}),
    ("name_category", {"category_id": 12}),
    ("name_subcategory", {"subcategory_id": 30, "new_name": "First name"}),
    ("name_subcategory", {"subcategory_id": 30, "new_name": "Second name"}),
    ("name_subcategory", {"subcategory_id": 31, "new_name": "Unplaced"}),
    ("name_subcategory", {"subcategory_id": 32}),
    ("name_subcategory", {"subcategory_id": 5, "new_name": "Renamed"}),
    ("move_subcategory", {"subcategory_id": 30, "to_category_id": 5}),
    ("move_subcategory", {"subcategory_id": 30, "to_category_id": 8}),
    ("move_subcategory", {"subcategory_id": 30}),
    ("move_subcategory", {"subcategory_id": 99, "to_category_id": 8}),
    ("move_subcategory", {"subcategory_id": 13, "to_category_id": 55}),
    ("move_product", {"product_id": 2, "to_subcategory_id": 30}),
    ("move_product", {"product_id": 7, "to_subcategory_id": 31}),
    ("move_product", {"product_id": 7, "to_subcategory_id": 99}),
    ("move_product", {"product_id": 777, "to_subcategory_id": 30}),
    *[
        (
            "move_named",
            {"subcategory_id": source, "name_text": text, "to_subcategory_id": target},
        )
        for source, text, target in [
            (3, "O", 4),
            (4, "o", 5),
            (3, "ats", 7),
            (26, "no prod", 8),
        ]
    ],
    ("move_named", {"subcategory_id": 6, "to_subcategory_id": 1}),
    ("merge_category", {"category_id": 8, "to_category_id": 1}),
    ("merge_category", {"category_id": 8, "to_category_id": 3}),
    ("merge_category", {"category_id": 3, "to_category_id": 4}),
    ("Merge_Category", {"category_id": 5, "to_category_id": 1}),
]
CUSTOMER_IDS = [
    None,
    None,
    "Unknown",
    "unknown",
    "",
    "7",
    "007",
    " 7",
    "a",
    "A",
    "é",
    "100000001",
]
BOUNDARY_DATES = [
    "2018-12-31",
    "2019-01-01",
    "2020-02-29",
    "2020-12-31",
    "2021-01-01",
    "2021-06-21",
    "2021-06-22",
    "2021-09-19",
    "2021-09-20",
    "2021-10-02",
    "2021-10-03",
    "2021-12-18",
    "2021-12-19",
    "2021-12-31",
    "2022-01-01",
    None,
]
TIMES = ["00:00:00", "02:30:00", "10:00:00", "10:30:00", "11:00:01", "23:59:59"]
INVALID_TIMES = [
    "24:00:00",
    "09:15",
    "9:15:00",
    " 09:15:00",
    "09:15:00\n",
    "09:60:00",
    "",
    None,
]
AMOUNTS = [
    "0.01",
    "2.00",
    "2.00",
    "5.25",
    "37.50",
    "75.00",
    "0.00",
    "-2.00",
    "-37.50",
    None,
]
EXPORT_CELLS = [
    (
        ["2019-02-01", "2020-02-29", ""],
        ["2021-02-29", "2021-2-3", "0000-01-01", "02/01/2021"],
    ),
    (["10:00:00", " 10:00:00 ", "noon", ""], ["\t"]),
    (
        ["1", "2", "9001", " 9002", "09003", "9004", ""],
        ["-1", "+1", "1.0", "٣", "9" * 20, "1\n"],
    ),
    (["007", "7", "Unknown", ""], ['"7"']),
    (["1", "17", ""], ["4.03E+11", "x"]),
    (["1", "0.00005", "-0.00005", ""], ["1000000", ".5", "5.", "1e2"]),
    (["2.50", ""], ["$2.50"]),
    (["1.005", ""], ["#VALUE!", "NaN"]),
    (["2.675", "-2.675", "999999.994", ""], ["999999.995", "1,204.50", "\t1"]),
]
RAW_MONEY_STRINGS = [
    "4.50",
    "$4.50",
    " 1,204.00 ",
    "4.505",
    "-4.505",
    "$ 4",
    "free",
    "9" * 12,
    "",
    None,
]


def tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice
    orders = _orders(rng)
    lines = _lines(rng)
    return {
        "pos_categories": CATEGORIES,
        "pos_subcategories": SUBCATEGORIES,
        "pos_products": _products(rng),
        "pos_orders": rng.sample(orders, len(orders)),
        "pos_lines": rng.sample(lines, len(lines)),
        "product_rules": PRODUCT_RULES,
        "catalog_edits": [
            {"edit_id": edit_id, "kind": kind, **values}
            for edit_id, (kind, values) in enumerate(CATALOG_EDITS)
        ],
        "sales_export": _sales_export(rng),
        "product_export": [
            (
                row_id,
                choice([*EDGE_CASE_PRODUCT_IDS[:12], *range(500, 520), None]),
                choice(["Grocery", " Grocery ", "grocery", "Oats", " ", None]),
                choice(["Oats", "Oats ", "Grocery", "", None]),
                choice(PRODUCT_NAMES),
                choice(RAW_MONEY_STRINGS),
                choice(RAW_MONEY_STRINGS),
            )
            for row_id in range(70)
        ],
        "line_corrections": _corrections(rng),
        "card_replacements": _replacements(rng),
    }


def _products(rng: random.Random) -> list[tuple]:
    subcategory_ids = [
        3,
        3,
        3,
        4,
        6,
        7,
        *[key for key, _, _ in SUBCATEGORIES],
        None,
        404,
        6,
        6,
        9,
        7,
    ]
    prices = [
        "2.00",
        "8.00",
        "3.33",
        "4.50",
        "0.01",
        "0.00",
        "-4.00",
        "999999.99",
        None,
    ]
    texts = (PRODUCT_NAMES, DESCRIPTIONS)
    attributes = (prices, prices, [True, False, None], ["007", ""])
    return [
        (
            product_id,
            *map(rng.choice, texts),
            subcategory_id,
            *map(rng.choice, attributes),
        )
        for product_id, subcategory_id in zip(
            EDGE_CASE_PRODUCT_IDS, subcategory_ids, strict=True
        )
    ]


def _orders(rng: random.Random) -> list[tuple]:
    orders = []
    for order_id in range(1, 401):
        customer_id = (
            rng.choice(CUSTOMER_IDS)
            if order_id % 2
            else f"c{int(rng.expovariate(1 / 30))}"
        )
        random_date = date(2019, 1, 1) + timedelta(rng.randrange(1096))
        order_date = rng.choice(BOUNDARY_DATES) if rng.random() < 0.3 else random_date
        pos_fields = rng.choice(["Card", "card", "Cash", None]), rng.choice(
            ["Till 1", "Till 1", None]
        )
        orders.append(
            (
                order_id,
                customer_id,
                order_date,
                rng.choice(TIMES * 3 + INVALID_TIMES),
                *pos_fields,
            )
        )
    null_date_row = (401, "never dated")
    all_null_row = ()
    null_id_row = (None, "no order", "2017-01-01")
    return [
        *orders,
        *rng.choices(orders, k=60),
        null_date_row,
        all_null_row,
        all_null_row,
        null_id_row,
    ]


def _lines(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    order_ids = [*range(1, 380), 401, 401, 999, None, *[7] * 40]
    product_ids = [*EDGE_CASE_PRODUCT_IDS, *[1, 2, 3, 4] * 8, None, None, 404]
    lines = [
        (
            i * 1_009,
            choice(order_ids),
            choice(product_ids),
            choice(["1", "2.5", "0.0001", "0", "-1", None]),
            choice(["1.00", "0.00", None]),
            choice(["2.00", "2.00", "2.50", "0.00", None]),
            choice(AMOUNTS),
            choice([0.0, -0.0, 0.1, 1e-7, float("inf"), float("nan"), None]),
        )
        for i in range(-5, 2400)
    ]
    return [*lines, *[(i, 5, i, "1", None, "1.00", "999999.99") for i in range(1, 9)]]


def _sales_export(rng: random.Random) -> list[tuple]:
    def make_csv_line() -> str:
        return ",".join(
            rng.choice(dirty if rng.random() < 0.06 else valid)
            for valid, dirty in EXPORT_CELLS
        )

    lines = [make_csv_line() for _ in range(400)]
    lines += [
        *lines[:20],
        None,
        "",
        ",,,,,,,,",
        "a,b",
        "order_date,order_time",
        " order_date,x",
    ]
    rng.shuffle(lines)
    return [
        (row_id, rng.choice(["2019.csv", "2020.csv"]), line)
        for row_id, line in enumerate(lines)
    ]


def _corrections(rng: random.Random) -> list[tuple]:
    corrections = []
    for change_id in range(150):
        change = (
            change_id,
            rng.randrange(-15, 30) * 1_009,
            f"2021-01-0{rng.randint(1, 3)} 10:00:00",
        )
        values = (
            rng.choice([1, 2, 888, None]),
            rng.choice([1, None]),
            "1",
            rng.choice(AMOUNTS),
        )
        corrections.append(
            (*change, True) if rng.random() < 0.3 else (*change, False, *values)
        )
    return corrections + rng.choices(corrections, k=20)


def _replacements(rng: random.Random) -> list[tuple]:
    card_ids = [*CUSTOMER_IDS, *[f"c{i}" for i in range(40)]]
    edges = [(rng.choice(card_ids), rng.choice(card_ids)) for _ in range(25)]
    edges += [(f"x{i}", f"x{i + 1}") for i in range(12)]
    edges += [
        ("self", "self"),
        ("a", "A"),
        ("A", "a"),
        ("😀", "￮"),
        ("only Unknown", "Unknown"),
    ]
    return [(replacement_id, *edge) for replacement_id, edge in enumerate(edges)]
