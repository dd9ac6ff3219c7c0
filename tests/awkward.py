"""Generate a small edge-case dataset covering all input tables.

All values are synthetic, including the corrupted text. The data has nulls in every nullable column, non-finite
numbers, ties, boundary timestamps, timestamps in a daylight saving gap, cycles and dangling references.
Most tables are skewed, with one hot key and one heavily duplicated row making up a large share of the data.
"""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

MICROSECOND = timedelta(microseconds=1)

EDGE_CASE_NUMBERS = [
    *(None, math.nan, math.inf, -math.inf, 0.0, -0.0),
    *(
        1.005,
        -1.005,
        2.675,
        0.125,
        0.004999,
        1e-7,
        5e-324,
        0.01,
        0.001,
        1000.0,
        999.9999999999999,
    ),
    *(9999999999.994, 9999999999.995, -1e10, 1e23, 1e300),
]
EDGE_CASE_RATES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -0.0,
    0.005,
    0.045,
    0.05,
    0.1,
    1.0,
    1.01,
    -0.02,
    99.994,
    99.995,
    -100.0,
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "A",
        "a",
        " a ",
        "null",
        "\\N",
        "NaN",
        "#x",
        '"',
        '""',
        'a,"b"',
        "\\",
        'x\\"',
        "\\\\",
    ),
    *(
        "one\ntwo",
        "one\r\ntwo",
        "end\r",
        "\n",
        "\t",
        "é",
        "é",
        "\U0001f381",
        "￮",
        "﻿x",
        "a b",
    ),
]
EDGE_CASE_PROPERTIES = [
    *(
        None,
        "",
        " ",
        "{}",
        " {} ",
        "[]",
        '[{"k": 1}]',
        "7",
        "null",
        '"k"',
        "{",
        '{"k": 1',
        '{"k": 1} x',
        '{"k": 1}{}',
    ),
    *(
        '{"k": 1}, {"k": 2}',
        '{"k": 1}]',
        '{"k": 1,}',
        "{'k': 1}",
        "{k: 1}",
        '{"k": 01}',
        '{"k": NaN}',
        '{"k": +1}',
    ),
    *(
        '{"k": 1 /* c */}',
        '{"x": "a\nb"}',
        '{"x": "\\q"}',
        '{"x": [1, 2}',
        '{"x": tru}',
        '{"x": 1.}',
        "﻿{}",
    ),
    *(
        '{"k": 17}',
        '{"k": "17"}',
        '{"k": ""}',
        '{"k": 17.0}',
        '{"k": 1e2}',
        '{"k": -0}',
        '{"K": 3}',
        '{"k": true}',
    ),
    *(
        '{"k": 9223372036854775807}',
        '{"k": 9223372036854775808, "flags": [1]}',
        '{"k": -9223372036854775808}',
    ),
    *(
        '{"k": {"k": 1}, "flags": []}',
        '{"k": [1], "client": {"build": 2}}',
        '{"\\u006b": 5}',
    ),
    *(
        '{"_end": {"a": 1}, "k": 2}',
        '{"client": {"os": "", "build": 1.5}}',
        '{"client": "{\\"os\\": \\"a\\"}"}',
    ),
    *(
        '{"k": 4, "k": 4, "x": {"y": 1, "y": 2}}',
        '{"client": {"os": "a", "os": "a"}}',
        '{"client": "", "k": 1}',
    ),
    *(
        '{"client": {"os": "t\\u00e9los \\"x\\"", "build": 412}}',
        '{"client": {"os": 9, "build": "412"}, "k": 1}',
    ),
    *(
        '{"client": {"os": {"a": {"b": 1, "b": 2}, "build": 7}, "build": 3}, "k": 1}',
        '{"flags": ""}',
    ),
    *('{"client": {"os": null, "build": null}}', '{"client": [{"os": "a"}], "k": 2}'),
    *(
        '{"client": {"os": ["a"], "build": {"os": "b"}}}',
        '{"client": {"os": true}}',
        '{"client": {"os": "{}"}}',
    ),
    *(
        '{"client": {"build": 99999999999999999999, "os": "\\ud83c\\udf81"}}',
        '{"client": {"os": "\\"a\\""}}',
    ),
    *(
        '{"x": "\\": ", "client": {"os" : "9"}}',
        '{"client": {"os": "true"}}',
        '{"client": {"os": -1.5e3}}',
    ),
    *(
        '{"flags": [null, 1, "a", [2], {"b": 3}]}',
        '{"flags": "beta", "k": 1}',
        '{"flags": {"a": 1}, "k": 1}',
    ),
    '{"trace": "' + "x" * 70_000 + '", "k": 8}',
]
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "?",
        "/a",
        "/a?",
        "/a#b?c=1",
        "/a?b=1#c=2",
        "/a?b=1&&b=2&",
        "/a?=&=x&y=&z",
        "/a?b=c=d?e",
    ),
    *("no url?a b= c", "/a?utm_source=mail"),
    *(
        "/a?x=%41%2b+%2541",
        "/a?x=100%&y=%4&z=%zz%%41",
        "/a?%3D=%26",
        "/a?x=%C3%A9é%c3",
        "/a?x=%F0%9F%8E%81%F0%9F%8E",
    ),
    *(
        "/a?x=%ED%A0%80%ed%bf",
        "/a?x=%C0%80%E0%80%80%F4%90%80%80%FF",
        "/a?x=%E2%82é",
        "/a?x=a\nb&y=%00",
        "/a?x=%-1%+1",
    ),
    "/a?" + "&".join(f"p{n}={n}" for n in range(300)),
]
EDGE_CASE_ORDER_LINES = [
    *(
        "",
        ",,,,",
        "a,b",
        "r1,2024-03-01,1,1.00,x,y",
        'r1,2024-03-01,1,1.00,"open',
        'r1,2024-03-01,1,1.00,a"b',
    ),
    *(
        'r1,2024-03-01,1,1.00, "late quote"',
        'r1,2024-03-01,1,1.00,"a"b',
        " ,2024-03-01,1,1,",
        '"",2024-03-01,1,1,',
    ),
    *(
        "r1,2023-02-29,1,1,",
        "r1,2024-3-01,1,1,",
        "r1,0000-01-01,1,1,",
        "r1,2024-13-01,1,1,",
        "r1,2024-03-01T00,1,1,",
    ),
    *(
        "r1,２０２４-03-01,1,1,",
        "r1,2024-03-01,0,1,",
        "r1,2024-03-01,-1,1,",
        "r1,2024-03-01,1234567890,1,",
    ),
    *(
        "r1,2024-03-01,\t1,1,",
        "r1,2024-03-01,٣,1,",
        "r1,2024-03-01,1,1.,",
        "r1,2024-03-01,1,.5,",
    ),
    *("r1,2024-03-01,1,1.234,", "r1,2024-03-01,1,+1,"),
    *("r1,2024-03-01,1,12345678901,", "r1,2024-03-01,1,1e2,", 'r1,2024-03-01,"1\n",1,'),
    *(
        "r1,2024-02-29,007,-0.5,",
        'r1, 2024-03-01 ," 4 ",9999999999.99,"a, ""b"" \\"',
        "R1,1500-01-01,999999999,0,  ",
    ),
    *(
        '"r,2",2024-03-02,2,3.1,""""',
        "r3,2024-03-02,2,3.1, \U0001f381 ",
        'r4,2024-03-02,2,3.1,"a\nb"',
    ),
    'r5,2024-03-02,2,3.1,"' + 'long ""text"", ' * 5_000 + '"',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the generated rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        **_generate_activity_tables(rng),
        **_generate_account_tables(rng),
        **_generate_catalogue_tables(rng),
        **_generate_sales_tables(rng),
        **_generate_partner_tables(rng),
        **_generate_tpch_tables(rng),
    }


def _key(rng: random.Random, max_key: int, nulls: float = 0.06) -> int | None:
    """Return a nullable random key up to ``max_key``, skewed so that over a third of the keys are 1."""
    return (
        None
        if rng.random() < nulls
        else 1 if rng.random() < 0.36 else rng.randint(1, max_key)
    )


def _random_boundary_time(rng: random.Random) -> datetime:
    """Return a timestamp near a time boundary used by a job, or in New York's daylight saving gap."""
    boundary = rng.choice(
        [
            datetime(2024, 3, 10, 2),
            datetime(2024, 3, 15),
            datetime(2024, 3, 16),
            datetime(2024, 4, 1),
        ]
    )
    offset_days = rng.choice([0, 0, 0, 0, rng.randint(-3, 30)])
    return (
        boundary
        + timedelta(days=offset_days, minutes=30 * rng.randint(-3, 3))
        + MICROSECOND * rng.choice([0, 0, 1, -1])
    )


def _number(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < 0.3
        else rng.randint(-200, 9_000) / rng.choice([1, 100, 1000])
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    )
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_activity_tables(rng: random.Random) -> dict[str, list[dict]]:
    event_types = (
        ["view"] * 2
        + ["click"] * 3
        + ["purchase"] * 2
        + ["error", "CLICK", "view ", "", "é", None]
    )
    delays = [timedelta(minutes=minutes) for minutes in (-5, 0, 10, 40, 70, 3000)]
    delays.append(timedelta(minutes=70) + MICROSECOND)
    events = []
    for event_id in rng.sample(range(-50, 5_000), 1_200):
        account_id = _key(rng, 90)
        event_time = _random_boundary_time(rng)
        # Accounts with consecutive IDs share devices, which links them into connected components.
        device_id = rng.choice(
            [
                None,
                1000 + (account_id or 0),
                1001 + (account_id or 0) * (account_id != 40),
            ]
        )
        events.append(
            {
                "event_id": event_id,
                "account_id": account_id,
                "device_id": (
                    device_id
                    if (account_id or 0) < 75
                    else rng.choice([None, account_id])
                ),
                "event_type": rng.choice(event_types),
                "event_time": None if rng.random() < 0.04 else event_time,
                "received_at": event_time + rng.choice(delays),
                "product_id": _key(rng, 45),
                "event_value": _number(rng),
                "page_url": (
                    EDGE_CASE_URLS[len(events) % len(EDGE_CASE_URLS)]
                    if len(events) < 200
                    else "/p?q=1"
                ),
                "props": (
                    EDGE_CASE_PROPERTIES[len(events) % len(EDGE_CASE_PROPERTIES)]
                    if len(events) < 200
                    else '{"k": 1}'
                ),
            }
        )
    events[0].update(
        account_id=1,
        event_type="click",
        product_id=1,
        event_time=datetime(2024, 3, 15),
        page_url="/?a=1",
    )
    return {"activity_log": _with_duplicates(rng, events)}


def _generate_account_tables(rng: random.Random) -> dict[str, list[dict]]:
    segments = [None, "consumer", "consumer", "Consumer", "staff"]
    # Covers a long chain, a cycle with a tail, a self-reference, a missing referrer and an account with many referrals.
    referrers = {n: n - 1 for n in range(2, 40)} | {
        40: 42,
        41: 40,
        42: 41,
        43: 42,
        44: 43,
        45: 45,
        46: 999,
        47: None,
    }
    accounts = [
        {
            "account_id": account_id,
            "full_name": rng.choice(EDGE_CASE_TEXTS),
            "email": rng.choice(
                [
                    None,
                    "",
                    f"user{account_id % 60}@shop.example",
                    f" USER{account_id % 7}@shop.example ",
                ]
            ),
            "segment": rng.choice(segments),
            "credit_cents": rng.choice([None, 0, -5, 100]),
            "address": rng.choice(
                [
                    None,
                    {"country": None},
                    {"country": "DE"},
                    {"country": "us ", "postcode": "1"},
                ]
            ),
            "referrer_id": referrers.get(account_id, 47 if account_id > 1 else None),
            "created_at": datetime(2023, 1, 1),
            "updated_at": (
                datetime(2024, 3, 10, 2)
                if account_id == 1
                else _random_boundary_time(rng)
            ),
        }
        for account_id in range(1, 81)
    ]
    updates = [
        {
            "update_id": update_id,
            "account_id": _key(rng, 95, nulls=0),
            "change_kind": rng.choice(
                ["insert", "update", "update", "update", "delete", "UPDATE", "merge"]
            ),
            "changed_at": _random_boundary_time(rng),
            "received_at": _random_boundary_time(rng),
            "email": rng.choice(EDGE_CASE_TEXTS),
            "segment": rng.choice(segments),
            "credit_cents": rng.choice([None, 0, 7]),
        }
        for update_id in range(500)
    ]
    return {"accounts": accounts, "account_updates": _with_duplicates(rng, updates)}


def _generate_catalogue_tables(rng: random.Random) -> dict[str, list[dict]]:
    titles = [
        *EDGE_CASE_TEXTS,
        "  Two \t\x0b WORDS\x0c",
        "no break",
        "ＦＵＬＬ ﬁne",
        "Å Å",
    ]
    tags = [None, "", "a", "a", "A", "a ", "b"]
    parent_ids = {n: n - 1 for n in range(2, 12)}
    parent_ids |= {
        12: 16,
        13: 12,
        14: 13,
        15: 14,
        16: 15,
        17: 14,
        18: 17,
        19: 19,
        20: 777,
    }
    embedding_values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        2.0,
        -2.0,
        0.1,
        3e38,
    ]
    return {
        "products": [
            {
                "product_id": product_id,
                "category_id": _key(rng, 33),
                "title": titles[product_id % len(titles)],
                "description": rng.choice([*titles, "many words " * 5_000]),
                "price_cents": rng.choice([None, 0, 199, 2**40]),
                "tags": rng.choice([None, rng.choices(tags, k=rng.randint(0, 5))]),
            }
            for product_id in range(1, 41)
        ],
        "categories": [
            {
                "category_id": n,
                "parent_id": parent_ids.get(n, 1 if n > 21 else None),
                "category_name": rng.choice(EDGE_CASE_TEXTS),
            }
            for n in range(1, 31)
        ],
        "embeddings": [
            {
                "vec_id": n,
                "embedding": rng.choices(embedding_values, k=n % 6) if n else None,
                "label": None,
            }
            for n in range(60)
        ],
    }


def _generate_sales_tables(rng: random.Random) -> dict[str, list[dict]]:
    currencies = [None, "EUR", "EUR", "EUR", "USD", "eur", "XTS"]
    checkouts = [
        {
            "checkout_id": checkout_id,
            "account_id": _key(rng, 90),
            "placed_at": _random_boundary_time(rng),
            "channel": rng.choice([None, "web", "app", "till"]),
            "currency": rng.choice(currencies),
            "total_cents": rng.choice([None, 0, -100, 100, 200, 300, 2**55]),
        }
        for checkout_id in range(1, 201)
    ]
    checkout_lines = [
        {
            "checkout_id": (
                rng.choice([2, 3, 4]) if line_no % 4 == 0 else _key(rng, 215, nulls=0)
            ),
            "line_no": line_no,
            "product_id": _key(rng, 45) if line_no % 3 else rng.randint(1, 45),
            "quantity": rng.choice([None, -1, 0, 1, 1, 1, 2, 2**31 - 1]),
            "unit_cents": rng.choice([None, 100, 100, 100, 2**45]),
        }
        for line_no in range(1_200)
    ]
    payments = [
        {
            "payment_id": payment_id,
            "checkout_id": _key(rng, 215),
            "payment_kind": rng.choice(
                ["capture", "capture", "capture", "refund", "decline", "Capture"]
            ),
            "paid_at": _random_boundary_time(rng) + timedelta(days=rng.choice([0, 14])),
            "amount_cents": rng.choice([None, 0, -100, 100, 100, 200]),
            "pay_method": rng.choice([None, "card", "wallet", f"new{payment_id}"]),
            "billing_country": rng.choice([None, "DE", "US"]),
            "network_country": rng.choice([None, "DE", "US"]),
            "prior_tries": rng.choice([None, -3, 0, 2**31 - 1]),
            "payer_age_days": rng.choice([None, -1, 0, 400]),
            "disputed": rng.choice([None, 0, 0, 1, 2]),
        }
        for payment_id in range(400)
    ]
    promotions = [
        {
            "promotion_id": promotion_id,
            "category_id": _key(rng, 33),
            "starts_at": _random_boundary_time(rng),
            "ends_at": rng.choice([None, _random_boundary_time(rng)]),
        }
        for promotion_id in range(40)
    ]
    fx_rates = [
        {
            "rate_id": rate_id,
            "currency": rng.choice(currencies[1:-1]),
            "valid_from": _random_boundary_time(rng),
            "usd_per_unit": rng.choice(
                [
                    None,
                    Decimal(rng.randint(1, 2_000_000)).scaleb(-6),
                    Decimal("999999.999999"),
                ]
            ),
        }
        for rate_id in range(120)
    ]
    return {
        "checkouts": checkouts,
        "checkout_lines": _with_duplicates(rng, checkout_lines),
        "payments": _with_duplicates(rng, payments),
        "promotions": promotions,
        "fx_rates": fx_rates,
    }


def _generate_partner_tables(rng: random.Random) -> dict[str, list[dict]]:
    header = "order_ref,order_date,quantity,amount,note"
    lines_by_file = {
        "all.csv": [header, *EDGE_CASE_ORDER_LINES],
        "header.csv": [header],
        "headless.csv": ["r9,2024-03-01,1,1,first line", header],
        **{
            file_name: [header, *rng.choices(EDGE_CASE_ORDER_LINES[-7:], k=20)]
            for file_name in ("Z.csv", "￮.csv", "\U0001f381.csv")
        },
    }
    rows = [
        {
            "file_name": file_name,
            "line_no": line_no,
            "raw_line": line,
            "received_at": datetime(2024, 3, 1 + (file_name == "all.csv")),
        }
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return {"partner_files": _with_duplicates(rng, rows[1:]) + rows[:1]}


def _generate_tpch_tables(rng: random.Random) -> dict[str, list[dict]]:
    boundaries = [
        datetime(1997, 1, 1),
        datetime(1997, 4, 1),
        datetime(1997, 4, 6, 2, 30),
        datetime(1998, 1, 1),
    ]

    def random_timestamp() -> datetime | None:
        boundary = rng.choice(boundaries)
        near_boundary = boundary + timedelta(
            days=rng.randint(-9, 9), microseconds=123_456
        )
        return rng.choice(
            [None, boundary, boundary, boundary - MICROSECOND, near_boundary]
        )

    prices = [
        *EDGE_CASE_NUMBERS,
        1e4,
        1e5,
        3e5,
        1e6,
        9999.999,
        0.1 + 0.2,
        1.7976931348623157e308,
    ]
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": _key(rng, 130),
            "o_orderstatus": rng.choice(EDGE_CASE_TEXTS),
            "o_totalprice": rng.choice(prices),
            "o_orderdate": random_timestamp(),
            "o_orderpriority": (
                rng.choice(EDGE_CASE_TEXTS[:5])
                if key % 2
                else rng.choice(EDGE_CASE_TEXTS)
            ),
        }
        for key in range(1, 301)
    ]
    orders[0].update(o_custkey=1, o_orderdate=datetime(1997, 2, 1))
    line_items = [
        {
            "l_orderkey": _key(rng, 330, nulls=0),
            "l_partkey": _key(rng, 50),
            "l_linenumber": rng.choice([None, 1, 2]),
            "l_quantity": _number(rng),
            "l_extendedprice": _number(rng),
            "l_discount": rng.choice(EDGE_CASE_RATES),
            "l_tax": rng.choice(EDGE_CASE_RATES),
            "l_returnflag": rng.choice([None, "R", "R", "r", "R ", "A"]),
            "l_linestatus": rng.choice([None, "F", "O"]),
            "l_shipdate": random_timestamp(),
        }
        for _ in range(700)
    ]
    line_items += [
        {
            "l_orderkey": 5,
            "l_returnflag": "flat",
            "l_quantity": 0.1,
            "l_extendedprice": n / 7,
        }
        for n in range(9)
    ]
    line_items += [
        {
            "l_orderkey": 6,
            "l_returnflag": "one",
            "l_quantity": 1.0,
            "l_extendedprice": 2.0,
        }
    ]
    balances = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.0, 0.0]
    customers = [
        {
            "c_custkey": key,
            "c_nationkey": _key(rng, 14) if key > 1 else 1,
            "c_acctbal": rng.choice(
                [*balances, *(float(rng.randint(-9, 9)) for _ in range(8))]
            ),
            "c_mktsegment": rng.choice(EDGE_CASE_TEXTS),
        }
        for key in range(1, 121)
    ]
    parts = [
        {
            "p_partkey": key,
            "p_name": rng.choice(
                [
                    None,
                    "red bolt",
                    "Red bolt",
                    "redbolt",
                    "big gear",
                    "gear\n",
                    "a\ngear",
                    "gears",
                ]
            ),
            "p_brand": rng.choice([None, "Brand#13", "Brand#1", "Brand#13 "]),
            "p_type": rng.choice([None, "ECONOMY", "PROMO", "STANDARD", "promo"]),
            "p_size": rng.choice([None, 9, 10, 30, 31]),
        }
        for key in range(300)
    ]
    return {
        "region": [
            {"r_regionkey": key, "r_name": name}
            for key, name in enumerate(["NORTH", "SOUTH", "EMPTY"])
        ],
        "nation": [
            {"n_nationkey": key, "n_name": f"N{key}", "n_regionkey": key % 2}
            for key in range(12)
        ],
        "customer": customers,
        "part": parts,
        "orders": orders,
        "lineitem": _with_duplicates(rng, line_items),
    }
