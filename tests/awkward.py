"""Small synthetic test tables covering edge cases: nulls, ties, boundary values and malformed JSON."""

import json
from datetime import date, datetime, timedelta
from random import Random

INT_MAX = 2**31 - 1

CITIES = [
    None,
    "",
    " ",
    "Avon",
    "Avon",
    "avon ",
    "AVON ",
    "Sūrya",
    "Sūrya",
    "Ａvon",
    "Avon \U0001f3e0",
    'Bath, "East"',
    "Bath\\North\\",
    "Bath\nSector 4",
    "Bath\r\nSector 4\r",
    '"',
    "#Bath",
    "null",
    "Bath, " + "long road " * 4000,
]

DATES = [
    None,
    "",
    "unknown",
    "2023",
    "2023-03",
    "2023-02-30",
    "2023-13-01",
    "0000-03-05",
    "12023-03-05",
    "+2023-03-05",
    "2023-03-05x",
    "2023-03-05\n",
    "\t2023-03-05",
    "05-03-2023",
    " 5-3-2023 10:00",
    "31-02-2023",
    "2023/03/05",
    "2023/3-5",
    *2
    * [
        "2023-3-5",
        " 2023-03-05 ",
        "2023-03-05 00:00:00",
        "2023-03-31T23:59:59",
        "2023-02-01",
        "2023-02-28",
    ],
    *2
    * [
        "2022-12-31",
        "2023-01-01",
        "2023-05-15",
        "2023-08-01",
        "2023-11-20",
        "2023-12-02",
    ],
    *2 * ["2024-01-28", "2024-02-29"],
]

# Deliberately malformed or unusual JSON.
EDGE_CASE_JSON = [
    "",
    " \r\n\t",
    "null",
    "5",
    '"text"',
    "{}",
    " {} \n",
    "[]",
    "[{}]",
    "[null]",
    "[[]]",
    "[{},1]",
    '[{},"{}"]',
    '[{"claims":[1]},null]',
    "{",
    "  },",
    '{"claims":[1]} trailing',
    '{"claims":[1]}{"claims":[2]}',
    '{"claims":[1]},{"claims":[2]}',
    '{"claims":[1]}\r\n\r\n{"claims":[2]}\n',
    '{"claims":[1]}\n[]',
    '{"claims":[1]}],"claims":[2',
    '{"claims":[1]}]]',
    '[{"claims":[1]}],[{}]',
    '[{"claims":[1]}]]',
    '[{"claims":[1]},]',
    '{"claims":[1,]}',
    "{'claims':[1]}",
    "{claims:[1]}",
    '{"claims":[1],"age":NaN}',
    '{"claims":[1],"age":01}',
    '{"claims":[1],"city":"raw\nbreak"}',
    '{"claims":[1],"city":"bad \\q escape"}',
    '{"claims":[1] /* comment */}',
    '{"claims":[1,"x",{"age":5},[2]],"age":3,"day":1.0,"month":1e2,"year":-0}',
    '{"claims":[1,2147483648],"age":2147483648,"customer_code":9223372036854775808,"day":-2147483648}',
    '{"claims":[null,-1],"sale":[{"sale_id":1}],"revenue":"","pii_fields":7,"age":"","city":true}',
    '{"claims":[3],"city":{"a": [1, 2]},"policy_id":12,"sale":"{\\"sale_id\\":1,\\"hidden\\":2}"}',
    '{"claims":[4],"City":"Avon","\\u0063ity":"B\\u0061th","sale":{"Sale_id":2,"extra":{"deeper":1}},"ill_typed":"x"}',
    '{"claims":"[5]","":null,"sale.extra":1,"sale":{"extra":null},"records":[{"claims":[6]}]}',
]


def generate_edge_case_tables(seed=7):
    """Generate rows for all tables, keyed by table name."""
    rng = Random(seed)
    records = [_random_record(rng) for _ in range(260)]
    records += (
        rng.choices(records, k=30) + 60 * [records[0] | {"claims": [5, 5]}] + [{}, {}]
    )
    records += [
        records[1] | {"claims": claims}
        for claims in (None, [], [None], [None, 1], [1, None], [1])
    ]
    records += [
        records[2] | {"revenue": revenue}
        for revenue in (None, {}, {"revenue_amt": 0}, {"revenue_id": 0})
    ]

    versions = [
        {
            "changed_at": rng.choice([None, *9 * [_random_timestamp(rng)]]),
            **_random_record(rng),
        }
        for _ in range(200)
    ]
    versions += [
        version | {"changed_at": _random_timestamp(rng)}
        for version in rng.choices(versions[:6], k=80)
    ]
    feed = [
        {"delivery_id": i, "received_at": _random_timestamp(rng), **row}
        for i, row in enumerate(versions)
    ]
    rng.shuffle(feed)

    bodies = 2 * EDGE_CASE_JSON + [
        json.dumps(_corrupt_fields(rng, row)) for row in records[:90]
    ]
    contents = EDGE_CASE_JSON + [
        json.dumps(
            [_corrupt_fields(rng, row) for row in rng.choices(records, k=6)],
            indent=2,
            ensure_ascii=False,
        )
        for _ in range(12)
    ]
    contents += rng.choices(contents, k=10) + 8 * [contents[-1]]
    names = [
        "_hidden.json",
        ".dot.json",
        "a b+c%20.json",
        "up/../x:y*[1].json",
        "é.json",
        "z.json.gz",
        60 * "é",
    ]
    names += [f"extract_{i}.json" for i in range(len(contents) - len(names))]

    return {
        "policy_records": records,
        "policy_feed": feed,
        "policy_lines": [
            {"line_id": i, "received_at": _random_timestamp(rng), "body": body}
            for i, body in enumerate(bodies)
        ],
        "policy_files": [
            {"file_name": name, "landed_at": _random_timestamp(rng), "content": content}
            for name, content in zip(reversed(names), contents)
        ],
        "erasure_requests": [
            {
                "request_id": i,
                "requested_at": _random_timestamp(rng),
                **_random_identifiers(rng),
            }
            for i in range(25)
        ],
        "sale_covers": [
            {
                "sale_id": rng.choice([None, 0, -5, *range(2**40, 2**40 + 60)]),
                "cover_end": end,
            }
            for end in 20
            * [
                None,
                date(2013, 3, 5),
                date(2023, 3, 4),
                date(2023, 3, 5),
                date(2024, 2, 29),
            ]
        ],
    }


def _random_timestamp(rng):
    days = rng.choice([0, 1, 30, 33, 60])
    minutes = rng.choice([0, 1, 20, 59, 60, 61, 1439])
    return datetime(2024, 1, 31) + timedelta(
        days=days, minutes=minutes, microseconds=rng.choice([0, 1])
    )


def _random_identifiers(rng):
    def random_id():
        return rng.choice(
            [
                None,
                "",
                "NA",
                "BROKER",
                *[f"ID{rng.randrange(150)}" for _ in range(12)],
                "id1",
            ]
        )

    return {"pan_number": random_id(), "aadhaar_number": random_id()}


def _random_record(rng):
    choice = rng.choice

    def random_amount():
        return choice(
            [None, 0, -40, INT_MAX, *[rng.randrange(90, 110) for _ in range(9)]]
        )

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    sale = {
        "sale_id": choice(
            [None, 0, -5, *[2**40 + rng.randrange(150) for _ in range(9)]]
        ),
        "sale_date": choice(DATES),
        "final_premium_amt": random_amount(),
        "sales_mode": choice(
            [
                None,
                "",
                "  ",
                "Online",
                " ONLINE ",
                "Phone",
                "Phone\t",
                "Unknown",
                "Auto Renewal",
            ]
        ),
    }
    revenue_id = maybe_null(rng.randrange(120))
    revenue = {
        "revenue_id": revenue_id,
        "revenue_date": choice(DATES),
        "revenue_amt": random_amount(),
    }
    return {
        "customer_code": choice(
            [None, 0, -1, 2**62, 7, 7, 7, *[rng.randrange(200) for _ in range(6)]]
        ),
        "age": choice([None, -5, 0, 30, 31, 120, 121, -INT_MAX - 1]),
        "age_group": choice([None, "", "25-34", "25-34", "65+"]),
        "city": choice(CITIES),
        "acquisition_channel": choice([None, "", "Web", "Web", "web ", "Agent"]),
        "policy_id": choice(
            [
                None,
                "",
                "P1",
                "P1",
                "P1",
                "P1",
                "p1",
                " P1",
                *[f"P{i}" for i in range(2, 9)],
            ]
        ),
        "base_coverage_amt": choice([None, 0, -1, 100, 200]),
        "base_premium_amt": random_amount(),
        "sale": maybe_null(sale),
        "revenue": maybe_null(revenue),
        "claims": maybe_null(
            [random_amount() for _ in range(choice([0, 0, 1, 1, 2, 5]))]
        ),
        "date": choice(DATES),
        "day": choice([None, 5, 5, 6]),
        "month": choice([None, 3, 3, 2]),
        "year": choice([None, 2023, 2023, 0]),
        "day_type": choice([None, "", "weekday"]),
        "pii_fields": maybe_null(_random_identifiers(rng)),
    }


def _corrupt_fields(rng, value):
    """Return ``value`` with random fields dropped or replaced by values of the wrong type."""
    if not isinstance(value, dict):
        return value
    fields = [name for name in value if rng.random() > 0.05]
    bad_values = ["12", 2.5, True, 2**33, [1], {"inner": 1}]
    return {
        name: (
            rng.choice(bad_values)
            if rng.random() < 0.03
            else _corrupt_fields(rng, value[name])
        )
        for name in fields
    }
