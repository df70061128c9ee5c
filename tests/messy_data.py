"""A small synthetic dataset with a high rate of edge cases.

Many raw values are deliberately malformed. The data includes nulls, duplicates, inconsistent
formatting, extreme numbers and dates, ties, and overlapping plans.
"""

import random
from datetime import date, timedelta

from ebbtide.schemas import MEMBER_FIELDS, TRANSACTION_FIELDS
from tests.samples import (
    SCORED_AT,
    make_raw_transaction,
    format_csv_line,
    make_delivery,
)

# IDs that differ only in case or whitespace, and IDs that sort differently as UTF-16.
CUSTOMER_IDS = ["hot", "Hot", "hot ", "", "a+/=", 'x,"y"', "Ａ", "\U0001f600"]
CUSTOMER_IDS += [f"account{i}" for i in range(150)]

EDGE_CASE_NUMBERS = [
    None,
    None,
    None,
    "",
    "030",
    "+30",
    " 30 ",
    "\t30",
    "30\n",
    "-0",
    "-7",
    "0",
    "1.5",
]
EDGE_CASE_NUMBERS += [
    "1e2",
    "３０",
    "32767",
    "32768",
    "2147483647",
    "-2147483648",
    "9" * 30,
]
EDGE_CASE_DATES = [
    None,
    None,
    "",
    "00010101",
    "15821010",
    "19700101",
    "20141231",
    "20150101",
    "20181231",
]
EDGE_CASE_DATES += [
    "20190101",
    "99991231",
    "00000000",
    "20150229",
    "2016-05-09",
    " 2016050",
    "+2016050",
]
EDGE_CASE_FLAGS = [None, "", "true", "2", "1 "]
BOUNDARY_DAYS = [
    date(2017, 1, 31),
    date(2017, 2, 28),
    date(2017, 3, 1),
    date(2017, 3, 31),
]
BOUNDARY_DAYS += [
    date(2015, 1, 31),
    date(2015, 8, 31),
    date(2016, 1, 30),
    date(2016, 2, 29),
]


def _maybe_inject_edge_case(
    rng: random.Random, value: object, edge_cases: list, rate: float = 0.04
) -> object:
    return rng.choice(edge_cases) if rng.random() < rate else value


def _history(rng: random.Random, msno: str, num_rows: int) -> list[tuple]:
    day = date(2014, 12, 1) + timedelta(rng.randrange(820))
    rows = []
    for _ in range(num_rows):
        day = _maybe_inject_edge_case(rng, day, BOUNDARY_DAYS, 0.1)
        plan_days = rng.choice([1, 7, 30, 30, 30, 31, 64, 90, 410, 900])
        expiry = day + timedelta(
            rng.choice([plan_days, plan_days, plan_days, plan_days + 5, 0, -3])
        )
        expiry = _maybe_inject_edge_case(rng, expiry, BOUNDARY_DAYS, 0.1)
        price = rng.choice([0, 1, 99, 149, 447])
        rows.append(
            make_raw_transaction(
                msno,
                _maybe_inject_edge_case(rng, f"{day:%Y%m%d}", EDGE_CASE_DATES),
                _maybe_inject_edge_case(rng, f"{expiry:%Y%m%d}", EDGE_CASE_DATES),
                paid=_maybe_inject_edge_case(
                    rng, rng.choice([price, price, 100, None]), EDGE_CASE_NUMBERS
                ),
                price=_maybe_inject_edge_case(rng, price, EDGE_CASE_NUMBERS),
                days=_maybe_inject_edge_case(rng, plan_days, EDGE_CASE_NUMBERS, 0.08),
                method=_maybe_inject_edge_case(
                    rng, rng.choice([41, 41, 41, 3, 10]), EDGE_CASE_NUMBERS
                ),
                auto=_maybe_inject_edge_case(
                    rng, rng.randrange(2), EDGE_CASE_FLAGS, 0.1
                ),
                cancel=_maybe_inject_edge_case(
                    rng, int(rng.random() < 0.2), EDGE_CASE_FLAGS, 0.1
                ),
                file=rng.choice(["transactions.csv"] * 4 + ["transactions_v2.csv"]),
            )
        )
        day += timedelta(rng.choice([0, 0, 1, 7, 30, 30, 31, 60, 61, 120]))
    return rows


def transactions(seed: int = 1) -> list[tuple]:
    """Generate raw transactions in random order, skewed so that one account has a third of them."""
    rng = random.Random(seed)
    rows = [
        row
        for msno in CUSTOMER_IDS[:140]
        for row in _history(rng, msno, rng.randint(1, 12))
    ]
    rows += [row for _ in range(45) for row in _history(rng, "hot", 10)]
    rows += [(*row[:-1], "transactions_v2.csv") for row in rng.sample(rows, 60)]
    rows += [
        make_raw_transaction("never typed", "soon", "later"),
        make_raw_transaction("never dated", None, 20170315),
    ]
    rng.shuffle(rows)
    return rows


def _generate_member_row(rng: random.Random, msno: str | None) -> tuple:
    return (
        msno,
        _maybe_inject_edge_case(
            rng, rng.choice(["1", "1", "1", "3", "10"]), EDGE_CASE_NUMBERS, 0.15
        ),
        _maybe_inject_edge_case(
            rng, rng.choice(["0", "1", "27", "100", "101"]), EDGE_CASE_NUMBERS, 0.15
        ),
        rng.choice(
            [None, None, None, "", "male", "female", "Male", "unknown", "NA", 'a,"b"']
        ),
        _maybe_inject_edge_case(
            rng, rng.choice(["7", "07", "9"]), EDGE_CASE_NUMBERS, 0.15
        ),
        _maybe_inject_edge_case(
            rng, rng.choice(["20100304", "20160229", "20170320"]), EDGE_CASE_DATES, 0.2
        ),
    )


def feed_lines(seed: int = 1) -> list[tuple]:
    """Generate valid and malformed deliveries with late-arriving, duplicate and null-key records."""
    rng = random.Random(-seed)
    late_rows = [
        row
        for msno in [*CUSTOMER_IDS[::5], "newcomer", None]
        for row in _history(rng, msno, 4)
    ]
    txn_rows = [row[:-1] for row in late_rows + rng.sample(transactions(seed), 80)]
    member_rows = [
        _generate_member_row(rng, msno)
        for msno in rng.choices([*CUSTOMER_IDS[::3], None], k=90)
    ]
    txn_header = TRANSACTION_FIELDS
    member_header = MEMBER_FIELDS
    return [
        *make_delivery("transactions_1.csv", txn_header, *txn_rows[:130]),
        *make_delivery(
            "transactions_2.csv",
            *[format_csv_line(row, True) for row in [txn_header, *txn_rows[110:]]],
        ),
        *make_delivery("transactions_only_header.csv", txn_header),
        *make_delivery("transactions_no_header.csv", *txn_rows[:3]),
        *make_delivery("transactions_swapped.csv", txn_header[::-1], txn_rows[0]),
        *make_delivery(
            "transactions_ragged.csv",
            txn_header,
            txn_rows[0],
            txn_rows[1][:-1],
            (*txn_rows[2], "x"),
            "",
        ),
        *make_delivery(
            "transactions_quotes.csv",
            txn_header,
            '"a,1,1,1,1,1,1,1,1',
            'a"b,1,1,1,1,1,1,1,1',
        ),
        *make_delivery("members_9.csv", member_header, *member_rows[:45]),
        *make_delivery("members_10.csv", member_header, *member_rows[45:]),
        *make_delivery(
            "members_upper.csv", ",".join(member_header).upper(), member_rows[0]
        ),
        *make_delivery("Members_1.csv", member_header, member_rows[1]),
        ("members_sparse.csv", 7, format_csv_line(member_header)),
        ("members_sparse.csv", 90, format_csv_line(member_rows[2])),
    ]


def generate_input_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = random.Random(seed + 1000)
    labels = ["0"] * 8 + ["1"] * 4 + [None, "", "no", "1 "]
    edge_case_probs = [
        0.0,
        -0.0,
        0.29,
        0.5,
        0.8,
        1.0,
        1.0,
        None,
        float("nan"),
        -0.1,
        float("inf"),
    ]
    return {
        "raw_transactions": transactions(seed),
        "raw_members": [
            (*_generate_member_row(rng, msno), "members_v3.csv")
            for msno in rng.sample(CUSTOMER_IDS, 130)
        ],
        "raw_train": [
            (msno, rng.choice(labels), file_name)
            for file_name in ("train.csv", "train_v2.csv", "other.csv")
            for msno in rng.sample(CUSTOMER_IDS, 145)
        ],
        "prior_scores": [
            (
                msno,
                _maybe_inject_edge_case(rng, rng.random(), edge_case_probs, 0.5),
                SCORED_AT,
            )
            for msno in CUSTOMER_IDS[:8] + rng.sample(CUSTOMER_IDS[8:], 130)
        ],
        "feed_lines": feed_lines(seed),
    }
