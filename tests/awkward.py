"""A small random warehouse with many ties, nulls, duplicates, hot keys and extreme values.

All data, including the malformed lines, is synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests import tables

MAX_AMOUNT = "9999999999999999.99"
CUSTOMERS = [f"C{n}" for n in range(14)] + [
    "",
    " M1",
    "m1",
    "Cé",
    "Cé",
    "C\U0001f600",
    "C￮",
]
MERCHANTS = [f"M{n}" for n in range(13)] + ["M"]
AMOUNTS = [
    "0",
    "0.01",
    "-0.01",
    "-5",
    "10",
    "10.01",
    "90",
    "99.99",
    "100",
    "135",
    "149.99",
    "150",
]
FLAGS = [0, 0, 0, 0, 0, 1, 1, -1, 2, None]
REFRESH_CUTOFF = datetime(2024, 2, 15)

# Steps around the epoch, a month end, a leap day and a DST transition.
STEPS = [
    *range(-30, 100),
    *range(720, 770),
    *range(1410, 1450),
    *range(1650, 1670),
    2800,
]

# The hours on either side of the third week's start and end boundaries.
WEEK_EDGES = [336, 337, 504, 505]

EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "-",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "-0.00",
        "-0.01",
        "007",
        "0" * 30 + "7",
    ],
    *["9" * 16, "9" * 17, "2147483648", "9223372036854775808", "-9223372036854775808"],
    *["١٢", '"5"', "5\n", " 5", " \t5\r", "true", "2", "a,b", "transaction_key"],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    accounts = _accounts(rng)
    facts = _facts(rng, [row["account_key"] for row in accounts])
    return {
        "dim_date": _calendar(rng),
        "dim_transaction_type": tables.TYPES,
        "dim_risk_signal": tables.RISK_SIGNALS[:3] + tables.RISK_SIGNALS[4:],
        "dim_location": tables.LOCATIONS[1:],
        "dim_account": accounts,
        "fact_transaction": facts
        + [tables.fact(10_000 + step, step) for step in WEEK_EDGES],
        "staged_facts": _staged(rng, facts),
        "ledger": _ledger(rng),
        "ledger_lines": _lines(rng),
        "account_snapshots": _snapshots(rng),
        "fact_corrections": _corrections(rng),
    }


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _inject_nulls(rng: random.Random, row: dict, columns, rate: float = 0.03) -> dict:
    return row | {column: None for column in columns if rng.random() < rate}


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 40
    return rng.sample(with_duplicates, len(with_duplicates))


def _calendar(rng: random.Random) -> list[dict]:
    rows = [
        row
        for row in tables.dim_date_rows(-23, 1440)
        if row["step_number"] not in (25, 26, 730)
    ]
    rows[40]["hour_of_day"], rows[41]["month_number"] = 24, 13
    return [
        _inject_nulls(rng, row, ["hour_of_day", "day_of_week", "is_weekend"])
        for row in rows
    ]


def _accounts(rng: random.Random) -> list[dict]:
    rows = []
    for account_id in MERCHANTS[:-1] + CUSTOMERS[:10] + CUSTOMERS[13:]:
        starts = sorted(rng.sample([-3, -1, 1, 2, 3, 31, 32, 60], rng.randint(1, 5)))
        for start, next_start in zip(starts, [*starts[1:], None]):
            end = rng.choice([next_start] * 6 + [None, start, start - 1, start + 1, 61])
            band = rng.choice(["LOW", "LOW", "HIGH", "low", None])
            row = tables.version(len(rows) + 1, account_id, start, end, band)
            row["total_txn_count"] = rng.randint(0, 50)
            if rng.random() < 0.1:
                row["account_class"] = rng.choice(["BANK", "MERCHANT ", None])
                row["is_current_row"] = rng.choice([0, 1, 2])
            rows.append(
                _inject_nulls(rng, row, ["first_seen_step", "sent_txn_count"], 0.1)
            )
    rows[-1]["account_key"], rows[-2]["account_key"] = 2**63 - 1, -(2**63)
    return rows


def _facts(rng: random.Random, account_keys: list[int]) -> list[dict]:
    rows = []
    for _ in range(1500):
        risk_mask = rng.choice([0] * 30 + [*range(17), 12, 12])
        row = tables.fact(
            rng.randint(1, 2500),
            rng.choice(STEPS),
            rng.choice(AMOUNTS),
            transaction_type_key=rng.choice([1, 2, 3, 4, 4, 4, 5, 9]),
            orig_account_key=_skewed_choice(rng, [*reversed(account_keys), 999]),
            dest_account_key=_skewed_choice(rng, [*account_keys, 998]),
            risk_signal_key=100 + risk_mask,
            location_key=rng.choice([-1, 1, 2, 3, 4, 77, None]),
            orig_balance_before=rng.choice([0, 10, MAX_AMOUNT]),
            orig_balance_after=rng.choice([0, 0, f"-{MAX_AMOUNT}"]),
            balance_drain_ratio=rng.choice(["0.000001", "999999999.999999", None]),
            is_fraud=1 if risk_mask == 12 else rng.choice(FLAGS + [0] * 40),
            is_flagged_fraud=rng.choice(FLAGS),
            dw_load_ts=REFRESH_CUTOFF
            + timedelta(microseconds=rng.choice([-1] * 6 + [0, 1])),
        )
        rows.append(_inject_nulls(rng, row, tables.FACT_MONEY))
    rows.append(tables.fact(2**63 - 1, 200, "1234567890123456.77", dest_account_key=1))
    rows.append(tables.fact(-1, 300, None, dest_account_key=1))
    return _inject_duplicates(rng, rows)


def _staged(rng: random.Random, facts: list[dict]) -> list[dict]:
    edge_amounts = [
        None,
        "-0.004",
        "-0.005",
        f"{MAX_AMOUNT}49",
        f"{MAX_AMOUNT}50",
        f"-{MAX_AMOUNT}50",
    ]
    most_common_fact = max(facts, key=facts.count)
    rows = []
    for staged_id in range(400):
        row = dict(most_common_fact if rng.random() < 0.15 else rng.choice(facts))
        if rng.random() < 0.3:
            row = tables.fact(
                rng.randint(2400, 2600), amount=rng.choice(["10.0049", "10.0050"])
            )
        if rng.random() < 0.12:
            row[rng.choice(["transaction_amount", "dest_balance_after"])] = rng.choice(
                edge_amounts
            )
        source_file = rng.choice(["f", "F"]) + str(rng.randrange(50))
        rows.append(row | {"staged_id": staged_id, "source_file": source_file})
    return rows


def _ledger(rng: random.Random) -> list[dict]:
    codes = (
        ["TRANSFER"] * 8
        + ["PAYMENT"] * 8
        + ["CASH_OUT"] * 4
        + ["CASH_IN", "payment", ""]
    )
    nullable_cols = [
        "amount",
        "dest_id",
        "orig_before",
        "dest_after",
        "is_fraud",
        "is_flagged_fraud",
    ]
    rows = []
    for key in rng.sample(range(2300, 9000), 2000):
        code = rng.choice(codes)
        step = _skewed_choice(rng, STEPS) if key % 4 == 0 else rng.choice(STEPS)
        receivers = (
            MERCHANTS + CUSTOMERS[:1]
            if code == "PAYMENT"
            else CUSTOMERS + MERCHANTS[:1]
        )
        sender = _skewed_choice(
            rng, CUSTOMERS + [f"C{rng.randrange(20, 300)}" for _ in range(10)]
        )
        row = tables.ledger_entry(
            key, step, code, rng.choice(AMOUNTS), sender, _skewed_choice(rng, receivers)
        )
        delay = timedelta(
            hours=rng.choice([0, 1, 24, 500]), microseconds=rng.choice([-1, 0, 1])
        )
        row |= {
            "is_fraud": rng.random() < 0.04,
            "is_flagged_fraud": rng.random() < 0.05,
            "location_id": rng.choice([1, 1, 2, 3, 4, -1, 77, None]),
            "received_ts": tables.step_to_datetime(step) + delay,
            "memo": rng.choice([None, "", " rent\n", "\U0001f381" * 300]),
        }
        if rng.random() < 0.2:
            row.update(
                orig_before=rng.choice([0, "0.01", -3, 640]), orig_after=0, dest_after=0
            )
        rows.append(_inject_nulls(rng, row, nullable_cols))
    rows.append(
        tables.ledger_entry(
            9001, 5, amount="1234567890123456.77", orig_before=Decimal("0.01")
        )
    )
    return _inject_duplicates(rng, rows)


def _lines(rng: random.Random) -> list[dict]:
    texts = [
        None,
        "",
        " \t\r",
        ",",
        "\n",
        " transaction_key ,step",
        "TRANSACTION_KEY",
        "x" * 9000,
    ]
    for _ in range(900):
        fields = f"{rng.randrange(400)},5,PAYMENT,1.5,C1,2,0.50,M1,0,0,0,1,3".split(",")
        if rng.random() < 0.8:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        texts.append(",".join(fields))
    return [
        {"line_id": n, "file_name": f"branch_{n % 3}.csv", "line_text": text}
        for n, text in enumerate(texts)
    ]


def _snapshots(rng: random.Random) -> list[dict]:
    rows = [
        tables.account_snapshot(
            account_id,
            snapshot_day,
            rng.choice(["LOW", "LOW", "LOW", "HIGH", None]),
            first_seen_step=rng.choice([None, -5, 30, 5000]),
            total_txn_count=rng.choice([None, *range(9)]),
        )
        for account_id in CUSTOMERS + MERCHANTS + [f"C{n}" for n in range(20, 35)]
        for snapshot_day in rng.sample(
            [1, 3, 31, 32, 60, 61, 70, 80, 90], rng.randint(0, 6)
        )
    ]
    return _inject_duplicates(rng, rows)


def _corrections(rng: random.Random) -> list[dict]:
    rows = [
        tables.correction(
            correction_id,
            _skewed_choice(rng, list(range(1, 200))),
            rng.randint(1657, 1662),
            rng.choice(["AMEND", "AMEND", "AMEND", "VOID", "void"]),
            new_amount=rng.choice([None, None, *AMOUNTS[:4]]),
            new_is_fraud=rng.choice([None, None, 0, 1, 1, 2]),
        )
        for correction_id in range(600)
    ]
    return _inject_duplicates(rng, rows)
