"""Build small source datasets for tests. All accounts, amounts and notes are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallystar import model
from tallystar.functions.signals import SIGNALS
from tallystar.operators.history import METRIC_COLUMNS, TRACKED_COLUMNS
from tallystar.sources.feeds import FEED_SCHEMAS

LOADED = datetime(2024, 3, 1, 2)
FACT_MONEY = model.FACT_TRANSACTION.columns_of(model.MONEY)
FACT_FLAGS = model.FACT_TRANSACTION.columns_of(model.FLAG)


def _legacy_schema(spec: model.TableSpec) -> pa.Schema:
    """Return the table's Arrow schema in the legacy warehouse, which stores booleans as integers."""
    fields = to_arrow_schema(spec.schema)
    return pa.schema(
        (f.name, pa.int8() if f.type == pa.bool_() else f.type) for f in fields
    )


def _staged_schema() -> pa.Schema:
    widened_types = dict.fromkeys(FACT_MONEY, pa.decimal128(24, 4)) | dict.fromkeys(
        FACT_FLAGS, pa.int32()
    )
    drifted_fields = [
        (field.name, widened_types.get(field.name, field.type))
        for field in reversed(list(_legacy_schema(model.FACT_TRANSACTION)))
        if field.name not in ("location_key", model.LOAD_TIME)
    ]
    lineage_fields = [("staged_id", pa.int64()), ("source_file", pa.string())]
    return pa.schema([*lineage_fields, *drifted_fields, ("operator_note", pa.string())])


SCHEMAS = {
    **{spec.name: _legacy_schema(spec) for spec in model.BASE_TABLES},
    "ledger": to_arrow_schema(FEED_SCHEMAS["ledger"]),
    "fact_corrections": to_arrow_schema(FEED_SCHEMAS["fact_corrections"]),
    "staged_facts": _staged_schema(),
    "ledger_lines": pa.schema(
        [
            ("line_id", pa.int64()),
            ("file_name", pa.string()),
            ("line_text", pa.string()),
        ]
    ),
    "account_snapshots": pa.schema(
        [
            ("as_of_date", pa.date32()),
            *map(
                _legacy_schema(model.DIM_ACCOUNT).field,
                ("account_id", *TRACKED_COLUMNS, *METRIC_COLUMNS),
            ),
        ]
    ),
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. Decimal columns accept numbers or strings."""
    decimal_columns = {
        field.name for field in SCHEMAS[name] if pa.types.is_decimal(field.type)
    }
    converted_rows = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict] | pa.Table) -> str:
    """Write source tables as Parquet. If omitted, small dimensions get defaults and others are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    default_dimensions = {
        "dim_date": dim_date_rows(1, 24 * 14),
        "dim_transaction_type": TYPES,
        "dim_risk_signal": RISK_SIGNALS,
        "dim_location": LOCATIONS,
    }
    for name, rows in (
        dict.fromkeys(SCHEMAS, []) | default_dimensions | tables
    ).items():
        table = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def step_to_datetime(step: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=step - 1)


def date_key(step: int) -> int:
    return int(step_to_datetime(step).strftime("%Y%m%d%H"))


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def dim_date_rows(first_step: int, last_step: int) -> list[dict]:
    return [
        {
            "date_key": date_key(step),
            "step_number": step,
            "calendar_datetime": (ts := step_to_datetime(step)),
            "calendar_date": ts.date(),
            "hour_of_day": ts.hour,
            "day_of_month": ts.day,
            "simulation_day": (step - 1) // 24 + 1,
            "day_of_week": ts.isoweekday(),
            "day_name": ts.strftime("%A"),
            "week_of_year": ts.isocalendar().week,
            "month_number": ts.month,
            "month_name": ts.strftime("%B"),
            "quarter_number": (ts.month + 2) // 3,
            "year_number": ts.year,
            "is_weekend": int(ts.isoweekday() > 5),
            "is_business_hour": int(ts.isoweekday() <= 5 and 9 <= ts.hour <= 16),
            "day_part": ("NIGHT", "MORNING", "AFTERNOON", "EVENING")[ts.hour // 6],
            "is_simulated_calendar": 1,
            "dw_load_ts": LOADED,
        }
        for step in range(first_step, last_step + 1)
    ]


def _rows(spec: model.TableSpec, *values: tuple) -> list[dict]:
    return [dict(zip(spec.columns, (*row, LOADED), strict=True)) for row in values]


TYPES = _rows(
    model.DIM_TRANSACTION_TYPE,
    (1, "CASH_IN", "Cash In", "IN", "CUSTOMER", 0, 0),
    (2, "CASH_OUT", "Cash Out", "OUT", "CUSTOMER", 1, 0),
    (3, "DEBIT", "Debit", "OUT", "CUSTOMER", 0, 0),
    (4, "PAYMENT", "Payment", "OUT", "MERCHANT", 0, 1),
    (5, "TRANSFER", "Transfer", "OUT", "CUSTOMER", 1, 0),
)


def _risk_signal(mask: int) -> tuple:
    """Build a risk signal row keyed by ``100 + mask``, so joining on the raw mask matches nothing."""
    flags = (int(mask & signal.bit > 0) for signal in SIGNALS)
    return 100 + mask, *flags, mask.bit_count(), f"R{mask}", mask // 3 * 20, "LOW"


RISK_SIGNALS = _rows(model.DIM_RISK_SIGNAL, *map(_risk_signal, range(16)))

LOCATIONS = _rows(
    model.DIM_LOCATION,
    (-1, None, None, None, None, 1),
    (1, "AA", "Aland", "North", "Port", 0),
    (2, "AA", "Aland", "South", "Port", 0),
    (3, "AA", "Aland", None, None, 0),
    (4, "BB", "Côte d'Essai", "East, Upper", "Île", 0),
)


def ledger_entry(
    key, step=10, type_code="TRANSFER", amount=10, orig_id="C1", dest_id="C2", **other
):
    """Build a ledger row whose balances reconcile with its amount."""
    signed_amount = Decimal(str(amount or 0)) * (-1 if type_code == "CASH_IN" else 1)
    return {
        "transaction_key": key,
        "step": step,
        "type_code": type_code,
        "amount": amount,
        "orig_id": orig_id,
        "orig_before": 1000,
        "orig_after": 1000 - signed_amount,
        "dest_id": dest_id,
        "dest_before": 500,
        "dest_after": 500 + signed_amount,
        "is_fraud": False,
        "is_flagged_fraud": False,
        "location_id": 1,
        "received_ts": step_to_datetime(step) + timedelta(minutes=30),
        "memo": None,
    } | other


def fact(key, step=10, amount=10, **other):
    """Build a fact row for a payment from account key 1 to account key 2."""
    return {
        **dict.fromkeys([*FACT_MONEY, *FACT_FLAGS, "balance_drain_ratio"], 0),
        "transaction_key": key,
        "date_key": date_key(step),
        "transaction_type_key": 4,
        "orig_account_key": 1,
        "dest_account_key": 2,
        "risk_signal_key": 100,
        "location_key": 1,
        "transaction_amount": amount,
        "dw_load_ts": LOADED,
    } | other


def staged_fact(staged_id, source_file, key, **other):
    return fact(key, staged_id=staged_id, source_file=source_file, **other)


def _account_state(account_id: str, band: str | None) -> dict:
    return {
        **dict.fromkeys(METRIC_COLUMNS, 1),
        "account_id": account_id,
        "account_class": "MERCHANT" if account_id.startswith("M") else "CUSTOMER",
        "activity_band": band,
    }


def version(key, account_id, start=1, end=None, band="LOW", **other):
    """Build an SCD2 account row effective from day ``start`` to ``end`` (current if ``end`` is None)."""
    return {
        **_account_state(account_id, band),
        "account_key": key,
        "effective_from_date": day(start),
        "effective_to_date": model.OPEN_END_DATE if end is None else day(end),
        "is_current_row": int(end is None),
        "dw_load_ts": LOADED,
    } | other


def account_snapshot(account_id, as_of_day, band="LOW", **other):
    return _account_state(account_id, band) | {"as_of_date": day(as_of_day)} | other


def correction(correction_id, key, step, kind="AMEND", **other):
    return {
        "correction_id": correction_id,
        "transaction_key": key,
        "corrected_ts": step_to_datetime(step),
        "change_kind": kind,
    } | other
