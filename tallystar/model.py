"""The star schema: five dimension tables and three fact tables, with keys, defaults and checks.

Parquet does not enforce constraints, so they are defined here. Loads apply the types and defaults,
and the quality gates enforce the remaining constraints.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
FLAG = BooleanType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATIO = DecimalType(15, 6)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

LOAD_TIME = "dw_load_ts"
OPEN_END_DATE = date(9999, 12, 31)
UNKNOWN_LOCATION = -1

# Side tables outside the star schema where jobs track fact state. A full refresh resets them.
REJECTED = "rejected"
APPLIED_CORRECTIONS = "applied_corrections"
UNMATCHED_CORRECTIONS = "unmatched_corrections"
VOIDED_FACTS = "voided_facts"
SIDE_TABLES = (REJECTED, APPLIED_CORRECTIONS, UNMATCHED_CORRECTIONS, VOIDED_FACTS)


@dataclass(frozen=True)
class DayPartitionLayout:
    """A layout partitioned by ``day``, a non-null SQL expression, and sorted by ``order``."""

    day: str
    order: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """Definition of a warehouse table. Defaults and checks are Spark SQL expressions."""

    name: str
    attributes: Mapping[str, DataType]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    layout: DayPartitionLayout | None = None

    @property
    def columns(self) -> dict[str, DataType]:
        """The attribute columns followed by the load timestamp common to all tables."""
        return {**self.attributes, LOAD_TIME: TIMESTAMP}

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def rules(self) -> list[str]:
        return ["primary_key", "not_null", *self.checks]

    def columns_of(self, dtype: DataType) -> list[str]:
        return [
            name for name, column_type in self.columns.items() if column_type == dtype
        ]

    def default(self, column: str) -> str | None:
        return "localtimestamp()" if column == LOAD_TIME else self.defaults.get(column)


DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_key": BIGINT,
        "step_number": INT,
        "calendar_datetime": TIMESTAMP,
        "calendar_date": DATE,
        "hour_of_day": INT,
        "day_of_month": INT,
        "simulation_day": INT,
        "day_of_week": INT,
        "day_name": TEXT,
        "week_of_year": INT,
        "month_number": INT,
        "month_name": TEXT,
        "quarter_number": INT,
        "year_number": INT,
        "is_weekend": FLAG,
        "is_business_hour": FLAG,
        "day_part": TEXT,
        "is_simulated_calendar": FLAG,
    },
    key=("date_key",),
    defaults={"is_simulated_calendar": "true"},
    checks={
        "chk_hour": "hour_of_day BETWEEN 0 AND 23",
        "chk_month": "month_number BETWEEN 1 AND 12",
    },
)

DIM_TRANSACTION_TYPE = TableSpec(
    "dim_transaction_type",
    {
        "transaction_type_key": BIGINT,
        "type_code": TEXT,
        "type_name": TEXT,
        "fund_direction": TEXT,
        "counterparty_class": TEXT,
        "is_fraud_capable": FLAG,
        "is_revenue_bearing": FLAG,
    },
    key=("transaction_type_key",),
)

DIM_ACCOUNT = TableSpec(
    "dim_account",
    {
        "account_key": BIGINT,
        "account_id": TEXT,
        "account_class": TEXT,
        "first_seen_step": INT,
        "last_seen_step": INT,
        "total_txn_count": BIGINT,
        "total_txn_amount": MONEY,
        "sent_txn_count": BIGINT,
        "received_txn_count": BIGINT,
        "activity_band": TEXT,
        "effective_from_date": DATE,
        "effective_to_date": DATE,
        "is_current_row": FLAG,
    },
    key=("account_key",),
    optional=("first_seen_step", "last_seen_step"),
    defaults={"effective_to_date": f"DATE '{OPEN_END_DATE}'", "is_current_row": "true"},
    checks={"chk_account_class": "account_class IN ('CUSTOMER', 'MERCHANT')"},
)

DIM_RISK_SIGNAL = TableSpec(
    "dim_risk_signal",
    {
        "risk_signal_key": BIGINT,
        "has_receiver_ledger_gap": FLAG,
        "has_account_emptied": FLAG,
        "is_off_hours": FLAG,
        "is_high_value": FLAG,
        "signal_count": INT,
        "reason_code_list": TEXT,
        "risk_score": INT,
        "risk_tier": TEXT,
    },
    key=("risk_signal_key",),
    optional=("reason_code_list",),
)

DIM_LOCATION = TableSpec(
    "dim_location",
    {
        "location_key": BIGINT,
        "country_code": TEXT,
        "country_name": TEXT,
        "region_name": TEXT,
        "city_name": TEXT,
        "is_unknown_member": FLAG,
    },
    key=("location_key",),
    optional=("country_code", "country_name", "region_name", "city_name"),
    defaults={"is_unknown_member": "false"},
)

FACT_TRANSACTION = TableSpec(
    "fact_transaction",
    {
        "transaction_key": BIGINT,
        "date_key": BIGINT,
        "transaction_type_key": BIGINT,
        "orig_account_key": BIGINT,
        "dest_account_key": BIGINT,
        "risk_signal_key": BIGINT,
        "location_key": BIGINT,
        "transaction_amount": MONEY,
        "orig_balance_before": MONEY,
        "orig_balance_after": MONEY,
        "dest_balance_before": MONEY,
        "dest_balance_after": MONEY,
        "orig_balance_delta": MONEY,
        "dest_balance_delta": MONEY,
        "orig_ledger_variance": MONEY,
        "dest_ledger_variance": MONEY,
        "balance_drain_ratio": RATIO,
        "is_fraud": FLAG,
        "is_flagged_fraud": FLAG,
        "is_account_emptied": FLAG,
    },
    key=("transaction_key",),
    optional=("balance_drain_ratio",),
    defaults={"location_key": str(UNKNOWN_LOCATION)},
    checks={"chk_amount": "transaction_amount >= 0"},
    layout=DayPartitionLayout(
        "coalesce(date_key div 100, 0)", ("date_key", "transaction_key")
    ),
)

FACT_DAILY_ACTIVITY = TableSpec(
    "fact_daily_financial_activity",
    {
        "activity_date_key": BIGINT,
        "transaction_type_key": BIGINT,
        "transaction_count": BIGINT,
        "total_amount": MONEY,
        "avg_amount": MONEY,
        "median_amount": MONEY,
        "max_amount": MONEY,
        "distinct_orig_accounts": BIGINT,
        "distinct_dest_accounts": BIGINT,
        "fraud_count": BIGINT,
        "fraud_amount": MONEY,
        "flagged_count": BIGINT,
        "fraud_rate_pct": RATIO,
    },
    key=("activity_date_key", "transaction_type_key"),
    optional=("median_amount",),
)

FACT_MERCHANT_REVENUE = TableSpec(
    "fact_merchant_revenue",
    {
        "activity_date_key": BIGINT,
        "merchant_account_key": BIGINT,
        "payment_count": BIGINT,
        "gross_revenue": MONEY,
        "avg_ticket_value": MONEY,
        "max_ticket_value": MONEY,
        "distinct_payers": BIGINT,
    },
    key=("activity_date_key", "merchant_account_key"),
)

BASE_TABLES = (
    DIM_DATE,
    DIM_TRANSACTION_TYPE,
    DIM_ACCOUNT,
    DIM_RISK_SIGNAL,
    DIM_LOCATION,
    FACT_TRANSACTION,
)
SUMMARY_TABLES = (FACT_DAILY_ACTIVITY, FACT_MERCHANT_REVENUE)
TABLES = {spec.name: spec for spec in BASE_TABLES + SUMMARY_TABLES}
