"""Explicit schemas for the feeds that are read as streams or parsed from text."""

from collections.abc import Mapping

from pyspark.sql.types import ByteType, DataType, StructField, StructType

from tallystar.model import BIGINT, FACT_TRANSACTION, FLAG, INT, MONEY, TEXT, TIMESTAMP

NUMERIC_FLAG = ByteType()

# Transaction fields as reported by a branch. The ledger adds an arrival timestamp and a memo.
TRANSACTION_FIELDS = {
    "transaction_key": BIGINT,
    "step": INT,
    "type_code": TEXT,
    "amount": MONEY,
    "orig_id": TEXT,
    "orig_before": MONEY,
    "orig_after": MONEY,
    "dest_id": TEXT,
    "dest_before": MONEY,
    "dest_after": MONEY,
    "is_fraud": FLAG,
    "is_flagged_fraud": FLAG,
    "location_id": BIGINT,
}


def _schema(columns: Mapping[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


FEED_SCHEMAS = {
    "ledger": _schema({**TRANSACTION_FIELDS, "received_ts": TIMESTAMP, "memo": TEXT}),
    "fact_transaction": _schema(
        FACT_TRANSACTION.columns
        | dict.fromkeys(FACT_TRANSACTION.columns_of(FLAG), NUMERIC_FLAG)
    ),
    "fact_corrections": _schema(
        {
            "correction_id": BIGINT,
            "transaction_key": BIGINT,
            "corrected_ts": TIMESTAMP,
            "change_kind": TEXT,
            "new_amount": MONEY,
            "new_is_fraud": NUMERIC_FLAG,
            "case_note": TEXT,
        }
    ),
}
