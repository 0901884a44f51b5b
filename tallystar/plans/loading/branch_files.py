"""Ingestion of comma-separated transaction files from branches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.flags import any_of, first_true_name
from tallystar.model import BIGINT, FLAG, INT, MONEY
from tallystar.operators.ledger import REQUIRED_FIELDS
from tallystar.operators.ordering import running_totals
from tallystar.sources.feeds import TRANSACTION_FIELDS
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse, open_target

PADDING = " \t\r"

# Validation regex for each data type. Spark's casts alone would also accept "+1", "1e3" or "yes".
FORMATS = {
    BIGINT: r"-?[0-9]+",
    INT: r"-?[0-9]+",
    MONEY: r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
    FLAG: r"[01]",
}
REPORTED_FIELDS = (
    "transaction_key",
    "step",
    "type_code",
    "amount",
    "orig_id",
    "dest_id",
    "is_fraud",
    "location_id",
)


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of text files, numbering lines by file name, then position in the file."""
    sort_columns = {
        "file_name": F.col("_metadata.file_path"),
        "block": F.col("_metadata.file_block_start"),
        "position": F.monotonically_increasing_id(),
    }
    lines = materialize(
        spark.read.text(input_dir, lineSep="\n").withColumns(sort_columns)
    )
    numbered = running_totals(lines, list(sort_columns), {"line_id": F.lit(1)})
    return numbered.select("line_id", "file_name", F.col("value").alias("line_text"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns and set ``defect`` to the first error, or null.

    Quoting is not supported: every comma is a delimiter, and quotes are literal characters.
    """
    field_count = F.size("fields")
    raw_fields = {name: F.col(f"{name}_text") for name in TRANSACTION_FIELDS}
    trimmed_fields = {
        f"{name}_text": F.btrim(F.get("fields", index), F.lit(PADDING))
        for index, name in enumerate(TRANSACTION_FIELDS)
    }

    def parse_field(name: str) -> Column:
        dtype = TRANSACTION_FIELDS[name]
        if dtype not in FORMATS:
            return raw_fields[name]
        return F.when(
            raw_fields[name].rlike(rf"\A{FORMATS[dtype]}\z"),
            raw_fields[name].try_cast(dtype),
        )

    first_field = raw_fields["transaction_key"]
    reject_reason = first_true_name(
        {
            "BLANK": F.col("line_text").isNull()
            | ((field_count == 1) & (first_field == "")),
            "HEADER": first_field == "transaction_key",
            "FIELD_COUNT": field_count != len(TRANSACTION_FIELDS),
            "MISSING": any_of(raw_fields[name] == "" for name in REQUIRED_FIELDS),
            "BAD_VALUE": any_of(
                F.isnull(name) & (text != "") for name, text in raw_fields.items()
            ),
            "NEGATIVE": F.col("amount") < 0,
        }
    )
    return (
        lines.withColumn("fields", F.split("line_text", ","))
        .withColumns(trimmed_fields)
        .withColumns({name: parse_field(name) for name in TRANSACTION_FIELDS})
        .select(*lines.columns, *TRANSACTION_FIELDS, reject_reason.alias("defect"))
    )


def ledger_file_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    text_files: bool = False,
) -> DataFrame:
    """Parse raw ledger lines into typed transactions and quarantine rejected lines with a reason.

    Reads the ``ledger_lines`` table, or the files in ``source`` if ``text_files`` is true. The first
    valid line per transaction key goes to ``branch_transactions``. All other lines go to
    ``quarantined_lines`` with their file name and raw text, so malformed lines cannot fail the job.
    Returns the status of every line, plus the main fields of accepted lines.
    """
    warehouse = open_target(spark, target)
    lines = (
        read_lines(spark, source)
        if text_files
        else Warehouse(spark, source)["ledger_lines"]
    )
    # Materialize once; otherwise each filter on the defect column would repeat the whole parse.
    parsed = materialize(parse_lines(lines))
    first_line_ids = (
        parsed.where(F.col("defect").isNull())
        .groupBy("transaction_key")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    accepted = parsed.join(first_line_ids, "line_id", "left_semi").select(
        *TRANSACTION_FIELDS, "line_id"
    )
    rejected = parsed.join(first_line_ids, "line_id", "left_anti").select(
        *lines.columns, F.coalesce("defect", F.lit("DUPLICATE")).alias("reason")
    )
    transactions, quarantine = warehouse.stage_all(
        {"branch_transactions": accepted, "quarantined_lines": rejected}
    )
    warehouse.publish(transactions.hiding("line_id"), quarantine)
    statuses = transactions.rows.select(
        "line_id", F.lit("OK").alias("status"), *REPORTED_FIELDS
    )
    return statuses.unionByName(
        quarantine.rows.select("line_id", F.col("reason").alias("status")),
        allowMissingColumns=True,
    )
