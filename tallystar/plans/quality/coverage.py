"""Report coverage: facts excluded by report joins and the impact of pending corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.decimals import count_sum, money_sum
from tallystar.functions.flags import first_true_name, null_as_false, is_set
from tallystar.model import DIM_DATE, DIM_RISK_SIGNAL, DIM_TRANSACTION_TYPE
from tallystar.operators.corrections import compute_net_changes
from tallystar.operators.facts import aggregate_facts, with_calendar_date
from tallystar.operators.joins import lookup_join
from tallystar.sources.warehouse import Warehouse


def _exclusions() -> dict[str, dict[str, Column]]:
    """Return each standard report's exclusion conditions by reason, in order of precedence."""
    unknown_date_or_type = {
        "UNKNOWN_DATE": F.isnull("calendar_date"),
        "UNKNOWN_TYPE": F.isnull("type_code"),
    }
    return {
        "fraud_scorecard": {"UNKNOWN_SIGNALS": F.isnull("signal_count")},
        "top_value_days": unknown_date_or_type,
        "merchant_revenue_trend": {
            **unknown_date_or_type,
            "NOT_REVENUE": ~is_set("is_revenue_bearing"),
            "UNKNOWN_RECEIVER": F.isnull("pays_merchant"),
            "RECEIVER_NOT_MERCHANT": ~F.col("pays_merchant"),
        },
        "band_fraud_exposure": {
            "UNKNOWN_SENDER": F.isnull("sender_is_current"),
            "EXPIRED_SENDER": ~F.col("sender_is_current"),
        },
    }


def report_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the facts, amounts and frauds each standard report includes or excludes, by reason.

    The reports use inner joins, which silently drop facts with orphan keys. For each report, the
    outcomes returned here sum to the full fact table.
    """
    tables = Warehouse(spark, source)
    facts = tables["fact_transaction"]
    account_flags = {
        "orig_account_key": is_set("is_current_row").alias("sender_is_current"),
        "dest_account_key": null_as_false(F.col("account_class") == "MERCHANT").alias(
            "pays_merchant"
        ),
    }
    for join_key, flag in account_flags.items():
        accounts = tables["dim_account"].select(
            F.col("account_key").alias(join_key), flag
        )
        facts = lookup_join(facts, accounts, join_key, "left")
    for spec in (DIM_DATE, DIM_TRANSACTION_TYPE, DIM_RISK_SIGNAL):
        facts = facts.join(tables[spec.name], list(spec.key), "left")
    outcomes = {
        report: first_true_name(reasons, "COUNTED")
        for report, reasons in _exclusions().items()
    }
    return (
        aggregate_facts(
            facts, *(outcome.alias(report) for report, outcome in outcomes.items())
        )
        .unpivot(["facts", "amount", "frauds"], list(outcomes), "report", "outcome")
        .groupBy("report", "outcome")
        .agg(
            F.sum("facts").alias("transaction_count"),
            money_sum("amount").alias("total_amount"),
            F.sum("frauds").alias("fraud_count"),
        )
    )


def daily_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Compute the impact of pending corrections on each day's reported amount and fraud count.

    This is a dry run of ``fact_corrections_merge`` for signing off on changes to closed days. Only
    days with corrected facts are returned.
    """
    tables = Warehouse(spark, source)
    is_void = F.col("is_void")
    amount = F.zeroifnull("transaction_amount")
    was_fraud = null_as_false(F.col("is_fraud").cast("boolean"))
    is_fraud = ~is_void & F.coalesce(F.col("new_is_fraud").cast("boolean"), was_fraud)
    restated_amount = F.when(is_void, 0).otherwise(F.coalesce("new_amount", amount))
    changes = compute_net_changes(tables["fact_corrections"])
    corrected_facts = lookup_join(
        tables["fact_transaction"], changes, "transaction_key"
    )
    return (
        with_calendar_date(corrected_facts, tables["dim_date"])
        .groupBy("calendar_date")
        .agg(
            F.count("*").alias("corrected_facts"),
            F.count_if(is_void).alias("voided_facts"),
            money_sum(restated_amount - amount).alias("amount_change"),
            count_sum(is_fraud.cast("int") - was_fraud.cast("int")).alias(
                "fraud_count_change"
            ),
        )
    )
