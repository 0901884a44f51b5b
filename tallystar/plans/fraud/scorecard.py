"""Tuning, evaluation and alerting jobs for the four-signal fraud scorecard.

Where possible, jobs pre-aggregate facts by low-cardinality dimension keys, so downstream row counts
stay bounded regardless of input size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallystar.functions.decimals import count_sum, fraction_sort_key, percent
from tallystar.functions.flags import count_true, is_set
from tallystar.functions.signals import SIGNAL_COLUMNS
from tallystar.model import MONEY_TOTAL
from tallystar.operators.facts import (
    aggregate_facts,
    filter_by_type_flag,
    with_calendar_date,
)
from tallystar.operators.ordering import running_totals
from tallystar.sources.warehouse import Warehouse

# Label used for each signal column in mined rule text.
RULE_TERMS = dict(zip(SIGNAL_COLUMNS, ("GAP", "EMPTIED", "OFF_HOURS", "HIGH_VALUE")))


def scorecard_threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compute the confusion matrix at every signal count and risk score cutoff."""
    tables = Warehouse(spark, source)
    counts = aggregate_facts(tables["fact_transaction"], "risk_signal_key")
    measures = ["facts", "frauds", "fraud_amount"]
    at_or_above = Window.partitionBy("measure_name").orderBy(F.desc("cutoff"))
    below = at_or_above.rowsBetween(1, Window.unboundedFollowing)
    tp = F.sum("frauds").over(at_or_above)
    fn = F.zeroifnull(F.sum("frauds").over(below))
    flagged = F.sum("facts").over(at_or_above)
    unflagged = F.zeroifnull(F.sum("facts").over(below))
    return (
        tables["dim_risk_signal"]
        .join(counts, "risk_signal_key", "left")
        .unpivot(measures, ["signal_count", "risk_score"], "measure_name", "cutoff")
        .groupBy("measure_name", "cutoff")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures))
        .select(
            "measure_name",
            "cutoff",
            tp.alias("true_positives"),
            (flagged - tp).alias("false_positives"),
            fn.alias("false_negatives"),
            (unflagged - fn).alias("true_negatives"),
            percent(tp, tp + fn).alias("recall_pct"),
            percent(tp, flagged).alias("precision_pct"),
            F.sum("fraud_amount")
            .over(at_or_above)
            .cast(MONEY_TOTAL)
            .alias("fraud_amount_caught"),
        )
    )


def signal_effectiveness(spark: SparkSession, source: str) -> DataFrame:
    """Compute each signal's precision, recall and sole-signal alerts per transaction type."""
    tables = Warehouse(spark, source)
    fires = F.col("fires")
    fires_alone = F.col("fires") & (F.col("firing") == 1)
    return (
        aggregate_facts(
            tables["fact_transaction"], "transaction_type_key", "risk_signal_key"
        )
        .join(tables["dim_risk_signal"], "risk_signal_key")
        .join(tables["dim_transaction_type"], "transaction_type_key")
        .select(
            "type_code",
            "facts",
            "frauds",
            count_true(map(is_set, SIGNAL_COLUMNS)).alias("firing"),
            *(is_set(name).alias(name) for name in SIGNAL_COLUMNS),
        )
        .unpivot(
            ["type_code", "facts", "frauds", "firing"], None, "signal_name", "fires"
        )
        .groupBy("type_code", "signal_name")
        .agg(
            count_sum("facts", fires).alias("fired"),
            count_sum("frauds", fires).alias("frauds_caught"),
            count_sum("frauds", fires_alone).alias("sole_catches"),
            count_sum(F.col("facts") - F.col("frauds"), fires_alone).alias(
                "sole_false_alarms"
            ),
            percent(count_sum("frauds", fires), count_sum("facts", fires)).alias(
                "precision_pct"
            ),
            percent(count_sum("frauds", fires), F.sum("frauds")).alias("recall_pct"),
        )
    )


def high_value_threshold_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute precision and recall on fraud-capable facts with each distinct amount as threshold.

    Thresholds are inclusive. ``is_best`` marks the highest exact F1, with ties going to the highest
    threshold. The number of distinct amounts grows with the data, so running totals are partitioned.
    """
    tables = Warehouse(spark, source)
    facts = filter_by_type_flag(
        tables["fact_transaction"].withColumn("threshold", F.col("transaction_amount")),
        tables["dim_transaction_type"],
        "is_fraud_capable",
    )
    threshold = F.col("threshold")
    tp = F.col("true_positives")
    counts_by_amount = aggregate_facts(facts.where(threshold.isNotNull()), threshold)
    curve = running_totals(
        counts_by_amount.select(threshold, "facts", "frauds"),
        order=[threshold.desc()],
        totals={"flagged": F.col("facts"), "true_positives": F.col("frauds")},
    )
    total_frauds = F.col("true_positives_overall")
    half_f1 = fraction_sort_key(tp, F.col("flagged") + total_frauds)
    # Lowering the threshold can only improve F1 if it adds a true positive.
    candidates = curve.where(
        (F.col("frauds") > 0) | (F.col("flagged") == F.col("facts"))
    )
    best_threshold = candidates.agg(
        F.max_by(threshold, F.struct(half_f1, threshold))
    ).scalar()
    return curve.select(
        threshold,
        "flagged",
        tp,
        percent(tp, total_frauds).alias("recall_pct"),
        percent(tp, "flagged").alias("precision_pct"),
        (threshold == best_threshold).alias("is_best"),
    )


def daily_review_queue(
    spark: SparkSession, source: str, *, per_day: int = 20
) -> DataFrame:
    """Return each day's top alerted transactions for review, ranked by risk score, then amount.

    Spark applies both rank limits before the shuffle, so no single task processes a full day.
    """
    tables = Warehouse(spark, source)
    alerting_signals = tables["dim_risk_signal"].where(F.col("signal_count") >= 1)
    priority_order = [
        F.desc("risk_score"),
        F.desc_nulls_last("transaction_amount"),
        "transaction_key",
        "risk_signal_key",
    ]
    dedup_window = Window.partitionBy("calendar_date", "transaction_key").orderBy(
        *priority_order
    )
    daily_window = Window.partitionBy("calendar_date").orderBy(*priority_order)
    return (
        with_calendar_date(tables["fact_transaction"], tables["dim_date"])
        .join(alerting_signals, "risk_signal_key")
        .withColumn("copy", F.row_number().over(dedup_window))
        .where(F.col("copy") == 1)
        .withColumn("queue_position", F.row_number().over(daily_window))
        .where(F.col("queue_position") <= per_day)
        .select(
            "calendar_date",
            "queue_position",
            "transaction_key",
            "transaction_amount",
            "risk_score",
            "risk_tier",
            "reason_code_list",
        )
    )


def fraud_rule_mining(
    spark: SparkSession,
    source: str,
    *,
    max_conditions: int = 3,
    min_frauds: int = 5,
    min_recall_pct: int = 1,
    min_lift: int = 5,
) -> DataFrame:
    """Find combinations of transaction type, country and signals with high fraud lift.

    A fact matches at most six conditions, so its rules are enumerated directly without a level-wise
    search. The empty rule matches every row and provides the overall totals.
    """
    tables = Warehouse(spark, source)
    terms = [
        F.concat(F.lit("type="), "type_code"),
        F.concat(F.lit("country="), "country_code"),
        *(F.when(is_set(column), term) for column, term in RULE_TERMS.items()),
    ]
    term_masks = [
        mask for mask in range(2 ** len(terms)) if mask.bit_count() <= max_conditions
    ]
    selected_terms = F.filter("terms", lambda _, index: F.bit_get("choice", index) == 1)
    dimension_keys = ("transaction_type_key", "risk_signal_key", "location_key")
    rules = (
        aggregate_facts(tables["fact_transaction"], *dimension_keys)
        .join(tables["dim_transaction_type"], "transaction_type_key")
        .join(tables["dim_risk_signal"], "risk_signal_key")
        .join(tables["dim_location"], "location_key", "left")
        .select("facts", "frauds", F.array(*terms).alias("terms"))
        .withColumn("choice", F.explode(F.lit(term_masks)))
        .withColumn("rule", F.sort_array(F.array_compact(selected_terms)))
        .where(F.size("rule") == F.bit_count("choice"))
        .groupBy("rule")
        .agg(F.sum("facts").alias("covered"), F.sum("frauds").alias("frauds"))
    )
    totals = (
        rules.where(F.size("rule") == 0).select(F.struct("covered", "frauds")).scalar()
    )
    wide_decimal = DecimalType(19, 0)
    frauds = F.col("frauds").cast(wide_decimal)
    covered = F.col("covered").cast(wide_decimal)
    return rules.where(
        (F.size("rule") > 0)
        & (frauds >= min_frauds)
        & (frauds * 100 >= totals["frauds"] * min_recall_pct)
        & (frauds * totals["covered"] >= covered * totals["frauds"] * min_lift)
    ).select(
        F.array_join("rule", "&").alias("rule_text"),
        "covered",
        "frauds",
        percent("frauds", "covered").alias("precision_pct"),
    )
