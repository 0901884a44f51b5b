"""Unsupervised anomaly scoring for transactions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.flags import first_true_name
from tallystar.plans.learning.features import extract_transaction_features
from tallystar.sources.scratch import materialize
from tallystar.sources.warehouse import Warehouse, open_target

MODEL = "anomaly_model"
PEER_GROUP_FEATURE = "TYPE"

# The three amount-based features are correlated, so their weights sum to 1.
FEATURE_WEIGHTS = {
    "AMOUNT": 1 / 3,
    "AMOUNT_FOR_SENDER": 1 / 3,
    "BALANCE_SHARE": 1 / 3,
    "HOUR": 1,
    "LEDGER_GAP": 1,
    "PASS_THROUGH": 1,
    "UNFAMILIAR_PLACE": 1,
}


def transaction_anomaly_scores(
    spark: SparkSession, source: str, target: str | None = None, *, retrain: bool = True
) -> DataFrame:
    """Score how anomalous each transaction is for its type and sender, and report the top feature.

    The model is one histogram per type and feature, stored in ``anomaly_model``. The type and each
    feature contribute log(count of the most frequent value / count of the observed value). Their
    weighted sum is the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012).
    ``signal_count`` and ``is_fraud`` are passed through only to help find scorecard misses.
    """
    warehouse = open_target(spark, target)
    features = materialize(
        extract_transaction_features(
            Warehouse(spark, source)["ledger"], [PEER_GROUP_FEATURE, *FEATURE_WEIGHTS]
        )
    )
    if retrain:
        levels = features.unpivot(
            PEER_GROUP_FEATURE, list(FEATURE_WEIGHTS), "trait", "level"
        )
        warehouse.publish(
            warehouse.stage(MODEL, levels.groupBy(*levels.columns).count())
        )

    scores = {
        name: F.zeroifnull(
            F.coalesce(F.try_element_at(f"{name}_rarity", name), "unseen")
        )
        * weight
        for name, weight in FEATURE_WEIGHTS.items()
    } | {PEER_GROUP_FEATURE: F.zeroifnull("type_rarity")}
    max_score = F.greatest(*scores)
    reason = first_true_name(
        {name: (max_score > 0) & (F.col(name) == max_score) for name in scores}
    )
    return (
        features.join(_rarity_scores(warehouse[MODEL]), PEER_GROUP_FEATURE, "left")
        .withColumns(scores)
        .select(
            "transaction_key",
            sum(map(F.col, scores)).alias("anomaly_score"),
            reason.alias("top_reason"),
            "signal_count",
            "is_fraud",
        )
    )


def _rarity_scores(histograms: DataFrame) -> DataFrame:
    """Return one row per transaction type (at most six), with a level-to-score map per feature.

    An ``unseen`` level is scored with a pseudocount of 0.5.
    """

    def build_score_map(feature: str) -> Column:
        entry = F.struct("level", F.log(F.col("peak") / F.col("count")))
        return F.map_from_entries(
            F.collect_list(F.when(F.col("trait") == feature, entry))
        )

    return (
        histograms.withColumn(
            "peak", F.max("count").over(Window.partitionBy(PEER_GROUP_FEATURE, "trait"))
        )
        .groupBy(PEER_GROUP_FEATURE)
        .agg(
            F.sum("count").alias("size"),
            F.log(2 * F.max("peak")).alias("unseen"),
            *(
                build_score_map(name).alias(f"{name}_rarity")
                for name in FEATURE_WEIGHTS
            ),
        )
        .withColumn(
            "type_rarity",
            F.log(F.max("size").over(Window.partitionBy()) / F.col("size")),
        )
    )
