"""Behavioural customer segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.accounts import explode_transaction_sides, is_merchant
from tallystar.functions.decimals import money_sum
from tallystar.operators.ledger import deduplicate_transactions, filter_money_movements
from tallystar.sources.literals import literal_rows
from tallystar.sources.scratch import materialize, snapshot
from tallystar.sources.warehouse import Warehouse, open_target

CENTROIDS_TABLE = "segment_centres"
MEASURES = ("sent_count", "sent_amount", "received_count", "received_amount")
GRID_WIDTH = 0.125


def account_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    segments: int = 5,
    retrain: bool = True,
) -> DataFrame:
    """Cluster customers with k-means on their sent and received transaction counts and amounts.

    Distances use the four log-transformed measures. Segments are numbered from least to most
    active, and their centroids are stored in ``segment_centres``. When ``retrain`` is false,
    accounts are assigned to the stored centroids.
    """
    warehouse = open_target(spark, target)
    customers = materialize(_customer_activity(Warehouse(spark, source)["ledger"]))
    if retrain:
        centroids = _fit(customers, segments)
        schema = ", ".join(
            ["segment int", *(f"log_{name} double" for name in MEASURES)]
        )
        warehouse.publish(
            warehouse.stage(CENTROIDS_TABLE, literal_rows(spark, centroids, schema))
        )
    else:
        centroids = warehouse[CENTROIDS_TABLE].collect()
    return customers.withColumn("segment", _nearest_centroid(centroids))


def _customer_activity(ledger: DataFrame) -> DataFrame:
    is_receiver = F.col("is_receiver")
    return (
        deduplicate_transactions(
            filter_money_movements(ledger), "orig_id", "dest_id", "amount"
        )
        .select("amount", explode_transaction_sides(account_id=("orig_id", "dest_id")))
        .where(~is_merchant("account_id"))
        .groupBy("account_id")
        .agg(
            F.count_if(~is_receiver).alias("sent_count"),
            money_sum("amount", ~is_receiver).alias("sent_amount"),
            F.count_if(is_receiver).alias("received_count"),
            money_sum("amount", is_receiver).alias("received_amount"),
        )
    )


def _fit(customers: DataFrame, num_segments: int) -> list[tuple]:
    """Fit k-means after aggregating customers into one weighted point per cell of a fine grid."""
    log_features = [F.log1p(name) for name in MEASURES]
    grid_cells = snapshot(
        customers.groupBy(*(F.floor(feature / GRID_WIDTH) for feature in log_features))
        .agg(
            F.array(*map(F.avg, log_features)).alias("features"),
            F.count("*").alias("customers"),
        )
        .select("features", "customers")
    )
    if grid_cells.row_count > num_segments:
        k_means = KMeans(
            k=num_segments, weightCol="customers", seed=1, maxIter=100, tol=0.01
        )
        model = k_means.fit(
            grid_cells.rows.withColumn("features", array_to_vector("features"))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    else:
        centroids = [cell.features for cell in grid_cells.rows.collect()]
    grid_cells.discard()
    return [
        (segment, *centroid)
        for segment, centroid in enumerate(sorted(centroids, key=sum))
    ]


def _nearest_centroid(centroids: list[tuple]) -> Column:
    candidates = [
        F.struct(
            sum(
                (F.log1p(name) - coord) ** 2 for name, coord in zip(MEASURES, centroid)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, *centroid in centroids
    ]
    return F.array_min(F.array(*candidates))["segment"] if candidates else F.lit(0)
