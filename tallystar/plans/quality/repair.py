"""Combined repair of the account history and the transaction fact table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallystar import model
from tallystar.functions.flags import any_of, first_true_name, true_condition_names
from tallystar.model import FACT_TRANSACTION, LOAD_TIME
from tallystar.operators import dimensions, history
from tallystar.operators.conform import conform_to_schema
from tallystar.operators.facts import find_duplicate_keys
from tallystar.operators.gates import require_gates_pass, evaluate_table_gates
from tallystar.operators.joins import lookup_join, bloom_might_contain
from tallystar.operators.summaries import stage_summaries
from tallystar.sources.scratch import (
    Snapshot,
    materialize,
    snapshot,
    partitioned_snapshot,
)
from tallystar.sources.warehouse import Warehouse, open_target

FACTS = FACT_TRANSACTION.name
KEY = "transaction_key"
SIDES = ("orig", "dest")


def warehouse_repair(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Replace the target with a warehouse of unique, valid facts whose foreign keys all resolve.

    Redundant account versions are merged, and each fact is remapped to the version valid on its
    date, falling back to the earliest. Unmatched locations map to the unknown member. The latest
    loaded valid row of each transaction is kept, unless rows with that load time conflict. All
    other rows are quarantined in ``set_aside_facts`` with their reject reasons. All tables are
    published atomically. Returns the repaired fact table.
    """
    original = Warehouse(spark, source)
    warehouse = open_target(spark, target)
    versions, key_map = history.repair_history(original["dim_account"])
    repaired = {
        spec.name: original[spec.name]
        for spec in model.BASE_TABLES
        if spec.name != FACTS
    }
    repaired["dim_account"] = versions
    conformed = {
        name: conform_to_schema(df, model.TABLES[name], load_ts)
        for name, df in repaired.items()
    }
    locations = conformed["dim_location"]
    unknown = conform_to_schema(
        dimensions.missing_unknown_location(locations), model.DIM_LOCATION, load_ts
    )
    conformed["dim_location"] = locations.union(unknown)
    staged = warehouse.stage_all(conformed | {"account_key_map": key_map})

    columns = original[FACTS].columns
    validated, is_clean = _validate_facts(original, warehouse.preview(*staged))
    resolved = _resolve_duplicate_keys(validated.rows.where(~is_clean), columns)
    deduplicated = resolved.where(F.isnull("reasons")).select(*validated.rows.columns)
    remapped_keys = {f"{side}_account_key": F.col(f"{side}_version") for side in SIDES}
    remapped_keys["location_key"] = F.coalesce(
        "known_location_key", F.lit(model.UNKNOWN_LOCATION)
    )
    valid_facts = (
        validated.rows.where(is_clean).union(deduplicated).withColumns(remapped_keys)
    )
    facts, quarantined = warehouse.stage_all(
        {
            FACTS: conform_to_schema(valid_facts, FACT_TRANSACTION),
            "set_aside_facts": resolved.where(F.isnotnull("reasons")).select(
                *columns, "reasons"
            ),
        }
    )
    validated.discard()
    require_gates_pass(evaluate_table_gates(facts.rows, FACT_TRANSACTION))
    staged += [
        facts,
        quarantined,
        *stage_summaries(warehouse.preview(*staged, facts), load_ts),
    ]
    in_place = str(warehouse.root) == str(original.root)
    (warehouse.publish if in_place else warehouse.publish_afresh)(*staged)
    return facts.rows


def _validate_facts(
    original: Warehouse, repaired: Warehouse
) -> tuple[Snapshot, Column]:
    """Return the facts with reject reasons, and a predicate for clean (valid, unique-key) rows.

    Clean rows get their own partition, so resolving the others neither reads nor shuffles them.
    """
    observation = Observation()
    keys = original[FACTS].select(KEY).observe(observation, F.count("*").alias("facts"))
    maybe_duplicate = bloom_might_contain(snapshot(find_duplicate_keys(keys)), KEY)
    flagged = _with_reject_reasons(original, repaired).withColumn(
        "is_clear", F.isnull("reasons") & ~maybe_duplicate
    )
    validated = partitioned_snapshot(flagged, "is_clear")
    # Duplicate dimension keys fan out the facts that join to them. In that case no row is clean.
    has_fanout = (
        validated.row_count > 0 and validated.row_count != observation.get["facts"]
    )
    return validated, F.lit(False) if has_fanout else F.col("is_clear")


def _with_reject_reasons(original: Warehouse, repaired: Warehouse) -> DataFrame:
    """Look up each stored fact's dimension keys, and add a row ID and any reject ``reasons``."""
    dates = repaired["dim_date"].select("date_key", "calendar_date")
    facts = original[FACTS].join(dates, "date_key", "left")
    for spec in (model.DIM_TRANSACTION_TYPE, model.DIM_RISK_SIGNAL, model.DIM_LOCATION):
        (key,) = spec.key
        facts = facts.join(
            repaired[spec.name].select(key, F.col(key).alias(f"known_{key}")),
            key,
            "left",
        )

    # The first and last versions are open-ended, so exactly one version matches any date.
    is_first = F.row_number().over(history.version_window()) == 1
    periods = repaired["dim_account"].select(
        "account_id",
        F.col("account_key").alias("version"),
        F.when(~is_first, F.col(history.START)).alias("since"),
        F.when(~F.col("is_current_row"), F.col(history.END)).alias("until"),
    )
    account_ids = original["dim_account"].select("account_key", "account_id")
    version_map = materialize(
        lookup_join(account_ids, periods, "account_id").drop("account_id")
    )
    fact_date = F.coalesce("calendar_date", F.lit(model.OPEN_END_DATE))
    has_started = F.isnull("since") | (F.col("since") <= fact_date)
    is_effective = has_started & (F.isnull("until") | (fact_date < F.col("until")))
    for side in SIDES:
        lookup = version_map.toDF(
            f"{side}_account_key", f"{side}_version", "since", "until"
        )
        facts = lookup_join(facts, lookup, f"{side}_account_key", "left", is_effective)
        facts = facts.drop("since", "until")

    required = [name for name in FACT_TRANSACTION.required if name != "location_key"]
    reject_conditions = {
        "NEGATIVE_AMOUNT": F.col("transaction_amount") < 0,
        "NULL_REQUIRED": any_of(map(F.isnull, required)),
        "UNKNOWN_DATE": F.isnull("calendar_date"),
        "UNKNOWN_TYPE": F.isnull("known_transaction_type_key"),
        "UNKNOWN_SIGNALS": F.isnull("known_risk_signal_key"),
        "UNKNOWN_SENDER": F.isnull("orig_version"),
        "UNKNOWN_RECEIVER": F.isnull("dest_version"),
    }
    row_id = F.monotonically_increasing_id()
    return facts.withColumns(
        {"reasons": true_condition_names(reject_conditions), "number": row_id}
    )


def _resolve_duplicate_keys(
    validated: DataFrame, stored_columns: list[str]
) -> DataFrame:
    """Add a reject reason to valid rows that deduplication drops, comparing only duplicate keys."""
    valid = validated.where(F.isnull("reasons"))
    latest = F.col("latest")
    latest_per_key = materialize(
        lookup_join(valid, materialize(find_duplicate_keys(valid)), KEY, "semi")
        .groupBy(*stored_columns)
        .agg(F.min("number").alias("number"))
        .groupBy(KEY, LOAD_TIME)
        .agg(F.count("*").alias("variants"), F.min("number").alias("number"))
        .groupBy(KEY)
        .agg(F.max(F.struct(LOAD_TIME, "variants", "number")).alias("latest"))
    )
    reject_conditions = {
        "SUPERSEDED": F.col(LOAD_TIME) < latest[LOAD_TIME],
        "CONFLICTING": latest["variants"] > 1,
        "REPEATED": F.col("number") != latest["number"],
    }
    reasons = F.coalesce("reasons", first_true_name(reject_conditions))
    return lookup_join(validated, latest_per_key, KEY, "left").withColumn(
        "reasons", reasons
    )
