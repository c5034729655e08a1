"""Load and query the hourly fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.feeds import HOUR_UTC
from spotwatt.functions.columns import all_not_null
from spotwatt.functions.numbers import is_finite
from spotwatt.operators.parsing import PAYLOAD, parse_json_document
from spotwatt.operators.readings import has_area_and_hour
from spotwatt.scaling.joins import Lookup
from spotwatt.schemas import ARRIVAL_ORDER, READING_KEY
from spotwatt.sources.scratch import materialize

MEASURES = ("production_mwh", "price_eur")


def to_facts(records: DataFrame) -> DataFrame:
    """Convert each record with an area and an hour to a fact row, leaving ``fact_id`` null."""
    accepted = records.where(has_area_and_hour()).withColumnRenamed(
        "spot_price_eur", "price_eur"
    )
    metadata_cols = {"fact_id": F.lit(None), "created_at": F.current_timestamp()}
    return accepted.select("event_id", *READING_KEY, *MEASURES).withColumns(
        metadata_cols
    )


def new_fact_id(first_id: int) -> Column:
    """Generate unique ids starting at ``first_id``, with gaps between partitions.

    Ids must be assigned by the tasks that write the rows. If they are assigned before a shuffle, a
    retried task could number its rows differently.
    """
    return F.monotonically_increasing_id() + first_id


def constraint_rejects(records: DataFrame) -> DataFrame:
    """Return records that violate the NOT NULL constraints, with the payload's raw hour text."""
    rejected = records.where(~has_area_and_hour()).select(
        "event_id",
        "source_topic",
        F.col("hour_utc").isNull().alias("no_hour"),
        F.col("price_area").isNull().alias("no_area"),
        "payload",
    )
    with_hour_text = parse_json_document(rejected).withColumn(
        "hour_text", PAYLOAD.text(HOUR_UTC)
    )
    return with_hour_text.drop("payload", PAYLOAD.name)


def merge_facts(
    stored_facts: DataFrame, records: DataFrame, first_id: int
) -> DataFrame:
    """Upsert records into the facts, returning one row per reading. New ids start at ``first_id``.

    A reading's latest record overwrites the measures of its latest fact and preserves the fact id.
    ``action`` is "inserted", "updated", "unchanged", or "kept" if there is no incoming record.
    ``n_stored`` counts the reading's existing facts. One aggregation deduplicates both inputs, so
    they share a shuffle and null production types match.
    """
    existing = stored_facts.select(
        *READING_KEY, F.struct("fact_id", "created_at", *MEASURES).alias("old")
    )
    accepted = records.where(has_area_and_hour()).withColumnRenamed(
        "spot_price_eur", "price_eur"
    )
    incoming = accepted.select(
        *READING_KEY, F.struct(*ARRIVAL_ORDER, *MEASURES).alias("new")
    )
    readings = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*READING_KEY)
        .agg(
            F.max("old").alias("old"),
            F.max("new").alias("new"),
            F.count("old").alias("n_stored"),
        )
    )
    old, new = F.col("old"), F.col("new")
    old_measures, new_measures = (
        F.array(*(side[m] for m in MEASURES)) for side in (old, new)
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old_measures == new_measures, "unchanged")
        .otherwise("updated")
    )
    created_at = F.when(old.isNull(), F.current_timestamp()).otherwise(
        old["created_at"]
    )
    merged = readings.select(
        *READING_KEY,
        *(F.when(new.isNull(), old[m]).otherwise(new[m]).alias(m) for m in MEASURES),
        action.alias("action"),
        old["fact_id"].alias("stored_fact_id"),
        created_at.alias("created_at"),
        "n_stored",
    )
    fact_id = F.coalesce("stored_fact_id", new_fact_id(first_id))
    return materialize(merged.withColumn("fact_id", fact_id))


def latest_facts(facts: DataFrame) -> DataFrame:
    """Return all facts for each area's latest hour."""
    latest_hours = facts.groupBy("price_area").agg(F.max("hour_utc").alias("hour_utc"))
    latest_rows = Lookup(latest_hours, ["price_area", "hour_utc"]).attach_to(
        facts, "left_semi"
    )
    return latest_rows.select(
        "fact_id",
        "hour_utc",
        "price_area",
        "source_topic",
        "production_type",
        *MEASURES,
    )


def hourly_market_value(facts: DataFrame) -> DataFrame:
    """Compute market value (price times production) for each area and hour that has both.

    Duplicate readings resolve to the finite value with the highest ``fact_id``.
    """
    production_id, price_id = (
        F.when(is_finite(name), F.col("fact_id")) for name in MEASURES
    )
    by_type = facts.groupBy(
        F.col("price_area").alias("area"), "hour_utc", "production_type"
    ).agg(
        F.max_by("production_mwh", production_id).alias("production_mwh"),
        F.max_by("price_eur", price_id).alias("price"),
        F.max(price_id).alias("price_id"),
    )
    return (
        by_type.groupBy("area", "hour_utc")
        .agg(
            F.max_by("price", "price_id").alias("price"),
            F.sum("production_mwh").alias("total_production"),
            F.count("production_mwh").alias("n_types"),
        )
        .where(all_not_null("price", "total_production"))
        .withColumn("market_value_eur", F.col("total_production") * F.col("price"))
    )
