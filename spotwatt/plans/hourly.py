"""Jobs that load the hourly fact table from the record table."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt import schemas
from spotwatt.operators.facts import merge_facts, new_fact_id, to_facts
from spotwatt.operators.readings import has_area_and_hour
from spotwatt.scaling.joins import anti_join_null_safe
from spotwatt.scaling.numbering import get_next_id
from spotwatt.sources.batches import BatchFolder
from spotwatt.sources.layout import TableLayout
from spotwatt.sources.tables import Table

# Daily partitions and sorted files act as an index on hour (descending) and area.
FACTS_LAYOUT = TableLayout(
    schemas.HOURLY_FACTS,
    by_day_of="hour_utc",
    newest_first="hour_utc",
    then_by=("price_area",),
)

# Loaded files also store each fact's source event_id, in a column the table does not expose.
LOADED_FACTS_LAYOUT = replace(
    FACTS_LAYOUT, schema=f"{schemas.HOURLY_FACTS}, event_id string"
)

REJECTED_RECORDS_LAYOUT = TableLayout(schemas.MARKET_RECORDS)


def get_fact_table(spark: SparkSession, path: str) -> Table:
    """Return the hourly fact table at ``path``. The table is created on first write."""
    return Table(spark, path, FACTS_LAYOUT)


def load_facts(records: DataFrame, facts_path: str, rejected_path: str) -> DataFrame:
    """Append one fact per record, and return the new facts with their source ``event_id``.

    Existing facts are unchanged. Records missing an area or hour are written to ``rejected_path``.
    """
    table = get_fact_table(records.sparkSession, facts_path)
    fact_id = new_fact_id(get_next_id(table.read(), "fact_id"))
    store_rejected_records(records, rejected_path)
    facts = LOADED_FACTS_LAYOUT.arrange(to_facts(records)).withColumn(
        "fact_id", fact_id
    )
    return LOADED_FACTS_LAYOUT.scan(records.sparkSession, table.append_arranged(facts))


def upsert_facts(
    records: DataFrame, facts_path: str, rejected_path: str, whole_table: bool = True
) -> DataFrame:
    """Upsert records, keeping one fact per reading, and return the ``merge_facts`` result.

    Only changed daily partitions are rewritten, and they are committed together. Upserting the
    same records again therefore writes no facts. If the table is known to have no duplicates, set
    ``whole_table=False`` to compare only the partitions for the records' delivery dates.
    """
    table = get_fact_table(records.sparkSession, facts_path)
    existing = table.read()
    target = (
        existing
        if whole_table
        else table.read(set(FACTS_LAYOUT.parts_of(records)).__contains__)
    )
    merged = merge_facts(target, records, get_next_id(existing, "fact_id"))
    store_rejected_records(records, rejected_path)
    needs_rewrite = F.col("action").isin("inserted", "updated") | (
        F.col("n_stored") > 1
    )
    if changed_partitions := FACTS_LAYOUT.parts_of(merged.where(needs_rewrite)):
        table.replace_parts(
            merged.where(FACTS_LAYOUT.part().isin(changed_partitions)),
            changed_partitions,
        )
    return merged


def store_rejected_records(records: DataFrame, rejected_path: str) -> None:
    """Append records missing an area or hour, skipping any ``event_id`` that is already stored.

    All columns are preserved, so the records can be repaired and reloaded from ``rejected_path``.
    """
    table = BatchFolder(records.sparkSession, rejected_path, REJECTED_RECORDS_LAYOUT)
    table.append(
        anti_join_null_safe(
            records.where(~has_area_and_hour()), table.read(), ["event_id"]
        ),
        uuid.uuid4(),
    )
