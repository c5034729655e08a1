"""Queries that load, merge and inspect the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.feeds import PRICE_DKK, TOPICS
from spotwatt.functions.times import midnight
from spotwatt.operators import audits, daily, facts, revisions
from spotwatt.operators.reprocessing import Field
from spotwatt.plans import hourly, upkeep
from spotwatt.queries import defaults, sql
from spotwatt.schemas import READING_KEY
from spotwatt.sources.archive import Archive
from spotwatt.sources.scratch import create_scratch_folder

# Payload fields that the consumer does not extract.
ADDITIONAL_FIELDS = (
    Field("stage", "Stage", TOPICS.production, "string"),
    Field("spot_price_dkk", PRICE_DKK, TOPICS.price, "double"),
)

_READING_KEY_COLUMNS = ", ".join(READING_KEY)


def load_hourly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Append records to a working copy of the hourly fact table and return the new facts."""
    archive = Archive(spark, folder)
    return hourly.load_facts(
        archive.records(), *_create_facts_working_copy(archive)
    ).select(
        "event_id",
        "fact_id",
        "hour_utc",
        "price_area",
        "production_type",
        *facts.MEASURES,
        "source_topic",
        "created_at",
    )


# Excludes the surrogate key and load timestamp.
LOAD_HOURLY_FACTS_SQL = f"""
SELECT event_id, hour_utc, price_area, production_type, production_mwh,
       spot_price_eur AS price_eur, source_topic
FROM market_records WHERE {sql.HAS_AREA_AND_HOUR}
"""


def upsert_hourly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert records into a copy of the hourly fact table and return each reading's action."""
    archive = Archive(spark, folder)
    merged = hourly.upsert_facts(
        archive.records(), *_create_facts_working_copy(archive)
    )
    return merged.select(
        *READING_KEY, *facts.MEASURES, "action", "stored_fact_id", "fact_id"
    )


# Excludes the final surrogate key because new readings may be assigned any unused value.
UPSERT_HOURLY_FACTS_SQL = f"""
WITH old AS (
    SELECT * FROM hourly_facts
    QUALIFY row_number() OVER (PARTITION BY {_READING_KEY_COLUMNS} ORDER BY fact_id DESC) = 1),
new AS (
    SELECT * FROM market_records WHERE {sql.HAS_AREA_AND_HOUR}
    QUALIFY row_number() OVER (PARTITION BY {_READING_KEY_COLUMNS} {sql.ORDER_BY_LATEST}) = 1)
SELECT {", ".join(f"coalesce(new.{name}, old.{name}) AS {name}" for name in READING_KEY)},
       if(event_id IS NULL, old.production_mwh, new.production_mwh) AS production_mwh,
       if(event_id IS NULL, old.price_eur, new.spot_price_eur) AS price_eur,
       CASE WHEN fact_id IS NULL THEN 'inserted'
            WHEN event_id IS NULL THEN 'kept'
            WHEN old.production_mwh IS NOT DISTINCT FROM new.production_mwh
                 AND old.price_eur IS NOT DISTINCT FROM new.spot_price_eur THEN 'unchanged'
            ELSE 'updated' END AS action,
       fact_id AS stored_fact_id
FROM old FULL JOIN new
ON {" AND ".join(f"old.{name} IS NOT DISTINCT FROM new.{name}" for name in READING_KEY)}
"""


def hourly_constraint_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """List the records rejected from the hourly fact table due to a null area or hour."""
    return facts.constraint_rejects(Archive(spark, folder).records())


HOURLY_CONSTRAINT_REJECTS_SQL = f"""
SELECT event_id, source_topic, hour_utc IS NULL AS no_hour, price_area IS NULL AS no_area,
       {sql.text("HourUTC")} AS hour_text
FROM (SELECT *, {sql.DOC} FROM market_records) WHERE no_hour OR no_area
"""


def newest_hourly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly facts for each area's latest hour."""
    return facts.latest_facts(Archive(spark, folder).hourly_facts())


NEWEST_HOURLY_FACTS_SQL = """
SELECT fact_id, hour_utc, price_area, source_topic, production_type, production_mwh, price_eur
FROM hourly_facts QUALIFY hour_utc = max(hour_utc) OVER (PARTITION BY price_area)
"""


def hourly_price_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return price, total production and market value per area and hour."""
    return facts.hourly_market_value(Archive(spark, folder).hourly_facts())


HOURLY_PRICE_PRODUCTION_SQL = """
WITH prices AS (
    SELECT price_area, hour_utc, arg_max(price_eur, fact_id) AS price
    FROM hourly_facts WHERE isfinite(price_eur) GROUP BY ALL),
sources AS (
    SELECT price_area, hour_utc, production_type, arg_max(production_mwh, fact_id) AS amount
    FROM hourly_facts WHERE isfinite(production_mwh) GROUP BY ALL)
SELECT price_area AS area, hour_utc, price, sum(amount) AS total_production, count(*) AS n_types,
       sum(amount) * price AS market_value_eur
FROM prices JOIN sources USING (price_area, hour_utc) GROUP BY price_area, hour_utc, price
"""


def store_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write all records partitioned by ingest day, read them back, and return control totals."""
    path = f"{create_scratch_folder(spark, 'history')}/records"
    return audits.record_inventory(
        upkeep.store_history(Archive(spark, folder).records(), path)
    )


STORE_RECORD_HISTORY_SQL = f"""
SELECT {sql.INGEST_DAY} AS date, source_topic, count(*) AS n_rows,
       count(DISTINCT price_area) AS n_areas, count(spot_price_eur) AS n_prices,
       count(production_mwh) AS n_production, sum(strlen(payload))::BIGINT AS payload_bytes,
       max(ingested_at) AS last_ingested_at
FROM market_records GROUP BY ALL
"""


def refresh_daily_table(
    spark: SparkSession, folder: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Build the daily table as of a date, refresh it with later records, and label the changes."""
    records = Archive(spark, folder).records()
    path = create_scratch_folder(spark, "daily")
    initial_records = records.where(F.col("ingested_at") < F.lit(midnight(as_of)))
    baseline = upkeep.refresh_daily_aggregates(initial_records, path).read()
    return daily.label_changes(
        baseline, upkeep.refresh_daily_aggregates(records, path).read()
    )


REFRESH_DAILY_TABLE_SQL = f"""
WITH measured AS (
    SELECT *, {sql.INGEST_DAY} < DATE '2022-04-30' AS early FROM market_records
    WHERE {sql.HAS_AREA_AND_HOUR} AND coalesce(production_mwh, spot_price_eur) IS NOT NULL)
SELECT {sql.DELIVERY_DAY} AS date, price_area AS area,
       sum(production_mwh) AS total_production, avg(spot_price_eur) AS avg_price,
       CASE WHEN count(production_mwh) FILTER (early) = 0
                 OR count(spot_price_eur) FILTER (early) = 0 THEN 'added'
            WHEN bool_and(early) THEN 'unchanged' ELSE 'updated' END AS change
FROM measured GROUP BY ALL HAVING total_production IS NOT NULL AND avg_price IS NOT NULL
"""


def deduplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest record for each reading to a new table and return it without payloads."""
    output_dir = create_scratch_folder(spark, "deduplicate")
    records = Archive(spark, folder).records()
    latest = upkeep.store_current_records(
        records, f"{output_dir}/current", f"{output_dir}/refused"
    )
    measures = ("production_mwh", "co2_per_kwh", "spot_price_eur")
    return latest.select(*READING_KEY, "event_id", "ingested_at", *measures, "n_copies")


DEDUPLICATE_RECORDS_SQL = f"""
SELECT {_READING_KEY_COLUMNS}, event_id, ingested_at, production_mwh, co2_per_kwh, spot_price_eur,
       count(*) OVER (PARTITION BY {_READING_KEY_COLUMNS}) AS n_copies
FROM market_records WHERE {sql.HAS_AREA_AND_HOUR}
QUALIFY row_number() OVER (PARTITION BY {_READING_KEY_COLUMNS} {sql.ORDER_BY_LATEST}) = 1
"""


def reprocess_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild records from payloads with cleaned values and extra columns, flagging changes."""
    records = Archive(spark, folder).records_to_parse()
    path = create_scratch_folder(spark, "reprocess")
    rebuilt = upkeep.store_reprocessed_records(
        records, f"{path}/records", ADDITIONAL_FIELDS
    )
    measures = ("production_mwh", "co2_per_kwh", "spot_price_eur", "spot_price_dkk")
    return rebuilt.select("event_id", *READING_KEY, "stage", *measures, "changed")


def _finite_number_when(condition: str, key: str) -> str:
    return f"CASE WHEN {condition} AND isfinite({sql.number(key)}) THEN {sql.number(key)} END"


_EXTRACTED_COLUMNS = (
    "price_area, hour_utc, production_type, production_mwh, co2_per_kwh, spot_price_eur"
)

REPROCESS_PAYLOADS_SQL = f"""
WITH unwrapped AS (
    SELECT event_id, source_topic, row({_EXTRACTED_COLUMNS}) AS stored,
           source_topic = 'declaration_topic' AS declares, source_topic = 'elspot_topic' AS quotes,
           if(json_exists(doc, '$.fields'), json_extract(doc, '$.fields'), doc) AS doc
    FROM (SELECT *, {sql.DOC} FROM market_records)),
rebuilt AS (
    SELECT event_id, source_topic, stored, {sql.CLEAN_AREA} AS price_area, {sql.HOUR} AS hour_utc,
           CASE WHEN declares THEN {sql.text("ProductionType")} END AS production_type,
           CASE WHEN declares THEN {sql.text("Stage")} END AS stage,
           {_finite_number_when("declares", "Production_MWh")} AS production_mwh,
           {_finite_number_when("declares", "CO2PerkWh")} AS co2_per_kwh,
           {_finite_number_when("quotes", "SpotPriceEUR")} AS spot_price_eur,
           {_finite_number_when("quotes", "SpotPriceDKK")} AS spot_price_dkk
    FROM unwrapped)
SELECT * EXCLUDE (stored), stored IS DISTINCT FROM row({_EXTRACTED_COLUMNS}) AS changed FROM rebuilt
"""


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each reading with its validity interval (SCD Type 2)."""
    return revisions.build_revision_history(Archive(spark, folder).records())


REVISION_HISTORY_SQL = f"""
WITH amounts AS (
    SELECT *, {sql.RECORD_MEASURE} AS amount FROM market_records
    WHERE {sql.HAS_AREA_AND_HOUR} AND isfinite(amount)),
marked AS (
    SELECT *, amount IS DISTINCT FROM lag(amount) OVER (
        PARTITION BY {_READING_KEY_COLUMNS} ORDER BY ingested_at, event_id) AS differs
    FROM amounts),
numbered AS (
    SELECT *, sum(differs::INT) OVER (
        PARTITION BY {_READING_KEY_COLUMNS} ORDER BY ingested_at, event_id)::INT AS version_no
    FROM marked),
versions AS (
    SELECT {_READING_KEY_COLUMNS}, version_no, amount, min(ingested_at) AS valid_from, count(*) AS n_copies
    FROM numbered GROUP BY ALL)
SELECT {_READING_KEY_COLUMNS}, version_no, amount, valid_from,
       lead(valid_from) OVER (PARTITION BY {_READING_KEY_COLUMNS} ORDER BY version_no) AS valid_to, n_copies
FROM versions
"""


def _create_facts_working_copy(archive: Archive) -> tuple[str, str]:
    """Copy the archived hourly facts and return paths for the copy and for rejected records."""
    output_dir = create_scratch_folder(archive.spark, "hourly")
    hourly.get_fact_table(archive.spark, f"{output_dir}/facts").append(
        archive.hourly_facts()
    )
    return f"{output_dir}/facts", f"{output_dir}/refused"
