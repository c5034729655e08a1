"""Pieces of DuckDB SQL that several of the queries' equivalent statements share."""

FEED_TOPICS = "('declaration_topic', 'elspot_topic')"

ORDER_BY_LATEST = "ORDER BY ingested_at DESC, event_id DESC"


def kind(key: str) -> str:
    """The JSON type at a key of ``doc``, or 'ABSENT'."""
    return f"coalesce(json_type(doc, '$.{key}'), 'ABSENT')"


def printed(key: str) -> str:
    """The text at a key of ``doc``, or the JSON of any other value."""
    return f"json_extract_string(doc, '$.{key}')"


def text(key: str) -> str:
    """The text at a key of ``doc``."""
    return f"(CASE WHEN {kind(key)} = 'VARCHAR' THEN {printed(key)} END)"


def number(key: str) -> str:
    """The number or numeric text at a key of ``doc``."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|nan"
    numeric = f"regexp_full_match({printed(key)}, '{pattern}')"
    return f"(CASE WHEN {numeric} THEN TRY_CAST({printed(key)} AS DOUBLE) END)"


def number_or_boolean(key: str) -> str:
    """The same as :func:`number`, with booleans as 1 and 0."""
    as_number = f"({printed(key)} = 'true')::DOUBLE"
    return (
        f"(CASE WHEN {kind(key)} = 'BOOLEAN' THEN {as_number} ELSE {number(key)} END)"
    )


def is_missing(key: str) -> str:
    """Whether a key of ``doc`` is absent, null, empty text or an empty array."""
    return f"""(coalesce(json_extract(doc, '$.{key}')::VARCHAR, 'null') IN ('null', '""', '[]'))"""


def clock(key: str) -> str:
    """The time, without a zone, that the hour text at a key of ``doc`` names."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d"
    well_formed = f"regexp_full_match({text(key)}, '{pattern}')"
    return f"(CASE WHEN {well_formed} THEN TRY_CAST({text(key)} AS TIMESTAMP) END)"


def clean_area(area: str) -> str:
    """An area code in upper case, without surrounding white space."""
    space = r"[\pZ\x09-\x0d\x1c-\x1f\x85]+"
    return f"upper(regexp_replace({area}, '^{space}|{space}$', '', 'g'))"


def decision(
    price: str, production: str, market_price: str, market_production: str
) -> str:
    """The market signal."""
    return f"""
        CASE WHEN {price} < {market_price} - 1e-9 AND {production} > {market_production} + 1e-9
             THEN 'BUY'
             WHEN {price} > {market_price} + 1e-9 AND {production} < {market_production} - 1e-9
             THEN 'AVOID'
             ELSE 'MONITOR' END"""


DOC = "CASE WHEN json_valid(payload) THEN payload::JSON END AS doc"

IS_OBJECT = "coalesce(json_type(doc) = 'OBJECT', false)"

HOUR = f"({clock('HourUTC')} AT TIME ZONE 'UTC')"

CLEAN_AREA = clean_area(text("PriceArea"))

DROP_REASON = f"""(
    CASE WHEN doc IS NULL OR doc::VARCHAR IN ('null', '{{}}') THEN 'empty_record'
         WHEN NOT {IS_OBJECT} THEN 'not_object'
         WHEN coalesce({text("PriceArea")}, '') = '' THEN 'no_area'
         WHEN {kind("HourUTC")} NOT IN ('ABSENT', 'VARCHAR') THEN 'bad_hour'
         WHEN {kind("SpotPriceEUR")} = 'ABSENT' THEN NULL
         WHEN {number_or_boolean("SpotPriceEUR")} IS NULL THEN 'bad_price'
         WHEN {number_or_boolean("SpotPriceEUR")} < 0 THEN 'negative_price' END)"""

PRICE_DKK = number_or_boolean("SpotPriceDKK")

REJECTION = f"""(
    CASE WHEN topic NOT IN {FEED_TOPICS} THEN 'Unknown topic: ' || topic
         WHEN NOT {IS_OBJECT} THEN 'Malformed payload'
         WHEN {is_missing("PriceArea")} THEN 'Missing field: PriceArea'
         WHEN topic = 'elspot_topic' AND {is_missing("SpotPriceDKK")}
         THEN 'Missing field: SpotPriceDKK'
         WHEN {is_missing("HourUTC")} THEN 'Missing field: HourUTC'
         WHEN topic <> 'elspot_topic' OR isnan({PRICE_DKK}) THEN NULL
         WHEN {PRICE_DKK} IS NULL THEN 'SpotPriceDKK is not a number'
         WHEN {PRICE_DKK} NOT BETWEEN -5000 AND 50000
         THEN 'SpotPriceDKK out of range: ' || {PRICE_DKK} END)"""

STABLE_ID = f"""sha256(
    topic || '|' || coalesce({printed("PriceArea")}, 'None')
          || '|' || coalesce({printed("HourUTC")}, 'None')
          || '|' || coalesce({printed("HourDK")}, 'None'))"""

DECLARED_TYPE = (
    f"(CASE WHEN topic = 'declaration_topic' THEN {text('ProductionType')} END)"
)

MESSAGE_MEASURE = f"""(
    CASE WHEN topic = 'elspot_topic' THEN {number("SpotPriceEUR")}
         ELSE {number("Production_MWh")} END)"""

RECORD_MEASURE = "if(source_topic = 'elspot_topic', spot_price_eur, production_mwh)"

INGEST_DAY = "(ingested_at AT TIME ZONE 'UTC')::DATE"
DELIVERY_DAY = "(hour_utc AT TIME ZONE 'UTC')::DATE"
TRUNCATED_HOUR = "to_timestamp(floor(epoch(hour_utc) / 3600) * 3600)"
DELIVERY_MONTH = f"date_trunc('month', {DELIVERY_DAY})::DATE"

IN_PERIOD = "ingested_at >= TIMESTAMPTZ '2022-02-28 00:00:00+00'"
HAS_AREA_AND_HOUR = "price_area IS NOT NULL AND hour_utc IS NOT NULL"

RESPONSES_CTE = """
answers AS (
    SELECT *, CASE WHEN json_type(envelope, '$.records') = 'ARRAY'
                   THEN json_extract(envelope, '$.records[*]') END AS elements
    FROM (SELECT *,
                 CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS envelope,
                 CASE dataset WHEN 'DeclarationProduction' THEN 'declaration_topic'
                              WHEN 'Elspotprices' THEN 'elspot_topic' END AS topic
          FROM api_responses))"""

FETCHED_CTE = f"""{RESPONSES_CTE},
fetched AS (
    SELECT *, coalesce(json_exists(element, '$.fields'), false) AS wrapped,
           if(wrapped, json_extract(element, '$.fields'), element) AS doc
    FROM (SELECT response_id, dataset, topic, fetched_at, unnest(elements) AS element,
                 (generate_subscripts(elements, 1) - 1)::INT AS position
          FROM answers))"""

DELIVERIES_CTE = f"deliveries AS (SELECT *, {DOC} FROM topic_messages)"

MESSAGES_CTE = (
    f"messages AS (SELECT *, {DOC} FROM (SELECT DISTINCT * FROM topic_messages))"
)

MEASURED_CTE = f"""{DELIVERIES_CTE},
measured AS (
    SELECT topic, partition_no, offset_no, sent_at, {text("PriceArea")} AS area,
           {HOUR} AS hour_utc, {MESSAGE_MEASURE} AS amount, topic = 'elspot_topic' AS is_price
    FROM deliveries
    WHERE topic IN {FEED_TOPICS} AND area IS NOT NULL AND hour_utc IS NOT NULL
      AND isfinite(amount))"""

DAILY_CTE = f"""
daily AS (
    SELECT {INGEST_DAY} AS date, price_area AS area,
           sum(production_mwh) AS total_production, avg(spot_price_eur) AS avg_price
    FROM market_records WHERE {IN_PERIOD} AND price_area IS NOT NULL
    GROUP BY ALL HAVING count(production_mwh) > 0 AND count(spot_price_eur) > 0)"""

_MEAN_AGGREGATES = """avg(avg_price) FILTER (NOT isnan(avg_price)) AS price,
            avg(total_production) FILTER (NOT isnan(total_production)) AS production"""

# Follows a table expression called "daily".
SIGNALS_CTE = f"""
market AS (SELECT {_MEAN_AGGREGATES} FROM daily),
means AS (
    SELECT area, n_days, price AS avg_price, production AS avg_production,
           (SELECT price FROM market) AS global_avg_price,
           (SELECT production FROM market) AS global_avg_production
    FROM (SELECT area, count(*) AS n_days, {_MEAN_AGGREGATES} FROM daily GROUP BY area)),
signals AS (
    SELECT area, n_days, avg_price, avg_production,
           {decision("avg_price", "avg_production", "global_avg_price", "global_avg_production")}
           AS decision
    FROM means)"""

FINITE_DAILY_CTE = f"""
daily AS (
    SELECT {INGEST_DAY} AS date, price_area AS area,
           sum(production_mwh) FILTER (isfinite(production_mwh)) AS total_production,
           avg(spot_price_eur) FILTER (isfinite(spot_price_eur)) AS avg_price
    FROM market_records WHERE price_area IS NOT NULL
    GROUP BY ALL HAVING total_production IS NOT NULL AND avg_price IS NOT NULL)"""

# Stands in for the record table in the table expressions that follow it.
TRUNCATED_HOURS_CTE = f"""
stored AS (SELECT * REPLACE ({TRUNCATED_HOUR} AS hour_utc) FROM market_records),
market_records AS (SELECT * FROM stored)"""

PRICES_CTE = f"""
prices AS (
    SELECT price_area AS area, hour_utc, spot_price_eur AS price
    FROM market_records WHERE {HAS_AREA_AND_HOUR} AND isfinite(spot_price_eur)
    QUALIFY row_number() OVER (PARTITION BY price_area, hour_utc {ORDER_BY_LATEST}) = 1)"""

DAILY_PRICES_CTE = f"""{PRICES_CTE},
daily_prices AS (
    SELECT area, {DELIVERY_DAY} AS date,
           if(min(price) = max(price), min(price), avg(price)) AS avg_price
    FROM prices GROUP BY ALL)"""

PRODUCTION_CTE = f"""
production AS (
    SELECT price_area AS area, hour_utc, production_type, production_mwh, co2_per_kwh
    FROM market_records WHERE {HAS_AREA_AND_HOUR} AND isfinite(production_mwh)
    QUALIFY row_number() OVER (
        PARTITION BY price_area, hour_utc, production_type {ORDER_BY_LATEST}) = 1)"""

AREA_HOURS_CTE = f"""{PRICES_CTE}, {PRODUCTION_CTE},
hours AS (
    SELECT * FROM prices FULL JOIN (
        SELECT area, hour_utc, sum(production_mwh) AS production FROM production GROUP BY ALL
    ) USING (area, hour_utc))"""
