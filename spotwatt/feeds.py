"""Dataset, field and topic names for the two market feeds."""

from typing import NamedTuple

# API dataset names.
PRODUCTION_DATASET = "DeclarationProduction"
PRICE_DATASET = "Elspotprices"
DATASETS = (PRODUCTION_DATASET, PRICE_DATASET)

# API response envelope keys.
RECORDS = "records"
TOTAL = "total"
WRAPPER = "fields"

# Record field names.
AREA = "PriceArea"
HOUR_UTC = "HourUTC"
HOUR_LOCAL = "HourDK"
PRODUCTION_TYPE = "ProductionType"
PRODUCTION_MWH = "Production_MWh"
CO2_PER_KWH = "CO2PerkWh"
PRICE_EUR = "SpotPriceEUR"
PRICE_DKK = "SpotPriceDKK"

# Time zone that defines the market's delivery dates.
MARKET_ZONE = "Europe/Copenhagen"


class Topics(NamedTuple):
    """The topic name for each feed."""

    production: str = "declaration_topic"
    price: str = "elspot_topic"


TOPICS = Topics()
