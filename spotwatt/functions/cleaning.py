"""Producer rules for filtering and normalizing fetched records before publishing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotwatt.feeds import AREA, HOUR_UTC, PRICE_EUR
from spotwatt.functions.columns import ColumnOrName
from spotwatt.functions.documents import VariantDocument

# Matches leading and trailing Unicode whitespace and ASCII separator control characters.
SURROUNDING_WHITESPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def drop_reason(record: VariantDocument, keep_negative_prices: bool = False) -> Column:
    """Return the first cleaning rule that a record fails, or null if it can be published.

    Area is required. Hour and price are optional, but must be a string and numeric respectively
    if present. Negative prices are legitimate, and dropping them biases averages upward; set
    ``keep_negative_prices`` to retain them.
    """
    price = record.number(PRICE_EUR, booleans=True)
    is_empty = record.is_null() | (F.size(record.members()) == 0)
    missing_area_reason = (
        F.when(is_empty, "empty_record")
        .when(~record.is_object(), "not_object")
        .otherwise("no_area")
    )
    is_valid_price = price.isNotNull() if keep_negative_prices else price >= 0
    return (
        F.when(F.coalesce(record.text(AREA), F.lit("")) == "", missing_area_reason)
        .when(record.text(HOUR_UTC).isNull() & record.has(HOUR_UTC), "bad_hour")
        .when(~record.has(PRICE_EUR) | is_valid_price, None)
        .when(price.isNull(), "bad_price")
        .otherwise("negative_price")
    )


def clean_area(area: ColumnOrName) -> Column:
    """Trim whitespace from an area code and convert it to uppercase."""
    return F.upper(F.regexp_replace(area, SURROUNDING_WHITESPACE_PATTERN, ""))


def clean_hour(hour: ColumnOrName) -> Column:
    """Replace each space in an hour string with "T", without validating it as a timestamp."""
    return F.replace(hour, F.lit(" "), F.lit("T"))
