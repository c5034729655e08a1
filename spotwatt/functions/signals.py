"""Market signal classification: BUY, AVOID or MONITOR."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotwatt.functions.columns import ColumnOrName, column
from spotwatt.functions.numbers import is_below

BUY = "BUY"
AVOID = "AVOID"
MONITOR = "MONITOR"

# Interpretation and observed pattern shown in the report for each signal.
SIGNAL_DESCRIPTIONS = {
    BUY: (
        "Favorable production conditions",
        "Lower-than-average prices with relatively strong production",
    ),
    AVOID: (
        "Unfavorable production conditions",
        "Higher-than-average prices with weaker production",
    ),
    MONITOR: (
        "Neutral / monitor",
        "No clear dominance between price and production signals",
    ),
}


def decision(
    price: ColumnOrName = "avg_price",
    production: ColumnOrName = "avg_production",
    market_price: ColumnOrName = "global_avg_price",
    market_production: ColumnOrName = "global_avg_production",
) -> Column:
    """Return BUY for below-market price with above-market production, and AVOID for the reverse.

    Mixed indicators, ties and missing values all return MONITOR.
    """
    return (
        F.when(
            is_below(price, market_price) & is_below(market_production, production), BUY
        )
        .when(
            is_below(market_price, price) & is_below(production, market_production),
            AVOID,
        )
        .otherwise(MONITOR)
    )


def describe_signal(signal: ColumnOrName) -> Column:
    """Return a signal's ``interpretation`` and ``pattern`` as a struct."""
    descriptions = [
        F.struct(
            F.lit(interpretation).alias("interpretation"),
            F.lit(pattern).alias("pattern"),
        )
        for interpretation, pattern in SIGNAL_DESCRIPTIONS.values()
    ]
    return F.map_from_arrays(F.lit(list(SIGNAL_DESCRIPTIONS)), F.array(*descriptions))[
        column(signal)
    ]
