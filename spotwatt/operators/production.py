"""Production mix, carbon intensity and capture prices. Only positive production is included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.numbers import finite_or_null, is_finite
from spotwatt.functions.times import month_start, utc_date, week_start
from spotwatt.operators.readings import (
    get_price_and_production_readings,
    production_readings,
)

KILOGRAMS_PER_TONNE = 1000


def compute_production_mix(records: DataFrame) -> DataFrame:
    """Compute each energy source's weekly share of its area's production."""
    week = week_start("hour_utc").alias("week_start")
    week_window = Window.partitionBy("area", "week_start")
    return (
        production_readings(records)
        .where(F.col("production_mwh") > 0)
        .groupBy("area", week, "production_type")
        .agg(
            F.sum("production_mwh").alias("production_mwh"),
            F.count("*").alias("n_hours"),
        )
        .withColumn(
            "share", F.col("production_mwh") / F.sum("production_mwh").over(week_window)
        )
    )


def compute_carbon_intensity(records: DataFrame) -> DataFrame:
    """Compute daily total and per-kWh emissions per area, over production with a CO2 factor."""
    production = F.col("production_mwh")
    covered_production = F.sum(F.when(is_finite("co2_per_kwh"), production))
    # g/kWh is equivalent to kg/MWh.
    co2_kg = F.sum(production * finite_or_null("co2_per_kwh"))
    return (
        production_readings(records, "co2_per_kwh")
        .where(production > 0)
        .groupBy(utc_date("hour_utc").alias("date"), "area")
        .agg(
            F.sum(production).alias("total_production"),
            F.coalesce(covered_production, F.lit(0.0)).alias("covered_production"),
            (co2_kg / KILOGRAMS_PER_TONNE).alias("co2_tonnes"),
            (co2_kg / covered_production).alias("grams_per_kwh"),
        )
    )


def capture_prices(records: DataFrame) -> DataFrame:
    """Compute each source's monthly volume-weighted price and its area's unweighted mean price."""
    hour_price = F.max("price").over(Window.partitionBy("area", "month", "hour_utc"))
    production = F.col("production_mwh")
    priced_volume = F.when(
        (production > 0) & F.col("hour_price").isNotNull(), production
    )
    revenue = F.sum(priced_volume * F.col("hour_price"))
    by_type = (
        get_price_and_production_readings(records)
        .withColumn("month", month_start("hour_utc"))
        .repartition("area", "month")
        .withColumn("hour_price", hour_price)
        .groupBy("area", "month", "production_type")
        .agg(
            F.sum(priced_volume).alias("production_mwh"),
            revenue.alias("revenue_eur"),
            (revenue / F.sum(priced_volume)).alias("capture_price"),
            F.sum("price").alias("price_sum"),
            F.count("price").alias("n_prices"),
        )
    )
    month_window = Window.partitionBy("area", "month")
    base_price = F.try_divide(
        F.sum("price_sum").over(month_window), F.sum("n_prices").over(month_window)
    )
    return (
        by_type.withColumn("base_price", base_price)
        .where(F.col("production_mwh").isNotNull())
        .drop("price_sum", "n_prices")
    )
