"""Market report that builds all dashboard tables from the record table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from spotwatt.functions.columns import all_not_null
from spotwatt.operators import daily, latest, signals

# Columns to display for each table, mapped to their headings.
HEADINGS = {
    "latest_prices": {
        "date": "Date",
        "area": "Area",
        "spot_price": "Spot Price (EUR)",
        "source": "Source",
    },
    "production_by_type": {
        "date": "Date",
        "area": "Area",
        "production_type": "Production Type",
        "production_mwh": "Production (MWh)",
    },
    "daily": {
        "date": "Date",
        "area": "Area",
        "total_production": "Total Production (MWh)",
        "avg_price": "Average Spot Price (EUR)",
    },
    "area_totals": {"area": "area", "total_production": "Total Production (MWh)"},
    "signals": {
        "area": "Area",
        "avg_price": "Avg Spot Price (EUR)",
        "avg_production": "Avg Production (MWh)",
        "decision": "Decision",
        "interpretation": "Market Interpretation",
        "pattern": "Observed Pattern",
    },
    "area_series": {
        "area": "Area",
        "date": "Date",
        "avg_price": "Average Spot Price (EUR)",
        "total_production": "Total Production (MWh)",
    },
    "coverage": {
        "area": "Area",
        "n_days": "Days",
        "limited_range": "Limited Range",
        "single_day": "Single Day",
        "period_start": "Period Start",
        "period_end": "Period End",
    },
}


class MarketReport:
    """Market report as of a given date. Use as a context manager to unpersist its cache on exit.

    The daily table and its per-area summaries are cached and reused by all dependent tables
    until :meth:`refresh` is called.

    Args:
        records: The record table.
        as_of: Reference date for the lookback period. Defaults to today.
        clock: Timestamp column that determines each record's date: ``ingested_at`` for the
            ingestion date or ``hour_utc`` for the delivery date.
    """

    def __init__(
        self, records: DataFrame, as_of: date | None = None, clock: str = "ingested_at"
    ) -> None:
        self.as_of = as_of
        self.clock = clock
        self._load(records)

    def __enter__(self) -> MarketReport:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._areas.unpersist()
        self._daily.unpersist()

    def refresh(self, records: DataFrame) -> None:
        """Unpersist cached results and reload from a newer snapshot of the record table."""
        self.__exit__()
        self._load(records)

    def table(self, name: str, headings: bool = False) -> DataFrame:
        """Return a table listed in :data:`HEADINGS`, optionally with its display headings."""
        df = {
            "latest_prices": self._latest_prices,
            "production_by_type": self._production_by_type,
            "daily": lambda: self._daily.orderBy("date", "area"),
            "area_totals": lambda: daily.production_by_area(self._areas).orderBy(
                "area"
            ),
            "signals": self._signals,
            "area_series": lambda: daily.all_area_series(self._daily),
            "coverage": lambda: daily.area_coverage(self._areas),
        }[name]()
        display_names = HEADINGS[name]
        return (
            df.select(*display_names).withColumnsRenamed(display_names)
            if headings
            else df
        )

    def tables(self, headings: bool = False) -> dict[str, DataFrame]:
        """Return all report tables keyed by name, in display order."""
        return {name: self.table(name, headings) for name in HEADINGS}

    def create_views(self, prefix: str = "report_") -> None:
        """Register each table as a temporary SQL view."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)

    def write(self, folder: str, headings: bool = False) -> None:
        """Write each table as Parquet to ``<folder>/<name>``, which must not exist yet."""

        @inheritable_thread_target(self._records.sparkSession)
        def write_table(name: str) -> None:
            self.table(name, headings).write.parquet(f"{folder}/{name}")

        # Write concurrently, since most tables are too small to saturate the cluster.
        with ThreadPoolExecutor(len(HEADINGS)) as pool:
            list(pool.map(write_table, HEADINGS))

    def _load(self, records: DataFrame) -> None:
        self._records = records
        self._recent = daily.filter_period(records, self.as_of, clock=self.clock)
        self._daily = daily.daily_table(self._recent, self.clock).persist()
        self._areas = daily.area_summaries(self._daily).persist()

    def _latest_prices(self) -> DataFrame:
        records = self._holding_newest("spot_price_eur", latest.PRICE_ROWS)
        return latest.latest_prices(records, clock=self.clock)

    def _production_by_type(self) -> DataFrame:
        records = self._holding_newest("production_mwh", latest.PRODUCTION_ROWS)
        return latest.production_by_type(
            latest.latest_production(records, clock=self.clock)
        )

    def _signals(self) -> DataFrame:
        return signals.format_signals(signals.compare_areas(self._areas)).orderBy(
            "area"
        )

    def _holding_newest(self, metric_col: str, n_rows: int) -> DataFrame:
        """Return the records to search for the latest ``n_rows`` non-null ``metric_col`` values.

        Use only the reporting period if it has enough values, to avoid scanning older days.
        Otherwise, fall back to all records.
        """
        rows = (
            self._recent.select(metric_col).where(all_not_null(metric_col)).take(n_rows)
        )
        return self._recent if len(rows) == n_rows else self._records
