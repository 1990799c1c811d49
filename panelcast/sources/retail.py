"""Access to a retail chain's input tables, stored in a single folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelcast.keys import SERIES
from panelcast.operators.dimensions import Dimension
from panelcast.operators.wide import WideTable
from panelcast.runtime import files
from panelcast.runtime.session import apply_performance_defaults, map_concurrently
from panelcast.sources.csv_files import read_csv


@dataclass(frozen=True)
class WideLayout:
    """A wide table's CSV export name, value name, ID columns and value type."""

    export_name: str
    value: str
    ids: tuple[str, ...] = tuple(SERIES)
    numeric: bool = True


WIDE_LAYOUTS = {
    "train_wide": WideLayout("train", "units_sold"),
    "test_wide": WideLayout("test", "units_sold"),
    "prices_wide": WideLayout("prices", "price"),
    "discounts_wide": WideLayout("discounts", "discount"),
    "promotions_wide": WideLayout("promotions", "promotion"),
    "competitor_wide": WideLayout("competitor_pricing", "competitor_price"),
    "weather_wide": WideLayout("weather", "weather", ids=("store_id",), numeric=False),
}
SIGNAL_TABLES = ("prices_wide", "discounts_wide", "promotions_wide", "competitor_wide")

# The key and label columns of each dimension table.
DIMENSION_LAYOUTS = {
    "products": ("product_id", "category"),
    "stores": ("store_id", "region"),
}

FEED_SCHEMA = (
    "report_id bigint, store_id string, product_id string, sale_date date, units_sold string, "
    "reported_at timestamp_ntz, remark string"
)
FORECAST_LOG_SCHEMA = "store_id string, product_id string, sale_date date, model_name string, prediction double"
SUBMISSION_SCHEMA = "id string, units_sold double"


class RetailData:
    """Lazily loads input tables from `<name>.parquet`, falling back to their CSV exports.

    As the entry point for every query, it also applies the performance defaults to the session.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_performance_defaults(spark)
        self.spark = spark
        self.folder = folder
        self._wide_tables: dict[str, WideTable] = {}

    @property
    def sales(self) -> WideTable:
        """Historical units sold per series and day."""
        return self.wide("train_wide")

    @property
    def horizon(self) -> WideTable:
        """The series and days to forecast."""
        return self.wide("test_wide")

    @property
    def prices(self) -> WideTable:
        return self.wide("prices_wide")

    @property
    def discounts(self) -> WideTable:
        return self.wide("discounts_wide")

    @property
    def promotions(self) -> WideTable:
        return self.wide("promotions_wide")

    @property
    def competitor_prices(self) -> WideTable:
        return self.wide("competitor_wide")

    @property
    def weather(self) -> WideTable:
        return self.wide("weather_wide")

    @cached_property
    def signals(self) -> list[WideTable]:
        """The price, discount, promotion and competitor tables, skipping any that are missing."""
        return map_concurrently(self.spark, self.wide, filter(self.has, SIGNAL_TABLES))

    @cached_property
    def products(self) -> Dimension:
        return self.dimension("products")

    @cached_property
    def stores(self) -> Dimension:
        return self.dimension("stores")

    @cached_property
    def dimensions(self) -> list[Dimension]:
        """The product and store dimension tables, skipping any that are missing."""
        return [self.dimension(name) for name in DIMENSION_LAYOUTS if self.has(name)]

    @cached_property
    def feed(self) -> DataFrame:
        """The stores' daily sales reports."""
        return self._read("sales_feed", FEED_SCHEMA)

    @cached_property
    def forecast_log(self) -> DataFrame:
        """Predictions from external forecasting models."""
        log_df = self._read("model_forecasts", FORECAST_LOG_SCHEMA)
        return log_df.withColumnRenamed("sale_date", "date")

    @cached_property
    def submission_template(self) -> DataFrame:
        return self._read("sample_submission", SUBMISSION_SCHEMA)

    def wide(self, name: str) -> WideTable:
        if name not in self._wide_tables:
            layout = WIDE_LAYOUTS[name]
            df = self._read(name, ids=layout.ids)
            self._wide_tables[name] = WideTable(
                df, layout.ids, layout.value, numeric=layout.numeric
            )
        return self._wide_tables[name]

    def dimension(self, name: str) -> Dimension:
        key, label = DIMENSION_LAYOUTS[name]
        return Dimension(
            self._read(name, f"{key} string, {label} string", [key]), key, label
        )

    def has(self, name: str) -> bool:
        return any(files.exists(self.spark, path) for path in self._candidates(name))

    def path(self, name: str) -> str:
        candidates = self._candidates(name)
        for path in candidates:
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(f"table {name} is at none of {candidates}")

    def _candidates(self, name: str) -> list[str]:
        return [
            files.join(self.folder, f"{name}.parquet"),
            csv_export_path(self.folder, name),
        ]

    def _read(
        self, name: str, schema: str | None = None, ids: Sequence[str] = ()
    ) -> DataFrame:
        path = self.path(name)
        if path.endswith(".csv"):
            # CSV cannot distinguish nulls from empty strings, and IDs are never null.
            df = read_csv(self.spark, path, schema)
            return df.fillna("", [column for column in ids if column in df.columns])
        return self.spark.read.load(path, format="parquet", schema=schema)


def csv_export_path(folder: str, name: str) -> str:
    """Return the path of the CSV export of table `name` within `folder`."""
    export_name = WIDE_LAYOUTS[name].export_name if name in WIDE_LAYOUTS else name
    return files.join(folder, f"{export_name}.csv")
