"""Schemas, keys and physical layout of the published tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlake.operators.shaping import conform_to_schema
from cohortlake.rules import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class Table:
    """A table definition. ``month`` is the partition column; ``day`` and ``amount`` are used for reconciliation."""

    name: str
    schema: str
    sort: tuple[str, ...]
    key: tuple[str, ...] = ()
    month: str | None = None
    day: str | None = None
    amount: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def only(self, columns: Sequence[str]) -> Table:
        """Return an unpartitioned, unsorted copy of this definition with only the given columns."""
        full_schema = StructType.fromDDL(self.schema)
        schema = ", ".join(
            f"{name} {full_schema[name].dataType.simpleString()}" for name in columns
        )
        return replace(self, schema=schema, sort=(), month=None)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new Parquet directory with the table's partitioning and sort order, without a shuffle."""
        codec = (
            df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
            or "zstd"
        )
        writer = (
            df.sortWithinPartitions(*self.sort) if self.sort else df
        ).write.option("compression", codec)
        writer.partitionBy([self.month] if self.month else []).parquet(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from a Parquet directory created by ``write``."""
        return conform_to_schema(
            spark.read.schema(self.schema).parquet(path), self.schema
        )


CUSTOMERS = Table(
    "customers",
    """customer_id_std string, customer_id_raw bigint, customer_name string, store_std string, signed_up_date date,
    cohort_month date, route_no int, is_business boolean, source_system string, phone string, email string""",
    sort=("customer_id_std",),
    key=("customer_id_std",),
    day="signed_up_date",
)
SALES = Table(
    "sales",
    """source_system string, transaction_type string, payment_type_std string, store_std string,
    customer_id_std string, order_id_std string, total_num decimal(12,2), collections decimal(12,2), paid boolean,
    is_earned boolean, placed_date date, earned_date date, order_cohort_month date, cohort_month date,
    months_since_cohort int, ready_by date, cleaned date, collected date, pickup_date date, payment_date date,
    delivery_date date, pieces int, has_delivery boolean, has_pickup boolean, route_no int, route_category string,
    is_subscription_service boolean, processing_days smallint, time_in_store_days smallint, days_to_payment smallint""",
    sort=("order_cohort_month", "store_std", "order_id_std"),
    month="order_cohort_month",
    day="earned_date",
    amount="total_num",
)
ITEMS = Table(
    "items",
    """source_system string, store_std string, customer_id_std string, order_id_std string, item_date date,
    item_cohort_month date, item_name string, section_name string, quantity int, total decimal(12,2), express boolean,
    item_category string, service_type string, is_business boolean""",
    sort=("item_cohort_month", "store_std", "order_id_std"),
    month="item_cohort_month",
    day="item_date",
    amount="total",
)
CUSTOMER_QUALITY = Table(
    "customer_quality",
    """customer_id_std string, order_cohort_month date, order_revenue decimal(22,2),
    subscription_revenue decimal(22,2), monthly_revenue decimal(22,2), monthly_items bigint, services_used int,
    is_multi_service boolean""",
    sort=("order_cohort_month", "customer_id_std"),
    key=("customer_id_std", "order_cohort_month"),
    month="order_cohort_month",
    day="order_cohort_month",
    amount="monthly_revenue",
)
CALENDAR = Table(
    "dim_period",
    """calendar_date date, year_no int, quarter_no int, month_no int, day_no int, day_of_year int, month_start date,
    quarter_start date, iso_year int, iso_week int, year_month string, year_quarter string, iso_week_label string,
    month_name string, day_name string, month_short string, day_short string, day_of_week int, is_weekend boolean,
    is_weekday boolean, is_month_start boolean, is_month_end boolean, is_week_start boolean, is_week_end boolean,
    is_current_month boolean, is_current_quarter boolean, is_current_year boolean, is_current_week boolean""",
    sort=("calendar_date",),
    key=("calendar_date",),
    day="calendar_date",
)
ORDER_LOOKUP = Table(
    "order_lookup",
    "order_id_std string, is_subscription_service boolean",
    sort=("order_id_std",),
    key=("order_id_std",),
)
INSIGHTS = Table(
    "insights",
    """grain string, period_label string, rule_id string, category string, rule_value double, sentiment string,
    feed_position int, headline string, detail string""",
    sort=("grain", "feed_position"),
    key=("period_label", "rule_id"),
)
LINE_DAYS = Table(
    "line_days",
    """item_date date, item_cohort_month date, is_subscription_service boolean, cohort_ages array<int>,
    has_unknown_age boolean, quantity bigint""",
    sort=("item_date",),
)

CONFORMED = (CUSTOMERS, SALES, ITEMS, CUSTOMER_QUALITY)
STAGED = (CALENDAR, *CONFORMED)
PUBLISHED = (*STAGED, ORDER_LOOKUP, INSIGHTS)


@dataclass(frozen=True)
class Star:
    """Storage-independent access to the conformed tables used by reports. Tables are loaded lazily."""

    spark: SparkSession
    read: Callable[[Table], DataFrame]
    rules: Rules = DEFAULT_RULES

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def sales(self) -> DataFrame:
        return self.read(SALES)

    @property
    def items(self) -> DataFrame:
        return self.read(ITEMS)

    @property
    def customer_quality(self) -> DataFrame:
        return self.read(CUSTOMER_QUALITY)

    @property
    def line_days(self) -> DataFrame:
        return self.read(LINE_DAYS)

    def register_views(self, tables: Sequence[Table] = CONFORMED) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)
