"""Build the conformed tables from the exports, and report row counts, dropped rows and parse failures."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from cohortlake.functions.dates import month_start
from cohortlake.jobs.audit import (
    build_control_metrics,
    build_date_metrics,
    warn_on_date_parse_failures,
)
from cohortlake.jobs.profile import Profile, MetricsObserver
from cohortlake.operators.joins import (
    hint_hash_join,
    materialize_distinct_ids,
    lookup_join,
)
from cohortlake.operators.shaping import conform_to_schema
from cohortlake.plans.customer_quality import build_customer_months
from cohortlake.plans.customers import (
    get_business_accounts,
    rank_customer_candidates,
    customers,
    build_name_lookup,
)
from cohortlake.plans.invoices import (
    build_subscription_coverage,
    number_payments,
    merge_subscription_periods,
    with_payment_ids,
)
from cohortlake.plans.items import items, line_days, parse_lines, with_business_flag
from cohortlake.plans.orders import parse_orders
from cohortlake.plans.sales import (
    CUSTOMER_ATTRIBUTES,
    DROP_REASONS,
    find_subscription_orders,
    with_cycle_days,
    build_ledger,
    resolve_required_columns,
    sales,
    find_duplicate_order_ids,
    with_subscription_flag,
    with_subscription_periods,
)
from cohortlake.plans.tables import (
    CUSTOMER_QUALITY,
    CUSTOMERS,
    ITEMS,
    LINE_DAYS,
    SALES,
    Star,
    Table,
)
from cohortlake.rules import CURRENT_SOURCE, LEGACY_SOURCE, ORDER, Rules
from cohortlake.session import (
    materialize,
    scratch_path,
    map_concurrently,
    run_concurrently,
)
from cohortlake.sources import exports as raw
from cohortlake.sources import files
from cohortlake.sources.exports import Exports

log = logging.getLogger(__name__)

_ID_COLUMNS = ("customer_id_std", "order_id_std")

# Repartition by month up to this many line items to avoid small files. Above it, each task already has enough rows.
MAX_LINES_TO_REPARTITION = 1_000_000

# Metrics that trigger a warning when nonzero.
_WARNING_METRICS = (*(f"null {name}" for name in _ID_COLUMNS), "earned without cohort")


def write_table(
    table: Table,
    exports: Exports,
    star: Star,
    path: str,
    profile: Profile,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Write one conformed table to a new Parquet directory and read it back; ``star`` provides its upstream tables.

    If ``columns`` is given, write the same rows with only those columns. Unneeded source columns are never read.
    """
    stored = table.only(columns) if columns else table
    if table in (CUSTOMER_QUALITY, LINE_DAYS):
        # Both fact tables are prerequisites. Build them first to exclude their runtime from this phase.
        map_concurrently(star.spark, star.read, [SALES, ITEMS])
    with profile.phase(table.name) as metrics:
        tally = MetricsObserver()
        df = _TABLE_BUILDERS[table](exports, star, tally, stored).select(stored.columns)
        null_id_counts = {
            f"null {name}": count_if(df[name].isNull())
            for name in _ID_COLUMNS
            if name in df.columns
        }
        stored.write(
            tally.watch(
                df,
                {
                    "rows": count("*"),
                    **null_id_counts,
                    **build_control_metrics(stored, star.rules),
                },
            ),
            path,
        )
        metrics.update(tally.figures())
    _log_quality_warnings(table, metrics)
    return stored.read(exports.spark, path)


class Conformer:
    """Lazily materializes each conformed table in ``output_dir`` and reuses it on later reads.

    Parsing the raw text is by far the most expensive step, so it runs only once per table. Access is thread-safe,
    and independent tables can be built concurrently.
    """

    def __init__(
        self,
        exports: Exports,
        output_dir: str,
        columns: Mapping[Table, Sequence[str]] | None = None,
    ) -> None:
        self.star = Star(exports.spark, self._table, exports.rules)
        self.profile = Profile("staging")
        self._exports = exports
        self._folder = output_dir
        self._columns = columns or {}
        self._locks = {table: threading.Lock() for table in _TABLE_BUILDERS}
        self._built: dict[Table, DataFrame] = {}
        self._failure: BaseException | None = None

    def narrowed(self, sales: Sequence[str] = (), items: Sequence[str] = ()) -> Star:
        """Return a star schema pruned to the columns one report needs, reusing any tables already built."""
        columns = {CUSTOMERS: CUSTOMER_ATTRIBUTES, SALES: sales, ITEMS: items}
        pruned = Conformer(
            self._exports, scratch_path(self._exports.spark, "columns"), columns
        )
        pruned._built = dict(self._built)
        return pruned.star

    def is_intact(self) -> bool:
        """Check that no build has failed and that all materialized tables still exist."""
        spark = self._exports.spark
        return self._failure is None and all(
            files.exists(spark, self._path(table)) for table in list(self._built)
        )

    def _path(self, table: Table) -> str:
        return f"{self._folder}/{table.name}.parquet"

    def _table(self, table: Table) -> DataFrame:
        with self._locks[table]:
            if self._failure is not None:
                raise self._failure
            if table not in self._built:
                path = self._path(table)
                columns = self._columns.get(table, ())
                try:
                    self._built[table] = write_table(
                        table, self._exports, self.star, path, self.profile, columns
                    )
                except BaseException as exc:
                    self._failure = exc
                    raise
            return self._built[table]


def _build_customers(
    exports: Exports, star: Star, tally: MetricsObserver, stored: Table
) -> DataFrame:
    metrics = _build_value_counts(star.rules, "source_system", "store_std") | {
        "business accounts": expr("count_if(is_business)"),
        "without name": expr("count_if(customer_name is null)"),
        "without cohort": expr("count_if(cohort_month is null)"),
    }
    candidates = rank_customer_candidates(exports.customers, exports.legacy, star.rules)
    date_metrics = build_date_metrics(
        raw.CUSTOMERS, f"source_system = '{CURRENT_SOURCE}'"
    )
    df = customers(tally.watch(candidates, date_metrics))
    return tally.watch(df, metrics) if stored is CUSTOMERS else df


def _build_sales(
    exports: Exports, star: Star, tally: MetricsObserver, stored: Table
) -> DataFrame:
    """Build the sales fact table from orders and invoices.

    Both inputs feed the ledger as well as subscription coverage, so they are materialized after parsing.

    Full rows are shuffled by customer and then by month. Coverage is computed in the same pass, so only covered
    order IDs shared by several rows need a lookup. A column-pruned copy is not partitioned by month, and if it needs
    no customer attributes, it is joined only to the business accounts.
    """
    rules = star.rules
    required_columns = resolve_required_columns(stored.columns)

    def read_orders() -> DataFrame:
        timestamp_columns = tuple(
            name for name in raw.ORDER_TIMESTAMP_COLUMNS if name in required_columns
        )
        date_metrics = build_date_metrics(
            replace(raw.ORDERS, times=timestamp_columns),
            f"source_system = '{CURRENT_SOURCE}'",
        )
        date_metrics |= build_date_metrics(
            replace(raw.LEGACY_ORDERS, times=timestamp_columns),
            f"source_system = '{LEGACY_SOURCE}'",
        )
        parsed_orders = with_cycle_days(
            tally.watch(
                parse_orders(exports.orders, exports.legacy, rules), date_metrics
            )
        )
        null_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in parsed_orders.dtypes
            if name not in required_columns
        }
        return materialize(
            parsed_orders.drop(*null_columns), "orders", compression="zstd"
        ).withColumns(null_columns)

    def read_invoices() -> tuple[DataFrame, DataFrame]:
        numbered_payments = number_payments(
            exports.invoices, build_name_lookup(exports.customers), rules
        )
        periods = merge_subscription_periods(
            build_subscription_coverage(numbered_payments, "customer_id_std", rules)
        )
        return numbered_payments, (
            materialize(periods, "periods") if "cover" in required_columns else periods
        )

    orders, (payments, periods), accounts = run_concurrently(
        exports.spark, read_orders, read_invoices, lambda: star.customers
    )
    payments = with_payment_ids(payments, orders)
    drop_metrics = {
        f"dropped for {reason}": expr(f"count_if(outcome = '{reason}')")
        for reason in DROP_REASONS
    }
    invoice_date_metrics = build_date_metrics(
        raw.INVOICES, f"transaction_type != '{ORDER}'"
    )
    ledger_payments = (
        payments if stored is SALES else tally.watch(payments, invoice_date_metrics)
    )

    if "cover" in required_columns:
        duplicate_id_orders = lookup_join(
            orders,
            materialize_distinct_ids(
                find_duplicate_order_ids(orders, payments), "shared-ids"
            ),
            "order_id_std",
            "left_semi",
        )
        covered_ids = materialize_distinct_ids(
            find_subscription_orders(duplicate_id_orders, periods, accounts, rules),
            "covered-ids",
        )
        customer_attributes = hint_hash_join(
            with_subscription_periods(accounts, periods), accounts.count()
        )
        transactions = with_subscription_flag(
            build_ledger(orders, ledger_payments, customer_attributes), covered_ids
        )
    elif required_columns & {"cohort_month", "route_no"}:
        transactions = build_ledger(
            orders, ledger_payments, hint_hash_join(accounts, accounts.count())
        )
    else:
        business_accounts = accounts.filter("is_business").select(*CUSTOMER_ATTRIBUTES)
        transactions = build_ledger(
            orders,
            ledger_payments,
            materialize_distinct_ids(business_accounts, "businesses"),
        )
    if stored is not SALES:
        return sales(tally.watch(transactions, drop_metrics), rules, stored)

    transactions = _repartition_by_month(
        transactions.withColumn(SALES.month, month_start("earned")), SALES
    )
    df = sales(tally.watch(transactions, drop_metrics | invoice_date_metrics), rules)

    metrics = _build_value_counts(rules, "transaction_type")
    for transaction_type in rules.domains["transaction_type"]:
        metrics[f"{transaction_type} revenue"] = F.sum(
            when(df.transaction_type == transaction_type, df.total_num)
        )
    metrics["earned without cohort"] = expr(
        "count_if(is_earned and cohort_month is null)"
    )
    return tally.watch(df, metrics)


def _items(
    exports: Exports, star: Star, tally: MetricsObserver, stored: Table
) -> DataFrame:
    input_metrics = build_date_metrics(raw.ITEMS, placed="item_date")
    input_metrics["dropped for unknown_store"] = expr("count_if(store_std is null)")
    line_items = parse_lines(exports.items, star.rules)
    if "is_business" in stored.columns:
        line_items = with_business_flag(
            line_items,
            materialize_distinct_ids(
                get_business_accounts(exports.customers), "businesses"
            ),
        )
    if stored is not ITEMS:
        return items(tally.watch(line_items, input_metrics), star.rules, stored)
    if exports.items.count() <= MAX_LINES_TO_REPARTITION:
        line_items = _repartition_by_month(line_items, ITEMS)
    df = items(tally.watch(line_items, input_metrics), star.rules)
    metrics = _build_value_counts(star.rules, "item_category", "service_type") | {
        "business lines": count_if("is_business")
    }
    return tally.watch(df, metrics)


def _build_customer_quality(
    exports: Exports, star: Star, tally: MetricsObserver, stored: Table
) -> DataFrame:
    metrics = {
        "sales without lines": F.sum("sales_without_lines"),
        "revenue without items": expr(
            "count_if(monthly_revenue > 0 and monthly_items = 0)"
        ),
    }
    customer_months = _repartition_by_month(
        build_customer_months(star.sales, star.items, star.rules), CUSTOMER_QUALITY
    )
    return conform_to_schema(
        tally.watch(customer_months, metrics), CUSTOMER_QUALITY.schema
    )


def _build_line_days(
    exports: Exports, star: Star, tally: MetricsObserver, stored: Table
) -> DataFrame:
    return line_days(star.items, star.sales)


def _repartition_by_month(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance by month for writing, splitting large months across tasks. Observe metrics after this final shuffle."""
    return df.hint("rebalance", table.month)


_TABLE_BUILDERS: dict[
    Table, Callable[[Exports, Star, MetricsObserver, Table], DataFrame]
] = {
    CUSTOMERS: _build_customers,
    SALES: _build_sales,
    ITEMS: _items,
    CUSTOMER_QUALITY: _build_customer_quality,
    LINE_DAYS: _build_line_days,
}


def _build_value_counts(rules: Rules, *columns: str) -> dict[str, Column]:
    return {
        f"{value} rows": count_if(col(name) == value)
        for name in columns
        for value in rules.domains[name]
    }


def _log_quality_warnings(table: Table, metrics: dict[str, Any]) -> None:
    if not metrics["rows"]:
        log.warning("%s is empty", table.name)
    for name in _WARNING_METRICS:
        if metrics.get(name):
            log.warning(
                "%s: %s in %d of %d rows",
                table.name,
                name,
                metrics[name],
                metrics["rows"],
            )
    warn_on_date_parse_failures(metrics)
