"""Conform orders from the current and legacy POS systems to one typed schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when
from pyspark.sql.types import StructType

from cohortlake.functions.classify import payment_type_std
from cohortlake.functions.dates import is_populated, parse_time
from cohortlake.functions.identifiers import (
    CURRENT_PREFIX,
    LEGACY_PREFIX,
    customer_id_std,
    order_id_std,
    store_std,
)
from cohortlake.functions.numbers import money, whole_number
from cohortlake.operators.shaping import alias_columns, conform_to_schema, union_all
from cohortlake.rules import CURRENT_SOURCE, DEFAULT_RULES, LEGACY_SOURCE, Rules
from cohortlake.sources.downloads import is_till_download
from cohortlake.sources.exports import ORDER_TIMESTAMP_COLUMNS, ORDERS

CONFORMED_ORDERS_SCHEMA = """source_system string, store_std string, customer_id_std string, order_id_std string,
    placed timestamp_ntz, ready_by timestamp_ntz, cleaned timestamp_ntz, collected timestamp_ntz,
    pickup_date timestamp_ntz, payment_date timestamp_ntz, earned timestamp_ntz, total_num decimal(12,2), pieces int,
    paid boolean, has_delivery boolean, payment_type_std string, collections decimal(12,2)"""


def parse_orders(
    current: DataFrame,
    legacy: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse raw orders into typed columns, keeping rows with an unknown store or missing ids. Supports streaming.

    Returns the conformed columns, those in ``keep``, and a ``<time>_filled`` flag showing whether each raw timestamp
    was populated. Revenue is earned when an order is cleaned; the legacy POS rarely recorded that, so its orders
    fall back to ``placed``. Orders on account have zero collections, as the invoice payment records the cash.
    """
    source_dfs = [current.withColumn("source_system", lit(CURRENT_SOURCE))]
    if legacy is not None:
        source_dfs.append(
            legacy.withColumns(
                {"source_system": lit(LEGACY_SOURCE), **dict.fromkeys(keep, lit(None))}
            )
        )

    raw = {name: col(name) for name in ORDERS.columns}
    is_legacy = col("source_system") == LEGACY_SOURCE
    customer_prefix = when(is_legacy, LEGACY_PREFIX).otherwise(CURRENT_PREFIX)
    parsed_store = store_std(raw["store_id"], raw["store_name"], rules)
    columns = {
        "store_std": coalesce(parsed_store, when(is_legacy, rules.legacy_store)),
        "customer_id_std": customer_id_std(raw["customer_id"], customer_prefix),
        **{name: parse_time(raw[name]) for name in ORDER_TIMESTAMP_COLUMNS},
        **{
            f"{name}_filled": is_populated(raw[name])
            for name in ORDER_TIMESTAMP_COLUMNS
        },
        "total_num": money(raw["total"]),
        "pieces": whole_number(raw["pieces"]),
        "paid": whole_number(raw["paid"]) != 0,
        "has_delivery": whole_number(raw["delivery"]) == 1,
        "payment_type_std": payment_type_std(raw["payment_type"], rules),
    }
    derived = {
        "order_id_std": order_id_std(col("order_id"), col("store_std"), rules),
        "earned": expr(
            f"coalesce(cleaned, if(source_system = '{LEGACY_SOURCE}', placed, null))"
        ),
        "collections": expr(
            "if(paid and payment_type_std != 'Receivable', total_num, 0)"
        ),
    }
    # Parse each source before the union so that integer ids are still integers when parsed.
    parsed_dfs = (
        df.select(*keep, "source_system", "order_id", *alias_columns(columns))
        for df in source_dfs
    )
    return union_all(df.withColumns(derived).drop("order_id") for df in parsed_dfs)


def conform_orders(
    current: DataFrame, legacy: DataFrame | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return conformed orders from known stores, keeping duplicates and rows with null ids."""
    return conform_to_schema(
        parse_orders(current, legacy, rules).filter("store_std is not null"),
        CONFORMED_ORDERS_SCHEMA,
    )


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Keep parsed orders or line items that have a known store and an order id.

    Predicate pushdown would move a plain filter below the parsing step and parse the values three times. Exploding
    an array of zero or one elements drops the same rows without being pushed down.
    """
    explode_expr = "explode(array_repeat(0, int(store_std is not null and order_id_std is not null))) as _copy"
    return df.selectExpr("*", explode_expr).drop("_copy")


def get_latest_order_versions(
    downloads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate orders in valid POS downloads, keeping the most recently modified file's version. Supports streaming.

    Ties are broken by the highest line number. ``versions`` counts the occurrences of each order.
    """
    valid_downloads = downloads.filter(is_till_download(col("file_name")))
    orders = parse_orders(
        valid_downloads, rules=rules, keep=["file_modified", "line_no"]
    )
    value_columns = [
        name
        for name in StructType.fromDDL(CONFORMED_ORDERS_SCHEMA).names
        if name != "order_id_std"
    ]
    latest_version = F.max(struct("file_modified", "line_no", *value_columns)).alias(
        "newest"
    )
    return (
        filter_valid_keys(orders)
        .groupBy("order_id_std")
        .agg(latest_version, count("*").alias("versions"))
        .select("order_id_std", "newest.*", "versions")
    )
