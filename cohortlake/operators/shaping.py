"""DataFrame reshaping helpers shared by plans and reports."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, from_json, inline, lit
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match the DDL ``schema``."""
    return df.to(StructType.fromDDL(schema))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def inline_records(records: Sequence[Mapping[str, Any]], schema: str) -> Column:
    """Return a generator expression that repeats each row once per record in a small literal list."""
    return inline(from_json(lit(json.dumps(records)), f"array<struct<{schema}>>"))


def zero_fill(
    spine: DataFrame, totals: DataFrame, **dimensions: Sequence[Any]
) -> DataFrame:
    """Expand ``spine`` by every combination of dimension values and left join ``totals``, filling nulls with zero."""
    for name, values in dimensions.items():
        spine = spine.withColumn(name, explode(lit(list(values))))
    join_keys = [name for name in totals.columns if name in spine.columns]
    return spine.join(totals, join_keys, "left").fillna(
        0, [name for name in totals.columns if name not in join_keys]
    )


def aggregate_rows(df: DataFrame, row_specs: Sequence[Mapping[str, str]]) -> DataFrame:
    """Aggregate ``df`` into one row per spec in a single pass; each spec maps column names to SQL aggregates."""
    structs = (
        f"struct({', '.join(f'{expr} as {name}' for name, expr in spec.items())})"
        for spec in row_specs
    )
    return df.selectExpr(f"array({', '.join(structs)}) as results").selectExpr(
        "inline(results)"
    )
