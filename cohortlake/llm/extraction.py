"""Extract the main text of web pages using per-host wrapper induction."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlake.llm.layouts import find_layouts
from cohortlake.llm.page_tree import parse_page
from cohortlake.llm.runtime import prepare
from cohortlake.llm.wrappers import extract_host_texts
from cohortlake.operators.joins import lookup_join
from cohortlake.session import materialize

# Only the N largest hosts are salted. Any other host has less than 1/N of all pages and is streamed.
_MAX_SALTED_HOSTS = 100_000

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages_df: DataFrame, pages_per_wrapper: int = 48) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each input row of ``page_id``, ``url`` and ``html``.

    Pages of a large host are clustered by layout, and each layout is salted into groups of about ``pages_per_wrapper``
    pages; a smaller host forms a single group. Wrappers are induced from all pages in a group. This co-locates pages
    with a rare layout, spreads skewed hosts across executors, and keeps at most two groups in memory per task. HTML
    from large hosts is parsed twice. All HTML is shuffled once, and again only if the large hosts or the pages of their
    secondary layouts are too many to broadcast. A page that resembles no other on its host has no shared template
    content, so its text is extracted based on structure alone.

    The output text has decoded character references, single spaces within blocks and a blank line between blocks. Null
    or empty pages produce empty text. Pages without a host are treated as one host. Rows with null or duplicate IDs
    are preserved, extra columns are ignored, and empty input produces an empty result.
    """
    prepare(pages_df.sparkSession)
    keyed_df = pages_df.selectExpr(
        "cast(page_id as long) as page_id", "url as url", "html as html"
    ).withColumn("host", xxhash64(regexp_extract(lower("url"), _HOST_PATTERN, 1)))
    keyed_df = keyed_df.withColumn("page", xxhash64("host", "html"))
    large_hosts_df = (
        keyed_df.groupBy("host")
        .count()
        .where(col("count") >= 2 * pages_per_wrapper)
        .select("host")
    )
    large_host_pages_df = lookup_join(
        keyed_df, materialize(large_hosts_df, "large-hosts"), "host", "left_semi"
    )
    dominant_counts_df, overrides_df = find_layouts(
        large_host_pages_df, enough=pages_per_wrapper // 4
    )
    salted_hosts_df = broadcast(
        dominant_counts_df.orderBy(desc("usual_pages"), "host").limit(_MAX_SALTED_HOSTS)
    )
    num_groups = greatest(
        floor(coalesce("pages", "usual_pages") / pages_per_wrapper), lit(1)
    )
    partitioned_df = (
        lookup_join(keyed_df, overrides_df, "page")
        .join(salted_hosts_df, "host", "left")
        .withColumn("draw", coalesce("bundle", xxhash64("page_id", "url")))
        .withColumn("group", xxhash64("host", "layout", pmod("draw", num_groups)))
        .repartition("group")
        .sortWithinPartitions("group", "draw", "page")
        .select("group", "bundle", "page_id", "url", "html")
    )
    return partitioned_df.mapInArrow(
        functools.partial(_extract_batches, size=pages_per_wrapper),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _extract_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for _, group in itertools.groupby(pages, lambda page: page["group"]):
        for chunk in _runs(group, size):
            texts = extract_host_texts([parse_page(page["html"]) for page in chunk])
            yield pa.RecordBatch.from_pylist(
                [page | {"text": text} for page, text in zip(chunk, texts)],
                _RESULT_SCHEMA,
            )


def _runs(pages: Iterable[dict], size: int) -> Iterator[list[dict]]:
    """Yield chunks of about ``size`` pages without splitting a bundle.

    The last chunk includes the remainder so that no leftover page is processed on its own.
    """
    buffer: list[dict] = []
    for page in pages:
        buffer.append(page)
        if len(buffer) == 2 * size:
            bundle = buffer[size - 1]["bundle"]
            split_index = size + sum(
                bundle is not None and row["bundle"] == bundle for row in buffer[size:]
            )
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    yield buffer
