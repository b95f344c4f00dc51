"""Main text extraction from web pages, using per-host wrapper induction."""

from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from isotherm.llm.dom import parse
from isotherm.llm.frames import lookup_join, clean_text
from isotherm.llm.wrappers import Wrapper

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
PAGES_PER_BATCH = 256


def extract_main_text(pages: DataFrame, pages_per_group: int = 64) -> DataFrame:
    """Extract each page's article from ``html``, returning ``page_id``, ``url`` and ``text``.

    Pages are shuffled once. Each host's pages are hashed into groups of about ``pages_per_group``,
    and each group induces its own wrapper, so every page contributes and large hosts are split
    across tasks. Variable template slots are dropped if the markup identifies them as boilerplate,
    such as menus, ads or comments. Blocks are joined with a single space, in document order.

    A page with no host, or the only page of its host, is extracted from its markup alone. Null or
    empty html gives empty text. Each input row produces one output row, even if its id is null or
    duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    if pages_per_group < 1:
        raise ValueError("a group needs at least one page")
    host = lower(regexp_extract(clean_text("url"), HOST_PATTERN, 1)).alias("host")
    df = pages.select("page_id", "url", clean_text("html").alias("text"), host)
    schema = df.drop("host").schema
    group_counts = df.groupBy("host").agg(
        ceil(count("*") / pages_per_group).alias("groups")
    )
    df, host_stats = lookup_join(
        df, group_counts.where("groups > 1"), col("page_id"), host=col("host")
    )

    page_hash = xxhash64("page_id", "url", "text")
    group = pmod(page_hash, coalesce(host_stats["groups"], lit(1))).alias("group")
    partitioned_df = df.select(*schema.names, "host", group).repartition(
        "host", "group"
    )
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(
            _extract_articles(batches, 4 * pages_per_group), PAGES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return partitioned_df.sortWithinPartitions("host", "group", page_hash).mapInArrow(
        extract_partition, schema
    )


def _extract_articles(
    batches: Iterator[pa.RecordBatch], max_pages: int
) -> Iterator[dict]:
    rows = (
        row
        for batch in batches
        for offset in range(0, len(batch), PAGES_PER_BATCH)
        for row in batch.slice(offset, PAGES_PER_BATCH).to_pylist()
    )
    for (host, _), group in groupby(rows, key=lambda row: (row["host"], row["group"])):
        for page_batch in batched(group, max_pages if host else 1):
            trees = [parse(row["text"]) for row in page_batch]
            wrapper = Wrapper(trees)
            for row, tree in zip(page_batch, trees):
                yield row | {"text": wrapper.main_text(tree)}
