"""Extract the main text of web pages using per-host wrapper induction."""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    length,
    pmod,
    xxhash64,
    zeroifnull,
)

from playledger.llm.documents import as_columns, map_batches, pieces
from playledger.llm.dom import parse
from playledger.llm.urls import extract_host
from playledger.llm.wrappers import Wrapper

_ARTICLES_SCHEMA = "page_id long, url string, text string"


def _salt_skewed_hosts(
    pages: DataFrame, pages_per_task: int, max_salted_hosts: int
) -> DataFrame:
    """Add a ``salt`` column that splits each of the largest hosts into buckets of about ``pages_per_task`` pages.

    At most ``max_salted_hosts`` rows are broadcast. A host beyond that limit holds less than
    ``1 / max_salted_hosts`` of all pages. Each unsalted host is streamed through a single task.
    """
    host_counts = pages.groupBy("site").count().filter(col("count") > pages_per_task)
    skewed_hosts = host_counts.orderBy(desc("count"), "site").limit(max_salted_hosts)
    salt = zeroifnull(pmod("lot", ceil(col("count") / pages_per_task)))
    return (
        pages.join(broadcast(skewed_hosts), "site", "left")
        .withColumn("salt", salt)
        .drop("count")
    )


def _iter_batches(rows: Iterable, batch_size: int) -> Iterator[list]:
    """Yield consecutive batches of ``batch_size`` rows, appending any remainder to the last batch."""
    rows = iter(rows)
    batch = list(islice(rows, batch_size))
    while len(next_batch := list(islice(rows, batch_size))) == batch_size:
        yield batch
        batch = next_batch
    yield batch + next_batch


def extract_articles(
    pages: DataFrame,
    pages_per_wrapper: int = 48,
    pages_per_task: int = 192,
    max_salted_hosts: int = 65_536,
) -> DataFrame:
    """Return the ``page_id``, ``url``, main ``text`` and its ``n_chars`` for every row of ``pages``.

    The text consists of the article's blocks in document order, with whitespace collapsed, joined by blank
    lines. Pages are shuffled once by host and batched in hash order into groups of ``pages_per_wrapper``,
    or up to twice that. Each group induces its own wrapper, so every page contributes and is parsed once,
    and a task holds only one group at a time.

    If a page is the only one on its host, or the others are all duplicates of it, extraction falls back
    to its markup and block weights. Pages without a host are treated as one host. Null or textless HTML
    produces empty text, and malformed or very long HTML is parsed in full. Duplicate rows and rows with
    null ids are preserved. Empty input returns no rows.
    """

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for chunk in pieces(batches) for row in chunk.to_pylist())
        for _, host_rows in groupby(rows, itemgetter("site", "salt")):
            for group in _iter_batches(host_rows, pages_per_wrapper):
                trees = [parse(row["html"] or "") for row in group]
                texts = map("\n\n".join, map(Wrapper(trees).article, trees))
                yield as_columns(
                    [
                        (row["page_id"], row["url"], text)
                        for row, text in zip(group, texts)
                    ],
                    _ARTICLES_SCHEMA,
                )

    keyed = pages.select(
        col("page_id").cast("long").alias("page_id"),
        *(col(name).cast("string").alias(name) for name in ("url", "html")),
        xxhash64(extract_host(col("url"))).alias("site"),
        xxhash64("page_id", "url").alias("lot"),
    )
    partitioned = _salt_skewed_hosts(
        keyed, pages_per_task, max_salted_hosts
    ).repartition("site", "salt")
    articles = map_batches(
        partitioned.sortWithinPartitions("site", "salt", "lot"),
        extract_partition,
        _ARTICLES_SCHEMA,
    )
    return articles.withColumn("n_chars", length("text").cast("long"))
