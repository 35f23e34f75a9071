"""Main text of web pages: what a site repeats around its articles is found by merging its pages.

The elements of all pages of a host are merged into one tree: elements with the same ancestors, in
the same place of the same layout, become one node. A node matters if its content, or the layout
below it, differs from page to page, measured as entropy. Branches in which no node matters are
removed from each page. Parts that the markup itself names (menus, forms, adverts, comments), and
the running text of a declared article, need no such evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwright.llm.page_tree import Element, page_tree
from modelwright.llm.stored import stored
from modelwright.sources.tables import read_table

# Fewer pages of a host than this say nothing about what it repeats.
MIN_PAGES = 5
# Branches of less importance than this, from 0 to 1, are removed.
THRESHOLD = 0.3


def host_of(url: Column) -> Column:
    """Host of an address in lower case, without user, port and a leading ``www.``; null without one."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def _nodes(elements: list[Element]) -> tuple[list[int], list[int]]:
    """For each element of a page: its node in the site's tree, and its layout (the sequence of its children).

    Neighbours of one kind count as one, so that lists of any length have the same layout.
    """
    nodes, layouts = [0] * len(elements), []
    for number, element in enumerate(elements):
        kinds, places = [], []
        for child in element.children:
            if not kinds or kinds[-1] != elements[child].label:
                kinds.append(elements[child].label)
            places.append(len(kinds))
        layout = xxhash.xxh64_intdigest("\n".join(kinds).encode())
        layouts.append(layout - (1 << 63))
        for child, place in zip(element.children, places):
            nodes[child] = xxhash.xxh64_intdigest(f"{nodes[number]} {layout} {place}".encode()) - (1 << 63)
    return nodes, layouts


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Once per page: each node with itself (kind 0), its layouts (1) and its blocks of text (2)."""
    for batch in batches:
        found = []
        for host, html in zip(*(column.to_pylist() for column in batch.columns)):
            elements, blocks = page_tree(html)
            nodes, layouts = _nodes(elements)
            own = set()
            # The page itself is never removed, so it needs no evidence.
            for element, node, layout in zip(elements[1:], nodes[1:], layouts[1:]):
                own |= {(node, 0, 0), (node, 1, layout)}
                own.update((node, 2, xxhash.xxh64_intdigest(blocks[k].encode()) - (1 << 63)) for k in element.texts)
            found.extend((host, *row) for row in own)
        columns = zip(*found) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(values), kind) for values, kind in zip(columns, (pa.string(), pa.int64(), pa.int8(), pa.int64()))],
            ["host", "node", "kind", "feature"])


def repeated_nodes(pages: DataFrame, min_pages: int = MIN_PAGES, threshold: float = THRESHOLD) -> DataFrame:
    """(host, nodes): the nodes of little importance among those that ``min_pages`` pages of a host have.

    With m pages, the importance of a node's layouts is the entropy of their shares, to base m: 0 if all
    pages agree, 1 if none do. That of its content is 1 less the mean, over its different blocks of
    text, of log m (pages with the block). The greater of the two counts.
    """
    counts = pages.mapInArrow(_evidence, "host string, node long, kind byte, feature long").groupBy(
        "host", "node", "kind", "feature").agg(F.count(F.lit(1)).alias("n"))
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    log = F.ln(F.max(of(0, F.col("n"))))
    # Shares n / s of s layouts in all have the entropy log s - sum(n log n) / s.
    layouts = F.ln(F.sum(of(1, F.col("n")))) - F.sum(of(1, F.col("n") * F.ln("n"))) / F.sum(of(1, F.col("n")))
    importance = F.greatest(layouts / log, 1 - F.avg(of(2, F.ln("n"))) / log)
    return counts.groupBy("host", "node").agg(
        F.max(of(0, F.col("n"))).alias("pages"), F.when(log > 0, importance).alias("importance")
    ).filter((F.col("pages") >= min_pages) & (F.col("importance") < threshold)).groupBy("host").agg(
        F.collect_list("node").alias("nodes"))


def _main_text(html: str, repeated: list[int] | None) -> str:
    elements, blocks = page_tree(html)
    kept = blocks
    if repeated:
        nodes, _ = _nodes(elements)
        low = set(repeated)
        live = [node not in low for node in nodes]
        live[0] = True
        for number in range(len(elements) - 1, 0, -1):
            live[elements[number].parent] |= live[number]
        dropped = {k for element, alive in zip(elements, live) if not alive for k in element.texts}
        kept = [block for k, block in enumerate(blocks) if k not in dropped] or blocks
    return "\n".join(kept)


@F.arrow_udf(T.StringType())
def _main_texts(pages: pa.Array, repeated: pa.Array) -> pa.Array:
    return pa.array([_main_text(html or "", nodes) for html, nodes in zip(pages.to_pylist(), repeated.to_pylist())],
                    pa.string())


def main_texts(pages: DataFrame, min_pages: int = MIN_PAGES, threshold: float = THRESHOLD) -> DataFrame:
    """``pages`` (url, html and any other columns) with their main text in column ``text``.

    Blocks stand in page order, one a line. Null or empty html gives an empty text. Pages whose address
    is null or has no host, and those of hosts with fewer than ``min_pages`` pages, are judged by their
    own markup only. A branch goes if no node in it reaches ``threshold``; a page of which nothing
    would be left keeps its blocks. Repeated rows stay; a column ``text`` that ``pages`` has is replaced.
    """
    host = host_of(F.col("url"))
    sites = stored(repeated_nodes(
        pages.select(host.alias("host"), "html").filter("host IS NOT NULL AND html IS NOT NULL"), min_pages, threshold))
    # The optimizer sees the size of the stored rows and broadcasts them only if they are few.
    sites = sites.select(F.col("host").alias("__host"), F.col("nodes").alias("__nodes"))
    return pages.join(sites, host == F.col("__host"), "left").withColumn(
        "text", _main_texts("html", "__nodes")).drop("__host", "__nodes")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its number of characters."""
    return main_texts(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
