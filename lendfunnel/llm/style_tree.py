"""Extract the main text of web pages using a style tree for each site.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). Each
host's DOMs are merged by their paths of styled elements. A node whose layout and text barely vary
across pages is part of the site template; ``pruning`` removes such branches from each page.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import literal
from lendfunnel.llm.dom import Page, hash64
from lendfunnel.llm.pruning import MIN_IMPORTANCE, SiteNode, extract_page_text
from lendfunnel.llm.tasks import Batches, Columns, split_batches, map_batches
from lendfunnel.operators.grouping import summarize
from lendfunnel.runtime import checkpointed

MAX_BROADCAST_NODES = 500_000
# Minimum count and fraction of pages that make a paragraph in a varying node boilerplate.
STOCK_PAGES, STOCK_SHARE = 8, 0.9

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
# A feature is a node's layout (size = element count) or one of its texts (size = character count).
_FEATURE_SCHEMA = "node long, is_layout boolean, feature long, pages long, size long"
_TEXT_SCHEMA = "page_id long, url string, text string"


def extract_main_text(
    pages: DataFrame,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    use_names: bool = True,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and text length ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Null or empty ``html`` yields an empty text. A page is evaluated in isolation if its URL is null
    or has no host, or if it is its host's only page. Every input row, including duplicates,
    produces an output row. Empty input returns no rows, and other columns are never read.

    Entropy cannot distinguish page-specific ads or comments from the article. When position and
    weight are also inconclusive, names and captions are used, unless ``use_names`` is false.
    A paragraph repeated on nearly all pages is removed, unless it contains a number or is inside
    an ``article`` element, a table or a list.

    If the trees have at most ``max_broadcast_nodes`` nodes in total, they are broadcast and no
    pages are shuffled. Otherwise they are joined to the pages by node, with the same result.
    """
    pages_with_host = pages.selectExpr(
        "bigint(page_id)",
        "string(url)",
        f"coalesce(lower(regexp_extract(url, {literal(_HOST_PATTERN)}, 1)), '') AS host",
        "coalesce(html, '') AS html",
    )
    nodes = checkpointed(build_site_style_trees(pages_with_host))
    if nodes.count() <= max_broadcast_nodes:
        texts = map_batches(
            pages_with_host,
            partial(_extract_with_broadcast_trees, use_names, nodes.toArrow()),
            _TEXT_SCHEMA,
        )
    else:
        joined = _join_page_nodes(pages_with_host, nodes)
        texts = map_batches(
            joined, partial(_extract_with_joined_nodes, use_names), _TEXT_SCHEMA
        )
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Return each ``node`` shared by multiple pages of a ``host``, with the ``SiteNode`` fields.

    Entropies use the number of pages containing the node as the log base. A text found on k of m
    pages has entropy log k / log m and is weighted by its length. Boilerplate text inside an
    otherwise varying node becomes a separate content node.
    """
    features = summarize(
        map_batches(
            pages.filter("host <> ''").select("host", "html"),
            _count_features,
            _FEATURE_SCHEMA,
        ),
        ["node", "is_layout", "feature"],
        k="sum(pages)",
        size="sum(size)",
    )
    aggregations = {
        "m": "sum(IF(is_layout, k, 0))",
        "layouts": "count_if(is_layout)",
        "layout_spread": "sum(IF(is_layout, k * ln(k), 0))",
        "elements": "sum(IF(is_layout, size, 0))",
        "text_spread": "sum(IF(is_layout, 0, size * ln(k)))",
        "chars": "sum(IF(is_layout, 0, size))",
    }
    # Only frequently repeated texts get their own row, which keeps the checkpoint small.
    frequent_text_key = (
        f"IF(NOT is_layout AND k >= {STOCK_PAGES}, feature, NULL) AS wording"
    )
    feature_stats = checkpointed(
        summarize(features, ["node", frequent_text_key], k="max(k)", **aggregations)
    )
    totals = summarize(
        feature_stats, ["node"], **{name: f"sum({name})" for name in aggregations}
    )
    # Round so that floating-point summation order across tasks cannot change a pruning decision.
    nodes = totals.filter("m > 1").selectExpr(
        "node",
        "m",
        "round(1 - text_spread / (greatest(chars, 1) * ln(m)), 6) AS content",
        "round(1 - layout_spread / (m * ln(m)), 6) AS presentation",
        "layouts",
        "chars / m AS chars",
        "elements / m AS elements",
    )
    return nodes.drop("m").unionByName(_build_boilerplate_nodes(feature_stats, nodes))


def _build_boilerplate_nodes(feature_stats: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build content nodes for boilerplate in varying nodes, keyed as in ``Page.paragraphs``."""
    varying_nodes = nodes.filter(f"content >= {MIN_IMPORTANCE}").select("node", "m")
    frequent_texts = (
        feature_stats.filter("wording IS NOT NULL")
        .drop("m")
        .join(varying_nodes, "node")
    )
    return frequent_texts.filter(f"k >= {STOCK_SHARE} * m").selectExpr(
        "node ^ wording AS node",
        "round(1 - ln(k) / ln(m), 6) AS content",
        "0D AS presentation",
        "1L AS layouts",
        "chars / m AS chars",
        "k / m AS elements",
    )


def _join_page_nodes(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach each page's site nodes as ``tree``. Spark splits the skewed join for large hosts."""

    def extract_node_keys(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "html"):
            yield {
                "page": batch["page"],
                "nodes": [page.tree_keys() for page in _parse_pages(batch)],
            }

    keyed_pages = pages.selectExpr(
        "*", "struct(page_id, xxhash64(host, html) AS digest) AS page"
    )
    schema = "page struct<page_id: long, digest: long>, nodes array<long>"
    node_keys = map_batches(keyed_pages, extract_node_keys, schema).distinct()
    shared_nodes = node_keys.selectExpr("page", "explode(nodes) AS node").join(
        nodes, "node"
    )
    tree_agg = f"collect_list(struct({', '.join(nodes.columns)}))"
    return keyed_pages.join(
        summarize(shared_nodes, ["page"], tree=tree_agg), "page", "left"
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    return map(Page, batch["html"].to_pylist(), batch["host"].to_pylist())


def _count_features(batches: Batches) -> Iterator[Columns]:
    """Yield the page count and total size of each node's layout and text features, per batch."""
    for batch in split_batches(batches, "html"):
        page_counts, sizes = Counter(), Counter()
        for page in _parse_pages(batch):
            features = Counter()
            for node in page.nodes:
                layout = " ".join(child.style.kind for child in node.children.values())
                features[node.key, True, hash64(layout.encode())] = node.elements
            for node, text in page.wordings():
                features[
                    node.key, False, hash64(_normalize_digits(text.encode()))
                ] += len(text)
            page_counts.update(features.keys())
            sizes.update(features)
        key_columns = dict(zip(("node", "is_layout", "feature"), zip(*page_counts)))
        yield key_columns | {
            "pages": list(page_counts.values()),
            "size": [sizes[key] for key in page_counts],
        }


def _normalize_digits(text: bytes) -> bytes:
    """Strip digits, as templates may contain dates or counts. Keep mostly numeric text as data."""
    stripped = text.translate(None, b"0123456789")
    return stripped if 2 * len(stripped) > len(text) else text


def _extract_with_broadcast_trees(
    use_names: bool, nodes: pa.Table, batches: Batches
) -> Iterator[Columns]:
    keys, *fields = (column.to_numpy() for column in nodes.sort_by("node").columns)
    values = np.column_stack(fields)

    def extract_text(page: Page) -> str:
        # A missing key resolves to another node's index. This is safe: it is never looked up.
        indices = np.searchsorted(keys, page.tree_keys())
        indices = indices[indices < len(keys)]
        site_nodes = map(SiteNode._make, values[indices].tolist())
        return extract_page_text(
            page, dict(zip(keys[indices].tolist(), site_nodes)), use_names
        )

    for batch in split_batches(batches, "html"):
        yield _build_text_columns(batch, list(map(extract_text, _parse_pages(batch))))


def _extract_with_joined_nodes(use_names: bool, batches: Batches) -> Iterator[Columns]:
    def extract_text(page: Page, tree: list[dict] | None) -> str:
        site_nodes = {node.pop("node"): SiteNode(**node) for node in tree or []}
        return extract_page_text(page, site_nodes, use_names)

    for batch in split_batches(batches, "html"):
        yield _build_text_columns(
            batch,
            list(map(extract_text, _parse_pages(batch), batch["tree"].to_pylist())),
        )


def _build_text_columns(batch: pa.RecordBatch, texts: list[str]) -> Columns:
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
