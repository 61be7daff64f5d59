"""Extract the main text of web pages using a site style tree (Yi, Liu and Li 2003).

All pages of a host are merged into one tree whose nodes are element positions in the DOM.
Boilerplate repeats across pages while main content varies, so a node's importance is measured by
its diversity. Presentation importance is the entropy of the node's child layouts. Content
importance is the entropy of its text blocks and their leading and trailing words, multiplied by
the fraction of its words outside links. ``pruning`` combines the two scores and removes
low-importance subtrees from each page.

The tree is a table of counts, pre-aggregated within each task, so no task holds an entire host.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from motortally.llm.batches import iter_text_slices
from motortally.llm.corpus import text_or_empty
from motortally.llm.page_tree import FLOW_TAGS, PageTree, TagCache, hash_to_int64
from motortally.llm.pruning import Node, compute_keep_mask
from motortally.llm.url_filter import url_host
from motortally.operators.joins import join_lookup
from motortally.session import materialize

# Smoothing prior: each node starts with this many pseudo-pages of maximum entropy.
PRIOR_PAGES = 0.4
# Words in a block's prefix and suffix features, which catch "Posted on ..." or "... Read more".
EDGE_WORDS = 3

_LAYOUT_SCHEMA = "ARRAY<STRUCT<node: LONG, parent: INT, role: INT, is_flow: BOOLEAN>>"
_PAGE_STATS_SCHEMA = f"""
    kind STRING, key LONG, feature LONG, pages LONG, words LONG, unlinked LONG, nodes {_LAYOUT_SCHEMA}
"""
_BLOCKS_SCHEMA = "layout LONG, blocks ARRAY<STRUCT<place: INT, text: STRING>>"


def build_site_style_tree(pages_df: DataFrame) -> DataFrame:
    """Return ``pages`` and ``presentation`` and ``content`` importance per ``node`` of all hosts.

    ``presentation`` is null if the node never has children, and ``content`` is null if it never
    has text of its own. ``words`` is the node's own mean word count per page, and
    ``branch_words`` is the mean count of non-link words in its entire subtree.
    """
    return _compute_importance(_aggregate_page_stats(pages_df))


def extract_main_text(pages_df: DataFrame, tree: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted main ``text`` for each input row.

    ``text`` contains the retained blocks in document order, one per line. ``tree`` is the output
    of ``build_site_style_tree`` for these pages or a superset; by default it is built from
    ``pages_df``. Null or empty HTML, or a page that is all boilerplate, yields an empty string.
    Pages whose URL is null or has no host are treated as one site. Duplicate rows get the same
    text, extra columns are ignored, and empty input produces empty output. Each page is parsed by
    a single task in linear time and memory.
    """
    stats_df = materialize(_aggregate_page_stats(pages_df))
    keep_masks_df = materialize(
        _build_keep_masks(
            stats_df, _compute_importance(stats_df) if tree is None else tree
        )
    )
    arrow_type = to_arrow_type(StructType.fromDDL(_BLOCKS_SCHEMA))

    @F.arrow_udf(_BLOCKS_SCHEMA)
    def parse_blocks_udf(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_blocks, _parse_page_trees(hosts, htmls)), arrow_type
        )

    blocks_df = pages_df.select(
        "page_id", "url", parse_blocks_udf(*_host_and_html_columns()).alias("parsed")
    )
    content_blocks = F.filter("blocks", lambda block: F.get("kept", block["place"]))
    return (
        blocks_df.select("page_id", "url", "parsed.*")
        .join(keep_masks_df, "layout", "left")
        .select(
            "page_id", "url", F.array_join(content_blocks["text"], "\n").alias("text")
        )
    )


def _host_and_html_columns() -> list[Column]:
    return [
        url_host(text_or_empty("url")).alias("host"),
        text_or_empty("html").alias("html"),
    ]


def _parse_page_trees(hosts: pa.Array, htmls: pa.Array) -> Iterator[PageTree]:
    tag_cache = TagCache()
    return (
        PageTree(host.as_py(), html.as_py(), tag_cache)
        for host, html in zip(hosts, htmls)
    )


def _extract_layout(
    tree: PageTree,
) -> tuple[list[tuple[int, int, int, bool]], dict[int, int]]:
    """Return a page's distinct nodes with their parents and markup, and a node-to-index mapping.

    Pages with the same layout are pruned identically, so each layout is evaluated only once.
    """
    layout, index_by_node = [], {}
    for element in tree.elements:
        if element.node not in index_by_node:
            parent_index = (
                index_by_node[tree.elements[element.parent].node] if layout else -1
            )
            index_by_node[element.node] = len(layout)
            layout.append(
                (element.node, parent_index, element.role, element.tag in FLOW_TAGS)
            )
    return layout, index_by_node


def _extract_blocks(tree: PageTree) -> tuple[int, list[tuple[int, str]]]:
    layout, index_by_node = _extract_layout(tree)
    blocks = [
        (index_by_node[tree.elements[element].node], text)
        for element, text, _ in tree.blocks
    ]
    return hash_to_int64(repr(layout)), blocks


def _aggregate_page_stats(pages_df: DataFrame) -> DataFrame:
    """Compute per-task page counts for each node's style and text features, plus distinct layouts."""
    arrow_type = to_arrow_type(StructType.fromDDL(_PAGE_STATS_SCHEMA))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for htmls in iter_text_slices(batch["html"]):
                rows = _build_stats_rows(
                    _parse_page_trees(batch["host"][offset:], htmls)
                )
                yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))
                offset += len(htmls)

    return pages_df.select(*_host_and_html_columns()).mapInArrow(
        aggregate_partition, _PAGE_STATS_SCHEMA
    )


def _build_stats_rows(trees: Iterator[PageTree]) -> list[tuple]:
    page_counts = Counter()
    feature_counts = Counter()
    word_counts = Counter()
    unlinked_counts = Counter()
    layouts = {}
    for tree in trees:
        layout, index_by_node = _extract_layout(tree)
        layouts[hash_to_int64(repr(layout))] = layout
        parents = (element for element in tree.elements if element.children)
        page_features = {
            ("style", parent.node, hash_to_int64("|".join(parent.children)))
            for parent in parents
        }
        unlinked_by_element = [0] * len(tree.elements)
        for element, text, linked_chars in tree.blocks:
            node, count = tree.elements[element].node, text.count(" ") + 1
            word_counts[node] += count
            unlinked_by_element[element] += round(
                count * (1 - linked_chars / len(text))
            )
            page_features.update(
                ("text", node, hash_to_int64(feature))
                for feature in _extract_text_features(text)
            )
        for element, own_count in zip(tree.elements, unlinked_by_element):
            unlinked_counts["node", element.node] += own_count
        for index, element in reversed(list(enumerate(tree.elements))):
            unlinked_counts["branch", element.node] += unlinked_by_element[index]
            unlinked_by_element[element.parent] += unlinked_by_element[index]
        page_counts.update(index_by_node.keys())
        feature_counts.update(page_features)
    return [
        *(
            (*feature, count, None, None, None)
            for feature, count in feature_counts.items()
        ),
        *(
            (*key, 0, page_counts[key[1]], word_counts[key[1]], count, None)
            for key, count in unlinked_counts.items()
        ),
        *(
            ("layout", key, None, None, None, None, layout)
            for key, layout in layouts.items()
        ),
    ]


def _extract_text_features(text: str) -> tuple[str, str, str]:
    left_split = text.split(" ", EDGE_WORDS)
    right_split = text.rsplit(" ", EDGE_WORDS)
    return (
        text,
        " ".join([*left_split[:EDGE_WORDS], ""]),
        " ".join(["", *right_split[-EDGE_WORDS:]]),
    )


def _compute_importance(stats_df: DataFrame) -> DataFrame:
    """Score each node as 1 minus the mean base-m entropy of its features across its m pages.

    For a node with one feature per page, this equals the entropy of the feature distribution.
    """
    pages, words, unlinked = count_cols = [
        F.col(name) for name in ("pages", "words", "unlinked")
    ]

    def sum_for_kind(kind: str, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value))

    def score_for_kind(kind: str) -> Column:
        mean_log_pages = sum_for_kind(kind, pages * F.ln(pages)) / sum_for_kind(
            kind, pages
        )
        entropy = 1 - mean_log_pages / F.ln(F.greatest(num_pages, F.lit(2)))
        return (entropy * (num_pages - 1) + PRIOR_PAGES) / (num_pages - 1 + PRIOR_PAGES)

    num_pages = sum_for_kind("node", pages)
    unlinked_ratio = F.try_divide(
        sum_for_kind("node", unlinked), sum_for_kind("node", words)
    )
    return (
        stats_df.where(F.col("kind") != "layout")
        .groupBy(F.col("key").alias("node"), "kind", "feature")
        .agg(*map(F.sum, count_cols))
        .toDF("node", "kind", "feature", "pages", "words", "unlinked")
        .groupBy("node")
        .agg(
            num_pages.alias("pages"),
            (sum_for_kind("node", words) / num_pages).alias("words"),
            (sum_for_kind("branch", unlinked) / num_pages).alias("branch_words"),
            F.round(score_for_kind("style"), 6).alias("presentation"),
            F.round(score_for_kind("text") * unlinked_ratio, 6).alias("content"),
        )
    )


def _build_keep_masks(stats_df: DataFrame, tree: DataFrame) -> DataFrame:
    """Return a boolean mask ``kept`` per ``layout``, marking the nodes whose text is retained."""

    @F.arrow_udf("ARRAY<BOOLEAN>")
    def keep_mask_udf(layouts: pa.Array) -> pa.Array:
        masks = (
            compute_keep_mask([Node(**node) for node in layout.as_py()])
            for layout in layouts
        )
        return pa.array(masks, pa.list_(pa.bool_()))

    nodes_df = (
        stats_df.where(F.col("kind") == "layout")
        .select(F.col("key").alias("layout"), "nodes")
        .dropDuplicates(["layout"])
        .select("layout", F.posexplode("nodes"))
        .select("layout", "pos", "col.*")
    )
    indexed_node = F.struct("pos", F.struct(*Node._fields).alias("facts"))
    return (
        join_lookup(nodes_df, tree.fillna(0.0), "node")
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list(indexed_node))["facts"].alias("nodes"))
        .select("layout", keep_mask_udf("nodes").alias("kept"))
    )
