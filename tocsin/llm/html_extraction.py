"""Main-text extraction from web pages using a tree-structured conditional random field (CRF) over the DOM.

Each node is classified as *boilerplate*, *content*, or a *wrapper* around the content. Unary potentials depend on a
node's tag, its class, id and role names, and its text length, link density and position; parent-child potentials add
context. Belief propagation gives each text block's marginal probability of being content. As a result, a one-word
paragraph in an article is kept, while a long paragraph in the comment section is dropped.

The model is trained on a bounded sample of pages labelled with their main text. If no labels are available, they can
be derived from semantic markup (:func:`label_by_markup`), and ``page_layouts`` generates examples of common layouts.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from tocsin.llm.dom import TEXT_TAG, Node, parse_page
from tocsin.llm.frames import sanitize_text, make_text_udf
from tocsin.llm.ragged import lengths_to_bounds
from tocsin.llm.tree_crf import Forest, TreeCRF, fit_crf

BOILERPLATE, CONTENT, WRAPPER = STATES = range(3)

# Tags and class, id and role keywords that commonly identify page sections.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object search select svg template video".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"ads?|advert\w*|alert|aside|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|discussion"
    r"|disqus|foot|footer|gdpr|hidden|login|masthead|menu\w*|modal|nav|navbar|navigation|newsletter|notice|pager"
    r"|pagination|popup|promo\w*|recommended|related|repl(?:y|ies)|respon(?:d|ses)|share|sharing|side|sidebar|signup"
    r"|social|sponsor\w*|subscribe|toolbar|topbar|widgets?"
)
_MAIN_TAGS = frozenset(["article", "main"])
_MAIN_NAMES = frozenset("article body content entry main post story text".split())
_CONTAINER_TAGS = frozenset(
    "article body center div form header main section table tbody td tr".split()
)
# Edge types, determined by the child node: prominent (contains the title or over a quarter of the content), suspect
# (boilerplate markup or high link density), or a plain container, paragraph or text node.
_PROMINENT, _SUSPECT, _PLAIN_CONTAINER, _PLAIN_PARAGRAPH, _PLAIN_TEXT = _EDGE_KINDS = (
    range(5)
)
_SLICE_BYTES = 2**20
# Log potential for parent-child state pairs that never occur in a valid labelling.
_IMPOSSIBLE_SCORE = -1e9


def _markup_role(node: Node) -> str:
    if node.tag in _BOILERPLATE_TAGS:
        return "aside_tag"
    if node.names and any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, node.names)):
        return "aside_name"
    if node.tag == "header" or "header" in node.names:
        return "header"
    return (
        "main"
        if node.tag in _MAIN_TAGS or not _MAIN_NAMES.isdisjoint(node.names)
        else "none"
    )


def _subtree_sums(nodes: Sequence[Node], values: list[int]) -> list[int]:
    for idx in range(len(nodes) - 1, 0, -1):
        values[nodes[idx].parent] += values[idx]
    return values


def _resolve_markup_roles(
    nodes: Sequence[Node], h1_counts: list[int], non_link_chars: list[int]
) -> list[str]:
    """Return each node's markup role, treating an aside with the title and most of the text as a layout frame."""
    return [
        (
            "frame"
            if role.startswith("aside")
            and h1_counts[idx]
            and 2 * non_link_chars[idx] > non_link_chars[0]
            else role
        )
        for idx, role in enumerate(map(_markup_role, nodes))
    ]


def _count_content_chars(nodes: Sequence[Node], roles: list[str]) -> list[int]:
    """Count the non-link characters directly in each node, or 0 for nodes within an aside."""
    in_aside = [False] * len(nodes)
    for idx, node in enumerate(nodes):
        in_aside[idx] = in_aside[node.parent] or roles[idx].startswith("aside")
    return [
        0 if excluded else len(node.text) - node.link_chars
        for node, excluded in zip(nodes, in_aside, strict=True)
    ]


def _extract_node_features(
    nodes: Sequence[Node],
) -> Iterator[tuple[int, tuple[str, ...]]]:
    """Yield the edge type and feature names for each node."""
    total_chars = _subtree_sums(nodes, [len(node.text) for node in nodes])
    non_link_chars = _subtree_sums(
        nodes, [len(node.text) - node.link_chars for node in nodes]
    )
    h1_counts = _subtree_sums(nodes, [node.tag == "h1" for node in nodes])
    roles = _resolve_markup_roles(nodes, h1_counts, non_link_chars)
    node_content_chars = _count_content_chars(nodes, roles)
    content_chars = _subtree_sums(nodes, node_content_chars.copy())
    # Attribute each node's content and title to its nearest prominent container.
    containers = [0] * len(nodes)
    direct_chars = [0] * len(nodes)
    for idx, node in enumerate(nodes):
        is_prominent = node.tag in _CONTAINER_TAGS and (
            h1_counts[idx] or 4 * content_chars[idx] > content_chars[0]
        )
        containers[idx] = idx if is_prominent else containers[node.parent]
        direct_chars[containers[idx]] += node_content_chars[idx]
    title_containers = {
        idx for idx, node in zip(containers, nodes, strict=True) if node.tag == "h1"
    }
    h1_seen = 0
    for idx, (node, role) in enumerate(zip(nodes, roles, strict=True)):
        link_bucket = (
            4 * (total_chars[idx] - non_link_chars[idx]) // (total_chars[idx] + 1)
        )
        if containers[idx] == idx:
            title_pos = (
                "inside"
                if h1_counts[idx]
                else "before" if h1_seen else "after" if h1_counts[0] else "nowhere"
            )
            title_pos = f"title={'own' if idx in title_containers else title_pos}"
            share = f"share={4 * content_chars[idx] // (content_chars[0] + 1)}"
            direct_share = f"direct={4 * direct_chars[idx] // (content_chars[idx] + 1)}"
            feature_crosses = (
                f"{role},{title_pos}",
                f"{node.tag},{role}",
                f"{share},{direct_share}",
            )
            yield _PROMINENT, (
                node.tag,
                role,
                title_pos,
                share,
                direct_share,
                f"links={link_bucket}",
                *feature_crosses,
            )
        elif node.tag == TEXT_TAG:
            yield _PLAIN_TEXT, ()
        elif role not in ("none", "main") or link_bucket >= 2:
            yield _SUSPECT, (
                f"suspect,{role}",
                f"suspect,{node.tag}",
                f"suspect,links={link_bucket}",
            )
        else:
            yield (
                _PLAIN_CONTAINER if node.tag in _CONTAINER_TAGS else _PLAIN_PARAGRAPH
            ), ()
        h1_seen += node.tag == "h1"


def _build_forest(
    pages: Sequence[Sequence[Node]], feature_ids: dict[str, int]
) -> Forest:
    """Combine DOM trees into a forest. Feature id 0 has no weight and represents an unknown or missing feature."""
    offsets = lengths_to_bounds([*map(len, pages)]).tolist()
    parents = [
        offset + node.parent
        for offset, nodes in zip(offsets, pages, strict=False)
        for node in nodes
    ]
    kinds, feature_names = zip(
        *(node for nodes in pages for node in _extract_node_features(nodes)),
        strict=True,
    )
    features = [
        [feature_ids.get(name, 0) for name in names] or [0] for names in feature_names
    ]
    return Forest(
        parents,
        kinds,
        np.array([*itertools.chain(*features)]),
        lengths_to_bounds([*map(len, features)]),
    )


def _label_nodes(nodes: Sequence[Node], main_text: str) -> list[int]:
    """Label nodes by matching lines of ``main_text``. Content extends up to the matches' lowest common container."""
    line_counts = Counter(main_text.split("\n"))
    block_counts = Counter(node.text for node in nodes)
    candidates = [
        idx for idx, node in enumerate(nodes) if node.text and node.text in line_counts
    ]
    # If a line has extra matches (e.g. a title repeated in a menu), prefer those nearest the median unambiguous match.
    unambiguous = [
        idx
        for idx in candidates
        if block_counts[nodes[idx].text] <= line_counts[nodes[idx].text]
    ]
    median_idx, matches = unambiguous[len(unambiguous) // 2] if unambiguous else 0, [
        0
    ] * len(nodes)
    for idx in sorted(candidates, key=lambda idx: abs(idx - median_idx)):
        matches[idx] = int(line_counts[nodes[idx].text] > 0)
        line_counts[nodes[idx].text] -= 1
    matches = _subtree_sums(nodes, matches)
    ancestor = max(
        idx
        for idx, node in enumerate(nodes)
        if matches[idx] == matches[0] and node.tag in _CONTAINER_TAGS
    )
    return [
        BOILERPLATE if not count else WRAPPER if idx < ancestor else CONTENT
        for idx, count in enumerate(matches)
    ]


@dataclass(frozen=True)
class ExtractionModel:
    """A trained CRF (``field``) and its mapping from feature names to ids (``numbers``)."""

    numbers: dict[str, int]
    field: TreeCRF

    def _extract(self, html_batch: pa.Array) -> pa.Array:
        pages = [parse_page(page) for page in html_batch.to_pylist()]
        is_content = iter(
            (
                self.field.marginals(_build_forest(pages, self.numbers))[0][:, CONTENT]
                > 0.5
            ).tolist()
        )
        content_nodes = [
            itertools.compress(nodes, [*itertools.islice(is_content, len(nodes))])
            for nodes in pages
        ]
        return pa.array(
            [
                "\n".join(node.text for node in nodes if node.text)
                for nodes in content_nodes
            ],
            pa.string(),
        )

    def main_text(self, html: Column | str) -> Column:
        """Extract the text blocks with a content probability above 0.5, in document order, one per line.

        Blocks at exactly 0.5 are excluded. Null or empty pages and pages without content return an empty string.
        Pages are processed in full regardless of length or depth. Rows are independent, so duplicates, empty input
        and extra columns need no special handling.
        """
        return make_text_udf(self._extract, "string", _SLICE_BYTES)(sanitize_text(html))


def sample_pages(
    pages_df: DataFrame, max_pages: int, max_page_bytes: int = 2**18
) -> DataFrame:
    """Sample up to ``max_pages`` training pages by row hash, skipping pages larger than ``max_page_bytes``."""
    valid_df = pages_df.filter(octet_length("html").between(1, max_page_bytes))
    key = xxhash64(*pages_df.columns)
    keys = [
        row[0]
        for row in valid_df.select(key.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .collect()
    ]
    return valid_df.filter(key <= max(keys, default=0)).distinct().limit(max_pages)


def _extract_text_by_markup(page: str) -> str | None:
    nodes = parse_page(page)
    regions = ["outside"] * len(nodes)
    for idx, node in enumerate(nodes):
        region = regions[node.parent]
        if _markup_role(node).startswith("aside"):
            region = "aside"
        elif region == "outside" and node.tag in _MAIN_TAGS:
            region = "article"
        regions[idx] = region
    return (
        "\n".join(
            node.text
            for node, r in zip(nodes, regions, strict=True)
            if node.text and r == "article"
        )
        or None
    )


def label_by_markup(pages_df: DataFrame) -> DataFrame:
    """Label ``pages_df`` (html) with its ``article`` or ``main`` text, excluding asides, or null if there is none."""

    def label_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_text_by_markup, html_batch.to_pylist()), pa.string()
        )

    return pages_df.select(
        "html",
        make_text_udf(label_batch, "string", _SLICE_BYTES)(sanitize_text("html")).alias(
            "text"
        ),
    )


def fit_extractor(examples: Sequence[tuple[str, str]]) -> ExtractionModel:
    """Fit the model to (HTML, main text) pairs. The main text must have one block per line."""
    if not examples:
        raise ValueError(
            "there are no labelled pages to learn from; page_layouts offers some"
        )
    pages = [parse_page(page) for page, _ in examples]
    labels = [
        state
        for nodes, (_, text) in zip(pages, examples, strict=True)
        for state in _label_nodes(nodes, text)
    ]
    names = sorted(
        {
            name
            for nodes in pages
            for _, features in _extract_node_features(nodes)
            for name in features
        }
    )
    feature_ids = {name: idx for idx, name in enumerate(names, 1)}
    edge_weights = np.zeros((len(_EDGE_KINDS), len(STATES), len(STATES)))
    edge_weights[
        :, [BOILERPLATE, BOILERPLATE, CONTENT], [CONTENT, WRAPPER, WRAPPER]
    ] = _IMPOSSIBLE_SCORE
    # Non-prominent children must contribute equally to every parent state. Otherwise, a large number of comments
    # or ads would dominate their container's label.
    fixed = edge_weights == _IMPOSSIBLE_SCORE
    fixed[_SUSPECT, :, BOILERPLATE] = True
    neutral = (_PLAIN_CONTAINER, _PLAIN_PARAGRAPH, _PLAIN_TEXT)
    crf = TreeCRF(np.zeros((len(names) + 1, len(STATES))), edge_weights)
    return ExtractionModel(
        feature_ids,
        fit_crf(
            crf, _build_forest(pages, feature_ids), np.array(labels), fixed, neutral
        ),
    )


def train_extractor(labelled_df: DataFrame, max_pages: int = 500) -> ExtractionModel:
    """Train on up to ``max_pages`` rows of ``labelled_df`` (html, text), skipping rows where either is null."""
    valid_df = labelled_df.select("html", "text").dropna()
    sample_df = sample_pages(
        valid_df.select(sanitize_text("html").alias("html"), "text"), max_pages
    )
    return fit_extractor(sorted(sample_df.collect()))
