"""Main content extraction from web pages using composite text density (Sun, Song and Liao, "DOM based content
extraction via text density", 2011).

Article content has a high character-to-tag ratio and little link text. Density is computed for every node, and the node
with the highest sum of child densities is selected as the main container. The minimum density on the path from that
node to the body is the threshold for additional content blocks. Notices and user comments are as dense as article text,
so elements marked up as boilerplate are removed first.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame

from orderloom.llm.markup import HEADING_TAGS, INLINE_TAGS, Node, parse_html
from orderloom.llm.texts import to_utf8_bytes, map_rows_in_arrow

# Boilerplate is identified by tag, ARIA role, or a keyword in the class or id attribute.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Text flow elements contribute to their container's score but are never selected as content roots.
_FLOW_TAGS = (
    INLINE_TAGS
    | HEADING_TAGS
    | frozenset("blockquote dd dl dt figcaption figure li ol p pre ul".split())
)

_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Modifiers such as has-sidebar describe an element's context or topic, not its role.
_MODIFIER_RE = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Score multiplier for <article>, <main> and the direct parent of an <h1>.
_SEMANTIC_CONTENT_WEIGHT = 3
# An additional content block must match the main container's markup or reach this fraction of its score.
_MIN_PART_SHARE = 0.5
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7


@dataclass(slots=True)
class NodeStats:
    """A node's subtree counts, composite text ``density`` and sum of child densities."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    headlines: int = 0
    children: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main content, excluding menus, notices, ads and comments.

    Character references are decoded, runs of ASCII whitespace are collapsed, and blocks are joined with a single
    space in document order. Ties between containers go to the first one.

    Null or empty pages and pages without main content yield an empty string. Plain text is treated as main content.
    Pages are parsed in full regardless of length or depth, and rows are processed independently, including duplicates.
    An existing ``text`` column is overwritten. Empty input returns an empty DataFrame.
    """
    return map_rows_in_arrow(
        pages,
        lambda html: (extract_page_text(html.decode(errors="replace")),),
        "text string",
        to_utf8_bytes(html_col),
    )


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = parse_html(html.removeprefix("\ufeff"))
    node_stats = measure(nodes, _remove_boilerplate(nodes))
    roots, threshold = _select_article_roots(nodes, node_stats)

    def is_menu(index: int) -> bool:
        stats = node_stats[index]
        is_link_heavy = (
            stats.links >= _MENU_LINKS
            and stats.link_chars >= _MENU_LINK_SHARE * stats.chars
        )
        return (
            is_link_heavy
            and stats.density <= threshold
            and nodes[index].tag not in INLINE_TAGS | {"p"}
        )

    content_nodes = (
        nodes[i]
        for root in roots
        for i in _walk_subtree(nodes, root, lambda i: i not in node_stats or is_menu(i))
    )
    blocks = groupby(
        (node for node in content_nodes if not node.tag), attrgetter("block")
    )
    return _collapse_whitespace(
        " ".join("".join(node.text for node in text_nodes) for _, text_nodes in blocks)
    )


def measure(nodes: list[Node], indices: list[int]) -> dict[int, NodeStats]:
    """Compute statistics for the nodes at ``indices``, in document order. Text nodes also count as children."""
    node_stats = {index: NodeStats() for index in indices}
    for index in reversed(indices[1:]):
        node, stats = nodes[index], node_stats[index]
        is_link = node.tag == "a" and "href" in node.text.lower()
        if not node.tag:
            stats.chars = len(_collapse_whitespace(node.text))
        elif is_link:
            stats.link_chars = stats.chars
        parent = node_stats[node.parent]
        parent.chars += stats.chars
        parent.link_chars += stats.link_chars
        parent.tags += stats.tags + bool(node.tag)
        parent.links += stats.links + is_link
        parent.headlines += stats.headlines + (node.tag == "h1")
        parent.children += stats.chars > 0
    page_link_ratio = node_stats[0].link_chars / max(node_stats[0].chars, 1)
    for index, stats in node_stats.items():
        stats.density = compute_composite_density(stats, page_link_ratio)
        if index:
            node_stats[nodes[index].parent].density_sum += stats.density
    return node_stats


def compute_composite_density(stats: NodeStats, page_link_ratio: float) -> float:
    """Compute characters per tag, with a penalty for links that grows with the page's overall link ratio."""
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    links = max(stats.links, 1)
    link_chars = max(stats.link_chars, 1)
    non_link_chars = max(stats.chars - stats.link_chars, 1)
    log_base = math.log(
        stats.chars / non_link_chars * link_chars
        + page_link_ratio * stats.chars
        + math.e
    )
    return (
        stats.chars / tags * math.log(stats.chars / link_chars * tags / links, log_base)
    )


def _select_article_roots(
    nodes: list[Node], node_stats: dict[int, NodeStats]
) -> tuple[list[int], float]:
    """Return the root indices of the article's subtrees in document order, and the page's density threshold."""
    h1_parents = {
        nodes[index].parent for index in node_stats if nodes[index].tag == "h1"
    } - {0}
    scores = {
        index: stats.density_sum
        * (
            _SEMANTIC_CONTENT_WEIGHT
            if index in h1_parents or _is_semantic_content(nodes[index])
            else 1
        )
        for index, stats in node_stats.items()
        if nodes[index].tag and nodes[index].tag not in _FLOW_TAGS
    }
    path = [max(scores, key=scores.get)]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    threshold = min(node_stats[index].density for index in path)
    if enclosing_articles := [index for index in path if nodes[index].tag == "article"]:
        return enclosing_articles[:1], threshold

    # After boilerplate removal the body can be as dense as the article, so half the article would miss the threshold.
    min_density = min(threshold, measure(nodes, list(range(len(nodes))))[0].density)
    best_node = nodes[path[0]]
    ancestors = set(path[1:])
    roots = []

    def should_skip(index: int) -> bool:
        return (
            index not in scores
            or node_stats[index].density < min_density
            or (roots and index < nodes[roots[-1]].end)
        )

    for index in _walk_subtree(
        nodes, 0, lambda index: index not in ancestors and should_skip(index)
    ):
        node, stats = nodes[index], node_stats[index]
        has_same_markup = (node.tag, node.text) == (best_node.tag, best_node.text) and (
            node.text or node.tag == "section"
        )
        is_dense = (
            stats.children > 1
            and stats.density_sum >= _MIN_PART_SHARE * scores[path[0]]
        )
        if index not in ancestors and (
            node is best_node or has_same_markup or is_dense
        ):
            roots.append(index)
    return _with_headline(nodes, node_stats, path, roots), threshold


def _with_headline(
    nodes: list[Node],
    node_stats: dict[int, NodeStats],
    path: list[int],
    roots: list[int],
) -> list[int]:
    """Expand ``roots`` to the headline's container if it adds little text and at most half of that is link text.

    The headline and lead paragraph often sit just outside the selected content.
    """
    container = next(
        (index for index in path[:-1] if node_stats[index].headlines), path[0]
    )
    nested_roots = {root for root in roots if container <= root < nodes[container].end}
    selected_chars = sum(node_stats[root].chars for root in nested_roots)
    added_link_chars = node_stats[container].link_chars - sum(
        node_stats[root].link_chars for root in nested_roots
    )
    return (
        sorted(set(roots) - nested_roots | {container})
        if 2 * added_link_chars
        <= node_stats[container].chars - selected_chars
        <= selected_chars
        else roots
    )


def _remove_boilerplate(nodes: list[Node]) -> list[int]:
    """Return the indices of nodes outside boilerplate subtrees.

    Some sites wrap the whole page in a form or a misnamed container, so page wrappers are preserved.
    """
    char_counts, main_counts, h1_counts = ([0] * len(nodes) for _ in range(3))
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        char_counts[node.parent] += (
            char_counts[index] if node.tag else len(node.text.strip())
        )
        main_counts[index] += node.tag == "main"
        main_counts[node.parent] += main_counts[index]
        h1_counts[node.parent] += h1_counts[index] + (node.tag == "h1")
    in_article = [False] * len(nodes)

    def should_drop(index: int) -> bool:
        node = nodes[index]
        if not index or not node.tag:
            return False
        in_article[index] = (
            in_article[node.parent] or nodes[node.parent].tag == "article"
        )
        wraps_page = main_counts[index] or (
            h1_counts[index]
            and 2 * char_counts[index] > char_counts[0]
            and node.tag != "header"
        )
        allow_header = in_article[index] or (
            h1_counts[index] and _is_semantic_content(nodes[node.parent])
        )
        # Treat a nested <article> as a user comment.
        return not wraps_page and (
            (in_article[index] and node.tag == "article")
            or _is_boilerplate(node, allow_header)
        )

    return list(_walk_subtree(nodes, 0, should_drop))


def _is_boilerplate(element: Node, allow_header: bool) -> bool:
    """Check whether an element is hidden or marked as boilerplate. ``allow_header`` exempts the article's header."""
    markers = {element.tag} & _BOILERPLATE_TAGS
    if element.text:
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_RE.findall(element.text)
        }
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if (
            is_hidden
            or _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
            or attributes.get("role") in _BOILERPLATE_ROLES
        ):
            return True
        # Skip inline tags and headings: syntax highlighters emit "comment" spans, and heading ids are text slugs.
        if element.tag not in INLINE_TAGS and element.tag not in HEADING_TAGS:
            names = _MODIFIER_RE.sub(
                "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            markers |= _BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _NAME_WORD_RE.findall(names))
            )
    return bool(markers - {"header"} if allow_header else markers)


def _is_semantic_content(element: Node) -> bool:
    return element.tag in ("article", "main")


def _walk_subtree(
    nodes: list[Node], root: int, should_skip: Callable[[int], bool]
) -> Iterator[int]:
    """Yield a subtree's node indices in document order, pruning branches where ``should_skip`` is true."""
    index = root
    while index < nodes[root].end:
        if should_skip(index):
            index = nodes[index].end
        else:
            yield index
            index += 1


def _collapse_whitespace(text: str) -> str:
    return b" ".join(text.encode().split()).decode()
