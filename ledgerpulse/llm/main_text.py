"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Article content has many characters per tag and little link text. Each node gets a density score
and a density sum over its children. The node with the largest sum is the main content node. The
minimum density on its path to the body is the threshold that all other content must meet.

Nodes marked as boilerplate are excluded from their parent's sum and from the output, unless the
sums show that they contain the article. A weak name hint alone never removes a dense block.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerpulse.llm.page_tree import (
    HEADING_TAGS,
    PROSE_TAGS,
    BoilerplateSignal,
    Node,
    parse_page,
)
from ledgerpulse.llm.runtime import apply_text_udf

# Without this floor, long and short text runs score almost the same on pages with very few links.
MIN_PAGE_LINK_SHARE = 0.1
# A block with multiple links is treated as a menu if at least this fraction of it is link text.
MENU_LINK_SHARE = 0.7
# A boilerplate block is treated as the article if its density sum exceeds the rest by this factor.
OVERRIDE_FACTOR = 4
# A block outside the main content node is content if it reaches this fraction of that node's sum.
CONTINUATION_SHARE = 0.5


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, weighted to penalise link text and link tags."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    link_penalty = node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    log_base = math.log(link_penalty + page_link_ratio * node.chars + math.e)
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.link_tags, 1)
    )
    return node.chars / n_tags * math.log(inverse_link_ratio, log_base)


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


class ScoredPage:
    """A page with per-node `density` and `sums`, a main content node (`heart`) and a `threshold`."""

    def __init__(self, html: str):
        self.nodes = nodes = parse_page(html)
        self.body = nodes[0]
        link_ratio = max(
            self.body.link_chars / max(self.body.chars, 1), MIN_PAGE_LINK_SHARE
        )
        self.density = {node: composite_density(node, link_ratio) for node in nodes}
        self.sums = dict.fromkeys(nodes, 0.0)
        for node in nodes[1:]:
            if node.mark < BoilerplateSignal.NAMED:
                self.sums[node.parent] += self.density[node]
        self.heart = self._below_wrappers(self._largest_sum())
        self.threshold = min(map(self.density.get, _path_to_body(self.heart)))

    def content(self) -> list[Node]:
        """Return the article's nodes in document order."""
        path = list(_path_to_body(self.heart))
        # Expand a paragraph or list to its enclosing block.
        container = next(
            node for node in path if node.tag not in PROSE_TAGS or node.tag == "td"
        )
        child_on_path = {
            child.parent: child for child in path[path.index(container) : -1]
        }
        on_path = set(path)
        selected = {container}
        searched = set(child_on_path)
        for node in self.nodes:
            parent = node.parent
            if parent in selected:
                if node in on_path or self._stays(node):
                    selected.add(node)
            elif (
                parent in searched
                and node not in on_path
                and node.mark < BoilerplateSignal.NAMED
            ):
                if parent in child_on_path and self._continues(
                    child_on_path[parent], node
                ):
                    selected.add(node)
                elif not node.mark and self._is_dense(node):
                    (
                        selected if self._is_large(node) and node.runs > 1 else searched
                    ).add(node)
        return [node for node in self.nodes if node in selected]

    def _within(self, min_signal: BoilerplateSignal) -> set[Node]:
        boilerplate: set[Node] = set()
        for node in self.nodes:
            if node.mark >= min_signal or node.parent in boilerplate:
                boilerplate.add(node)
        return boilerplate

    def _best(self, nodes: Iterable[Node]) -> Node:
        return max(nodes, key=self.sums.get, default=self.body)

    def _largest_sum(self) -> Node:
        """Return the top node by density sum. Boilerplate qualifies only if no h1 is outside it."""
        boilerplate = self._within(BoilerplateSignal.NAMED)
        candidates = [
            node
            for node in reversed(self.nodes)
            if node.tag and node not in boilerplate
        ]
        best = (
            self._best(candidates) if any(map(self.sums.get, candidates)) else self.body
        )
        if any(node.tag == "h1" for node in candidates):
            return best
        overridable = boilerplate - self._within(BoilerplateSignal.DECLARED)
        override = self._best(
            node
            for node in reversed(self.nodes)
            if node in overridable and node.runs > 1
        )
        return (
            override
            if self.sums[override] > OVERRIDE_FACTOR * self.sums[best]
            else best
        )

    def _below_wrappers(self, node: Node) -> Node:
        """Descend past wrappers, which can outscore a short article due to sibling fragments."""
        while not any(
            child.tag in ("", "p") and not child.mark for child in node.children
        ):
            blocks = (
                child
                for child in node.children
                if child.tag not in PROSE_TAGS and child.runs > 1
            )
            best_child = self._best(
                child for child in blocks if child.mark < BoilerplateSignal.NAMED
            )
            is_large = self.sums[best_child] >= CONTINUATION_SHARE * self.sums[node]
            if best_child is self.body or not (
                is_large or best_child.has_title and node is self.body
            ):
                break
            node = best_child
        return node

    def _is_dense(self, node: Node) -> bool:
        return self.density[node] >= self.threshold

    def _is_large(self, node: Node) -> bool:
        return self.sums[node] >= CONTINUATION_SHARE * self.sums[self.heart]

    def _stays(self, node: Node) -> bool:
        """Return whether to keep a content node's child. Suspected boilerplate must be dense."""
        is_menu = node.link_tags > 1 and node.link_chars >= MENU_LINK_SHARE * node.chars
        is_suspect = node.mark or is_menu and node.tag not in ("", "p", *HEADING_TAGS)
        return node.mark < BoilerplateSignal.NAMED and (
            not is_suspect or self._is_dense(node)
        )

    def _continues(self, node: Node, sibling: Node) -> bool:
        """Return whether `sibling` is the title or a continuation of the content in `node`."""
        if node.parent.in_article:
            return self._stays(sibling)
        if sibling.has_title:
            return not node.has_title and (
                node.parent is not self.body or sibling.tag == "h1"
            )
        is_prose = (
            sibling.tag in PROSE_TAGS - {"td", "tr"} and node.parent is not self.body
        )
        same_markup = (sibling.tag, sibling.classes) == (node.tag, node.classes)
        is_series = same_markup and (bool(node.classes) or node.tag == "section")
        has_paragraphs = (
            any(child.tag == "p" for child in sibling.children) and not sibling.mark
        )
        is_candidate = (
            is_prose or is_series or has_paragraphs and self._is_large(sibling)
        )
        return (
            is_candidate
            and self._is_dense(sibling)
            or is_prose
            and sibling.tag in HEADING_TAGS
        )


def main_text(html: str) -> str:
    """Return a page's article text in document order, with whitespace collapsed to single spaces."""
    return " ".join(node.text for node in ScoredPage(html).content() if node.text)


def _extract_batch(pages: pa.Array) -> list[str]:
    return list(map(main_text, pages.to_pylist()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the article from each row's full `html`, with entities decoded.

    The text is empty if the page is null, empty or has no article. Malformed HTML is parsed on a
    best-effort basis. Rows are processed independently, regardless of other columns or duplicates.
    An existing `text` column is overwritten, and empty input produces empty output.
    """
    return pages.withColumn("text", apply_text_udf(_extract_batch, "string", "html"))
