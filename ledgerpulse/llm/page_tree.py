"""Parse a web page into a tree of block elements, tolerating malformed HTML."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text content elements, as opposed to layout elements.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure "
    "figcaption".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "div section article main header footer nav aside menu form fieldset address details summary "
    "dialog hgroup center".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video select textarea "
    "button".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags, ARIA roles and class or id words that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog "
    "alert".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead topbar footer "
    "copyright sidebar aside widget related share sharing social cookie cookies consent gdpr "
    "notice banner popup modal newsletter subscribe ad ads advert adverts advertisement promo "
    "sponsor sponsored comment comments reply replies".split()
)
# Class or id words that describe a block's position, owner or layout rather than its content.
_LAYOUT_WORDS = frozenset(
    "site page main primary secondary global top bottom left right inner outer inline user reader "
    "post posts article articles entry area bar block body box button buttons container form item "
    "items link links list message panel section signup slot text thread unit wrap wrapper".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class BoilerplateSignal(IntEnum):
    """How strongly the markup indicates that a block is boilerplate."""

    NONE = 0
    # A class or id partially matches, as in "post has-comments".
    HINTED = 1
    # A class or id fully matches, as in "comment-list", or the block is a form or lies outside the
    # main content.
    NAMED = 2
    # The tag or ARIA role matches.
    DECLARED = 3


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a run of text and inline elements if `tag` is empty."""

    tag: str
    parent: "Node | None" = field(default=None, repr=False)
    classes: str = ""
    mark: BoilerplateSignal = BoilerplateSignal.NONE
    in_article: bool = False
    children: list["Node"] = field(default_factory=list, repr=False)
    text: str = ""
    # Totals over the subtree.
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    runs: int = 0
    has_title: bool = False


def parse_page(html: str) -> list[Node]:
    """Return the visible nodes in document order, starting with the body."""
    parser = _PageParser()
    # Outside of XML a marked section is a comment, but some parser versions reject it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_run()
    for node in reversed(parser.nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.link_tags += node.link_tags
        parent.runs += node.runs
        parent.has_title |= node.has_title
    _apply_main_landmark(parser.nodes)
    return parser.nodes


def _apply_main_landmark(nodes: list[Node]) -> None:
    """Clear the boilerplate signal on the page's main element or titled article and its ancestors.

    If that landmark has a title, also mark the siblings of those nodes as boilerplate.
    """
    landmarks = [
        n for n in nodes if n.tag == "main" or n.tag == "article" and n.has_title
    ]
    node = max(
        (n for n in landmarks if n.runs > 1), key=lambda n: n.chars, default=nodes[0]
    )
    landmark_has_title = node.has_title
    while node.parent:
        for sibling in node.parent.children if landmark_has_title else ():
            sibling.mark = max(sibling.mark, BoilerplateSignal.NAMED)
        node.mark, node = BoilerplateSignal.NONE, node.parent


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body")]
        # Stack of open elements, each with the block that receives its text, or None if hidden.
        self._open: list[tuple[str, Node | None]] = [("body", self.nodes[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = self._link_tags = self._inline_tags = 0
        # Depth of the outermost open inline element that is marked as boilerplate.
        self._named_from: int | None = None
        self._has_prose = False
        self._run_parent = self.nodes[0]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _VOID_TAGS:
            self._inline_tags += tag not in ("base", "link", "meta") and bool(
                self._open[-1][1]
            )
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in _BLOCK_TAGS:
            self._close_implied(("p",), ("button", "template", "noscript", "object"))
            self._close_implied(*_IMPLICIT_CLOSE_RULES.get(tag, ((), ())))
        attributes = {name: value or "" for name, value in attrs}
        block = self._open[-1][1]
        signal = self._mark(tag, attributes)
        if block is None or tag in _IGNORED_TAGS or _is_hidden(attributes):
            block = None
        elif tag in _BLOCK_TAGS:
            self.end_run()
            node_tag = "main" if attributes.get("role") == "main" else tag
            in_article = block.in_article or tag == "article"
            block = self._add(
                Node(node_tag, block, attributes.get("class", ""), signal, in_article)
            )
            block.has_title = tag == "h1"
        else:
            self._inline_tags += 1
            self._link_tags += tag == "a"
            is_boilerplate = signal >= BoilerplateSignal.NAMED and not self._depth(
                "pre", "code", "h1"
            )
            if is_boilerplate and self._named_from is None:
                self._named_from = len(self._open)
        name = "h1" if tag in HEADING_TAGS else tag
        self._depths[name].append(len(self._open))
        self._open.append((name, block))

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth("h1" if tag in HEADING_TAGS else tag)
        if tag in _BLOCK_TAGS or tag == "br":
            self.handle_data(" ")
        # The end tag of a misnested inline element must not close the blocks within it.
        if depth and (
            tag in _BLOCK_TAGS or self._open[depth][1] in (None, self._open[-1][1])
        ):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        block = self._open[-1][1]
        if block is not None:
            self._run_parent = block
            self._parts.append(data)
            self._has_prose |= self._named_from is None and not data.isspace()
            if self._depths["a"]:
                self._link_chars += len(data.strip())

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a node.

        The run is marked as boilerplate only if all its text is inside inline boilerplate elements,
        so inline markup never splits a sentence.
        """
        if text := " ".join("".join(self._parts).split()):
            run = self._add(
                Node("", self._run_parent, text=text, chars=len(text), runs=1)
            )
            run.mark = (
                BoilerplateSignal.NONE if self._has_prose else BoilerplateSignal.NAMED
            )
            run.link_chars = min(self._link_chars, len(text))
            run.link_tags = max(self._link_tags, self._link_chars > 0)
            run.tags = max(self._inline_tags, run.link_tags)
        self._parts, self._has_prose = [], False
        self._link_chars = self._link_tags = self._inline_tags = 0

    def _add(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node

    def _depth(self, *tags: str) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_implied(self, tags: tuple, scope_tags: tuple) -> None:
        if tags and (depth := self._depth(*tags)) and depth > self._depth(*scope_tags):
            self._close(depth)

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, block = self._open.pop()
            self._depths[tag].pop()
            if tag in _BLOCK_TAGS and block is not None:
                self.end_run()
        if self._named_from is not None and depth <= self._named_from:
            self._named_from = None

    def _mark(self, tag: str, attributes: dict[str, str]) -> BoilerplateSignal:
        # A header inside an article is exempt because it holds the article's title.
        exempt_name = "header" if self._depths["article"] else ""
        roles = attributes.get("role", "").lower().split()
        if (
            tag in _BOILERPLATE_TAGS
            and tag != exempt_name
            or not _BOILERPLATE_ROLES.isdisjoint(roles)
        ):
            return BoilerplateSignal.DECLARED
        # Ignore heading ids, which are generated from the heading text.
        names = attributes.get("class", ""), (
            "" if tag in HEADING_TAGS else attributes.get("id", "")
        )
        return (
            BoilerplateSignal.NAMED
            if tag == "form"
            else _signal_from_names(" ".join(names), exempt_name)
        )


@lru_cache(4096)
def _signal_from_names(names: str, excused: str) -> BoilerplateSignal:
    signal = BoilerplateSignal.NONE
    for name in names.split():
        words = (
            set(map(str.lower, _NAME_WORD.findall(name))) - _LAYOUT_WORDS - {excused}
        )
        if words & _BOILERPLATE_WORDS:
            signal = max(
                signal,
                (
                    BoilerplateSignal.NAMED
                    if words <= _BOILERPLATE_WORDS
                    else BoilerplateSignal.HINTED
                ),
            )
    return signal


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
