"""Parse HTML into a tree of block elements with text nodes as leaves, and extract features for each node."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements, elements whose text is ignored, and void elements (no end tag).
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr"
    " ul".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tag names and class, id or role tokens that suggest article content or boilerplate. The model weights these hints.
ARTICLE_KEYWORDS = frozenset("article content entry main post prose story".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright dialog discussion foot footer form header login masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share"
    " side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
TRUNCATED_TAG_PATTERN = re.compile(r"<(?:[a-zA-Z/!?][^>]*)?\Z")


@dataclass(slots=True)
class Node:
    """An element or text node, listed in document order (parents first). Character counts cover the whole subtree."""

    parent: int
    depth: int
    tag: str
    names: tuple[str, ...] = ()
    text: str = ""
    characters: int = 0
    linked: int = 0
    has_headline: bool = False
    article_marks: int = 0
    in_surroundings: bool = False
    in_masthead: bool = False

    @property
    def in_article(self) -> bool:
        return self.article_marks > 0


def parse_page(html: str | None) -> list[Node]:
    """Parse HTML into nodes, tolerating unclosed and unmatched tags. A truncated trailing tag is dropped."""
    builder = _TreeBuilder()
    head, bracket, tail = (html or "").rpartition(">")
    builder.feed(head + bracket + TRUNCATED_TAG_PATTERN.sub("", tail) + "<hr>")
    builder.end_text()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.characters += node.characters
        parent.linked += node.linked
        parent.has_headline |= node.has_headline
    for node in nodes[1:]:
        parent, (is_article, is_boilerplate) = nodes[node.parent], _keyword_hints(node)
        # A div or form that wraps the whole page is not boilerplate, regardless of its class.
        is_boilerplate &= node.characters < nodes[0].characters or node.tag not in (
            "div",
            "form",
        )
        node.article_marks = parent.article_marks + is_article * (
            1 + node.has_headline + (node.tag == "article")
        )
        node.in_surroundings = (
            parent.in_surroundings or is_boilerplate and not node.has_headline
        )
        node.in_masthead = (
            parent.in_masthead or is_boilerplate and node.has_headline
        ) and not is_article
    return nodes


def node_features(nodes: list[Node]) -> list[list[tuple]]:
    """Extract each node's features: markup, position relative to page landmarks, text length and link density."""
    has_article_text = any(
        node.text and node.in_article and not node.in_surroundings for node in nodes
    )
    content_path = _find_main_content_path(nodes, has_article_text)
    features = []
    for node, position, landmark in zip(
        nodes,
        _positions_relative_to_content(nodes, content_path),
        _landmark_membership(nodes, content_path),
    ):
        region = (
            has_article_text,
            node.in_article,
            node.in_surroundings,
            node.in_masthead,
        )
        node_type = (node.tag, bool(node.text))
        features.append(
            [
                ("kind", node_type),
                ("kind there", node_type, position, node.in_surroundings),
                ("surroundings", node.in_surroundings),
                ("region", region),
                (
                    "landmark",
                    landmark,
                    node.in_surroundings,
                    node.has_headline,
                    position == "around",
                ),
                ("place", region, position, node.has_headline),
                ("size", region, node.characters.bit_length() // 2),
                ("links", region, position, 3 * node.linked // (node.characters + 1)),
                *(("name", name) for name in node.names),
            ]
        )
    return features


def _keyword_hints(node: Node) -> tuple[bool, bool]:
    if node.text or node.tag == "body":
        return False, False
    tokens = (node.tag, *node.names)
    return not ARTICLE_KEYWORDS.isdisjoint(tokens), not BOILERPLATE_KEYWORDS.isdisjoint(
        tokens
    )


def _find_main_content_path(nodes: list[Node], has_article_text: bool) -> list[int]:
    """Return the index of the main content element, followed by those of its ancestors.

    This is the element whose own paragraphs contain the most non-link text, with extra weight for article hints.
    """
    content_scores = [0] * len(nodes)
    for node in nodes:
        if (
            node.text
            and not node.in_surroundings
            and node.in_article == has_article_text
        ):
            parent = nodes[node.parent]
            is_paragraph = parent.depth and parent.characters == node.characters
            weight = (node.characters - node.linked) * (1 + node.article_marks**3)
            content_scores[parent.parent if is_paragraph else node.parent] += weight
    path = [content_scores.index(max(content_scores))]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _landmark_membership(
    nodes: list[Node], content_path: list[int]
) -> list[tuple | None]:
    """For each node, return the article landmark's tag and whether the node is inside it, or None without a landmark.

    The landmark is the nearest element on `content_path` with an article hint, preferring one that has a headline
    or is an <article>.
    """
    landmarks = [index for index in content_path if _keyword_hints(nodes[index])[0]]
    if not landmarks:
        return [None] * len(nodes)
    nearest = max(
        landmarks,
        key=lambda index: nodes[index].has_headline or nodes[index].tag == "article",
    )
    in_landmark = [False] * len(nodes)
    for index, node in enumerate(nodes[nearest:], nearest):
        in_landmark[index] = index == nearest or in_landmark[node.parent]
    return [(nodes[nearest].tag, is_inside) for is_inside in in_landmark]


def _positions_relative_to_content(
    nodes: list[Node], content_path: list[int]
) -> list[str]:
    """Label each node's position relative to the main content element."""
    content_index = content_path[0]
    positions = [""] * len(nodes)
    for index in content_path:
        positions[index] = "inside" if index == content_index else "around"
    for index, node in enumerate(nodes):
        if not positions[index]:
            side = "before" if index < content_index else "after"
            position = (
                f"just {side}" if node.parent == nodes[content_index].parent else side
            )
            positions[index] = (
                position
                if positions[node.parent] == "around"
                else positions[node.parent]
            )
    return positions


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, 0, "page")]
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._unread_tag, self._unread_depth = None, 0

    def handle_starttag(self, tag, attrs):
        if (
            self._unread_depth == 1
            and tag == self._unread_tag
            and (tag == "p" or tag in IMPLIED_END_TAGS)
        ):
            self._unread_depth = 0
        if self._unread_depth:
            self._unread_depth += tag == self._unread_tag
        elif (
            tag in IGNORED_TAGS
            or attrs
            and tag not in VOID_TAGS
            and tag not in ("html", "body")
            and _is_hidden(attrs)
        ):
            self._unread_tag, self._unread_depth = tag, 1
        elif tag in BLOCK_TAGS:
            self.end_text()
            while (
                current_tag := self.nodes[self._open[-1]].tag
            ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            if tag not in VOID_TAGS:
                self._begin(tag, attrs)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag):
        if self._unread_depth:
            self._unread_depth -= tag == self._unread_tag
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self.end_text()
            while self._open_tags[tag] and self._close() != tag:
                pass

    def handle_data(self, data):
        if not self._unread_depth:
            self._pieces.append(data)
            self._linked += self._in_link * len(data)

    def parse_marked_section(self, i, report=1):
        """Parse `<![` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                tag = self.nodes[self._open[-1]].tag
                link_chars = min(self._linked, len(text))
                self.nodes.append(
                    Node(
                        self._open[-1],
                        len(self._open),
                        tag,
                        (),
                        text,
                        len(text),
                        link_chars,
                        tag == "h1",
                    )
                )
            self._pieces, self._linked = [], 0

    def _begin(self, tag: str, attrs: list) -> None:
        attr_text = " ".join(
            value
            for name, value in attrs
            if value and name in ("class", "id", "role", "itemprop")
        )
        names = (
            tuple(
                sorted(
                    {token.lower() for token in NAME_TOKEN_PATTERN.findall(attr_text)}
                )
            )
            if attr_text
            else ()
        )
        self.nodes.append(
            Node(
                self._open[-1],
                len(self._open),
                tag,
                names,
                has_headline=tag in ("h1", "main"),
            )
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag


def _is_hidden(attrs: list) -> bool:
    return any(
        name == "hidden" or name == "style" and DISPLAY_NONE_PATTERN.search(value or "")
        for name, value in attrs
    )
