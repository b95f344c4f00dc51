"""A lenient parser that turns HTML, even if malformed, into a tree of block elements."""

import re
from dataclasses import dataclass, field
from html import unescape

# Matches a comment, a raw text element, a tag, or a declaration.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Block elements are grouped into prose, layout, and boilerplate (never part of an article).
# Any other tag is stripped and its content is merged into the surrounding text.
PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption".split()
)
PROSE_TAGS |= set("address caption thead tfoot th details summary hgroup".split())
LAYOUT_TAGS = set("div section article main center table tbody tr td".split())
BOILERPLATE_TAGS = set(
    "nav header footer aside form menu dialog button select svg template".split()
)
BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS

# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?:^|\s)(?!(?:has|with|no|tag|category)[-_])(?:\S*[-_])?
    (?:nav|navbar|navigation|menu|breadcrumbs?|pagination|masthead|site-header|topbar|banner
    |footer|contentinfo|sidebar|complementary|widget|related|share|social|newsletter|subscribe
    |notice|cookies?|consent|popup|modal|ads?|advert\w*|sponsor\w*|promo\w*|comments?|replies)
    (?=$|[\s_-])""",
    re.VERBOSE,
)

# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
MAX_DEPTH = 128


@dataclass(slots=True, eq=False)
class Node:
    """A block element. ``text`` precedes its children; later text is stored in untagged children."""

    tag: str
    label: str
    furniture: bool = False
    text: str = ""
    linked: bool = False
    children: list["Node"] = field(default_factory=list)


def parse(html: str) -> Node:
    """Parse HTML and return the block tree's root, decoding entities and collapsing whitespace."""
    builder = _TreeBuilder()
    tokens = MARKUP.split(html)
    builder.write(tokens[0])
    for closing_slash, tag, attributes, text in zip(
        *(tokens[offset::5] for offset in range(2, 6))
    ):
        if tag:
            builder.read_tag(tag.lower(), bool(closing_slash), attributes)
        if text:
            builder.write(text)
    builder.end_block()
    return builder.path[0]


class _TreeBuilder:
    def __init__(self):
        self.path = [Node("body", "body")]
        self.open = dict.fromkeys(BLOCK_TAGS, 0)
        self.run: list[str] = []
        self.in_link, self.all_linked = False, True

    def write(self, text: str) -> None:
        self.run.append(unescape(text))
        self.all_linked = self.all_linked and (self.in_link or not text.strip())

    def read_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not is_end_tag
        elif tag in ("br", "hr"):
            self.run.append(" ")
        elif tag in BLOCK_TAGS:
            self.end_block()
            if is_end_tag:
                self.in_link = False
                while self.open[tag] and self._close() != tag:
                    pass
            elif tag != "svg" or not attributes.endswith("/"):
                self._start(tag, attributes)

    def end_block(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            node = self.path[-1]
            if node.text or node.children or len(self.path) > MAX_DEPTH:
                self._attach(node := Node("", ""))
            node.text, node.linked = text, self.all_linked
        self.run, self.all_linked = [], True

    def _start(self, tag: str, attributes: str) -> None:
        tags_to_close = (
            ()
            if tag in ("button", "select", "svg")
            else ("p", *IMPLIED_END_TAGS.get(tag, ()))
        )
        while self.path[-1].tag in tags_to_close:
            self._close()
        node = Node(
            tag,
            tag,
            tag in BOILERPLATE_TAGS and not (tag == "header" and self.open["article"]),
        )
        if attributes:
            pairs = ATTRIBUTE.findall(attributes.lower())
            attrs = {key: value.strip("\"'") for key, value in pairs}
            names = " ".join(
                attrs.get(key, "") for key in ("class", "id", "role")
            ).split()
            node.label = ".".join(
                [tag, *(re.sub(r"\d+", "", name) for name in names[:1])]
            )
            node.furniture |= "hidden" in attrs or bool(
                BOILERPLATE_NAME_PATTERN.search(" ".join(names))
            )
            node.furniture |= "header" in names and not self.open["article"]
        if tag == "main" or (
            tag == "h1" and (self.open["article"] or self.open["form"])
        ):
            # Ancestors of the main content must not be marked as boilerplate by class name alone.
            for ancestor in self.path[:MAX_DEPTH]:
                ancestor.furniture &= ancestor.tag in BOILERPLATE_TAGS - {"form"}
        self._attach(node)
        self.path.append(node)
        self.open[tag] += 1

    def _attach(self, node: Node) -> None:
        node.furniture |= len(self.path) > MAX_DEPTH and self.path[-1].furniture
        self.path[min(len(self.path), MAX_DEPTH) - 1].children.append(node)

    def _close(self) -> str:
        tag = self.path.pop().tag
        self.open[tag] -= 1
        return tag
