"""Tokenize HTML into a flat sequence of tags and text runs, each annotated with its structural context."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from typing import NamedTuple

BOILERPLATE = "furniture"
PARAGRAPH_WORDS = 10

# HTML elements grouped by layout role. Any other element is treated as a container.
_TAGS_BY_ROLE = {
    "inline": "abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small"
    " source span strike strong sub sup time tt u var wbr",
    "link": "a",
    "prose": "blockquote br figcaption figure h1 h2 h3 h4 h5 h6 hr p pre",
    "list": "caption dd dl dt li ol table tbody td tfoot th thead tr ul",
    "article": "article main",
    BOILERPLATE: "aside button dialog footer form header input label menu nav select svg",
}
ROLE_BY_TAG = {
    name: role for role, names in _TAGS_BY_ROLE.items() for name in names.split()
}

# Void elements, and elements with an optional end tag mapped to the start tags that implicitly close them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = "article aside blockquote div dl figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section"
_IMPLICITLY_CLOSED_BY = {
    "p": frozenset(f"{_BLOCK_TAGS} table td th tr ul".split()),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_LABELS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe"
    " widget".split()
)
# Class names with these prefixes describe the element's content or state rather than its layout role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_LABEL_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# English, German, French and Spanish headings that mark a container as boilerplate when they appear at its start.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*+(?:(?:reader )?comments?|responses|replies|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories)?|most (?:read|popular)|advertisement"
    r"|kommentare?|anzeige|commentaires?|publicité|comentarios?|publicidad)[\W\d]*+",
    re.IGNORECASE,
)
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")

# Every alternative also accepts end of input, so malformed markup is parsed in a single pass.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <[!?][^>]*>?
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class TokenContext(NamedTuple):
    """The context a token inherits from its ancestor elements.

    ``role`` is the role of the nearest non-inline ancestor. ``article`` is the id of the innermost article or main
    element, or 0 if there is none. ``box`` is the token index at which the innermost container or table cell starts.
    """

    role: str = "container"
    article: int = 0
    box: int = 0


class Token(NamedTuple):
    """A tag, with its element's name, or a run of decoded text. An element's content has a greater depth than its tags."""

    tag: str
    text: str
    n_words: int
    depth: int
    role: str
    article: int
    box: int
    attributes: str = ""

    @property
    def body_words(self) -> int:
        return 0 if self.role in ("link", BOILERPLATE) else self.n_words


def tokenize(page: str) -> list[Token]:
    """Split a page into tags and text runs, skipping scripts, styles, comments and tags inside boilerplate.

    Some sites wrap the whole page in a form, or in an element such as ``content-sidebar-wrap``. If no article-like
    content is found, the page is parsed again with the ancestors of its last ``h1`` treated as containers.
    """
    parser = _HtmlParser().read(page)
    if any(
        token.role in ("article", "prose") or token.body_words >= PARAGRAPH_WORDS
        for token in parser.tokens
    ):
        return parser.tokens
    reparsed = _HtmlParser(parser.around_headline()).read(page).tokens
    return (
        reparsed
        if any(token.body_words >= PARAGRAPH_WORDS for token in reparsed)
        else parser.tokens
    )


def iter_ancestors(tokens: list[Token], index: int) -> Iterator[tuple[Token, range]]:
    """Yield the start tag and content range of each ancestor of a token, innermost first."""
    start, stop = index, index + 1
    for depth in range(tokens[index].depth, 1, -1):
        while start and tokens[start - 1].depth >= depth:
            start -= 1
        while stop < len(tokens) and tokens[stop].depth >= depth:
            stop += 1
        yield tokens[start - 1], range(start, stop)


def to_plain_text(tokens: list[Token]) -> str:
    """Concatenate the non-boilerplate text, separating blocks with spaces and collapsing whitespace."""
    parts = []
    for token in tokens:
        if token.tag and ROLE_BY_TAG.get(token.tag) not in ("inline", "link"):
            parts.append(" ")
        elif token.role != BOILERPLATE:
            parts.append(token.text)
    return " ".join("".join(parts).split())


class _Element(NamedTuple):
    name: str
    role: str
    inside: TokenContext
    number: int


class _HtmlParser:
    """HTML parser that tracks a stack of open elements and tolerates missing or unmatched end tags.

    Elements get sequential ids as they open. ``wrappers`` holds the ids of content wrappers that would otherwise
    be misclassified as boilerplate.
    """

    def __init__(self, wrappers: Container[int] = ()) -> None:
        self.tokens: list[Token] = []
        self._wrappers = wrappers
        self._parents = [0]
        self._headline = 0
        self._open = [_Element("", "container", TokenContext(), 0)]
        self._n_open = Counter()

    def read(self, page: str) -> _HtmlParser:
        position = 0
        for match in _MARKUP.finditer(page):
            self._text(page[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._end(match["name"].lower())
            elif match["name"]:
                self._start(match["name"].lower(), match["attributes"])
        self._text(page[position:])
        return self

    def around_headline(self) -> set[int]:
        ancestor_ids, element_id = set(), self._headline
        while element_id := self._parents[element_id]:
            ancestor_ids.add(element_id)
        return ancestor_ids

    def _text(self, source: str) -> None:
        if source:
            decoded = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", source))
                if "&" in source
                else source
            )
            if self._open[-1].name in _SUBHEADINGS and _BOILERPLATE_HEADING.fullmatch(
                decoded
            ):
                self._give_up_container()
            self.tokens.append(
                Token(
                    "",
                    decoded,
                    len(decoded.split()),
                    len(self._open),
                    *self._open[-1].inside,
                )
            )

    def _give_up_container(self) -> None:
        """Mark the current heading's parent container as boilerplate if it has no words before the heading."""
        name, _, context, _ = self._open[-2]
        preceding_word_counts = (
            self.tokens[i].n_words
            for i in reversed(range(context.box, len(self.tokens)))
        )
        if (
            name in ("div", "section")
            and context.role != BOILERPLATE
            and not any(preceding_word_counts)
        ):
            self._open[-2:] = [
                element._replace(inside=context._replace(role=BOILERPLATE))
                for element in self._open[-2:]
            ]

    def _start(self, name: str, attributes: str) -> None:
        while name in _IMPLICITLY_CLOSED_BY.get(self._open[-1].name, ()):
            self._pop()
        parent_context = self._open[-1].inside
        element_id = len(self._parents)
        self._parents.append(self._open[-1].number)
        role = self._role(
            name, attributes, parent_context, element_id in self._wrappers
        )
        self._tag(name, role, attributes)
        if (
            name in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        if name == "h1":
            self._headline = element_id
        if role == "article":
            context = TokenContext("container", element_id, len(self.tokens))
        elif role == "container" or name == "td":
            context = TokenContext(role, parent_context.article, len(self.tokens))
        else:
            context = (
                parent_context
                if role == "inline"
                else TokenContext(role, parent_context.article, parent_context.box)
            )
        self._open.append(_Element(name, role, context, element_id))
        self._n_open[name] += 1

    def _end(self, name: str) -> None:
        if self._n_open[name]:
            while self._pop() != name:
                pass
        elif name in ("p", "br"):
            self._text(" ")

    def _pop(self) -> str:
        element = self._open.pop()
        self._n_open[element.name] -= 1
        self._tag(element.name, element.role)
        return element.name

    def _tag(self, name: str, role: str, attributes: str = "") -> None:
        context = self._open[-1].inside
        if context.role != BOILERPLATE or role != BOILERPLATE:
            self.tokens.append(
                Token(
                    name,
                    "",
                    0,
                    len(self._open),
                    role,
                    context.article,
                    context.box,
                    attributes,
                )
            )

    @staticmethod
    def _role(
        name: str, attributes: str, parent_context: TokenContext, is_wrapper: bool
    ) -> str:
        if name in ("html", "body", "main"):
            return ROLE_BY_TAG.get(name, "container")
        if (
            parent_context.role == BOILERPLATE
            or attributes
            and _is_boilerplate(name, attributes, parent_context, is_wrapper)
        ):
            return BOILERPLATE
        if name == "header" and parent_context.article or name == "form" and is_wrapper:
            return "container"
        return ROLE_BY_TAG.get(name, "container")


def _is_boilerplate(
    tag: str, attributes: str, parent_context: TokenContext, is_wrapper: bool
) -> bool:
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            return True
        # Ignore subheading ids, which usually repeat the heading text rather than describe the layout.
        if not is_wrapper and (
            name in ("class", "role") or name == "id" and tag not in _SUBHEADINGS
        ):
            labels = [
                label
                for label in value.strip("\"'").split()
                if not label.lower().startswith(_MODIFIER_PREFIXES)
            ]
            parts = {
                part.lower()
                for label in labels
                for part in (label, *_LABEL_PART.findall(label))
            }
            if (
                not _BOILERPLATE_LABELS.isdisjoint(parts)
                or "header" in parts
                and not parent_context.article
            ):
                return True
    return False
