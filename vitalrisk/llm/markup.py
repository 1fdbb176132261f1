"""Parse HTML, including malformed markup, into a flat sequence of tags and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tag names, grouped by their role in the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture "
    "q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas embed input object select svg video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = _CONTROL_TAGS | set(
    "aside dialog footer form header menu nav template".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_LEVEL_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure hr li ol p pre ul".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?![\w-])"
    rf"{_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
# Classes such as "has-sidebar" and "tag-social" describe an article and don't indicate boilerplate.
_DESCRIPTIVE_CLASS_RE = re.compile(
    r"(?:^|(?<=[\s_-]))(?:category|has|no|tag|with)[_-]\S*"
)
# Sentinel for a line break within a block. Python treats it as whitespace.
_BREAK_MARKER = "\x1e"
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """An HTML element. `furniture` is true if its tag or attributes indicate boilerplate."""

    name: str
    parent: Element | None
    furniture: bool = False
    main: bool = False


@dataclass
class TextBlock:
    """Text between two block-level tags. Inline tags only affect `link_share` (link density)."""

    element: Element
    text: str
    words: int
    link_share: float

    @property
    def linked(self) -> bool:
        return self.link_share > 0.5

    @property
    def is_menu(self) -> bool:
        """Whether the block has a high link density and is not a paragraph or heading."""
        return self.link_share > 0.75 and self.element.name not in ("p", *HEADING_TAGS)


@dataclass
class Tag:
    element: Element
    closing: bool


def _parse_element(name: str, raw_attrs: str, parent: Element) -> Element:
    element = Element(name, parent, name in _BOILERPLATE_TAGS, name == "main")
    if raw_attrs and name not in ("html", "body", "main"):
        attrs = {
            key: "".join(values)
            for key, *values in _ATTRIBUTE_RE.findall(raw_attrs.lower())
        }
        # Ignore heading ids, since heading and section ids are often generated from their text.
        keys = ("class", "role") if name in HEADING_TAGS else ("class", "id", "role")
        attr_values = _DESCRIPTIVE_CLASS_RE.sub(
            "", " ".join(attrs.get(key, "") for key in keys)
        )
        element.main = attrs.get("role") == "main"
        element.furniture |= (
            not _BOILERPLATE_NAMES.isdisjoint(re.findall("[a-z]+", attr_values))
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))
        )
    return element


class Page:
    """A parsed page, with block-level `elements` (parents first) and `items` in document order.

    Comments, scripts, styles and the title are discarded. Missing end tags are inferred and
    unmatched ones are ignored. Parsing time is linear in the page length.
    """

    def __init__(self, html: str):
        self.elements = [Element("", None)]
        self.items: list[TextBlock | Tag] = []
        self._open = self.elements[:]
        self._open_names = Counter()
        self._parts: list[str] = []
        self._linked_length, self._in_link = 0, False
        # Tag name and nesting depth of the inline element whose text is being skipped.
        self._muted, self._muted_depth = "", 0

        tokens = _MARKUP_RE.split(html.removeprefix("\ufeff"))
        self._text(tokens[0])
        for start in range(1, len(tokens), 5):
            _, slash, name, raw_attrs, text = tokens[start : start + 5]
            if name:
                self._tag(name.lower(), raw_attrs, bool(slash))
            if text:
                self._text(text)
        self._end_block()

    def _text(self, raw_text: str) -> None:
        if not self._muted_depth:
            self._parts.append(_unescape_html(raw_text))
            self._linked_length += self._in_link * len(self._parts[-1].strip())

    def _tag(self, name: str, raw_attrs: str, closing: bool) -> None:
        self_closing = name in _VOID_TAGS or (raw_attrs.endswith("/") and name != "a")
        if (
            name in _INLINE_TAGS
            or name in _CONTROL_TAGS
            or self._inside_control(name, closing)
        ):
            self._inline_tag(name, raw_attrs, closing, self_closing)
        elif not closing:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(name, ())
            while self._open[-1].name == "p" or self._open[-1].name in tags_to_close:
                self._close()
            self.elements.append(_parse_element(name, raw_attrs, self._open[-1]))
            self._open.append(self.elements[-1])
            self._open_names[name] += 1
            self.items.append(Tag(self._open[-1], False))
            if self_closing:
                self._close()
        elif self._open_names[name]:
            self._end_block()
            self._in_link = False
            while self._close() != name:
                pass

    def _inside_control(self, name: str, closing: bool) -> bool:
        in_control = self._muted_depth > 0 and self._muted in _CONTROL_TAGS
        return in_control and not (closing and self._open_names[name])

    def _inline_tag(
        self, name: str, raw_attrs: str, closing: bool, self_closing: bool
    ) -> None:
        if name == "a":
            self._in_link = not closing and "href" in raw_attrs.lower()
        if name == "br":
            self._line_break()
        elif self_closing:
            return
        elif self._muted_depth:
            self._muted_depth += (name == self._muted) * (-1 if closing else 1)
        elif not closing and (raw_attrs or name in _CONTROL_TAGS):
            # Skip the check inside <pre>, where syntax highlighting uses classes such as "comment".
            if (
                not self._open_names["pre"]
                and _parse_element(name, raw_attrs, self._open[-1]).furniture
            ):
                self._muted, self._muted_depth = name, 1

    def _line_break(self) -> None:
        """Treat a single <br> as whitespace and two consecutive ones as the end of the block."""
        if (
            self._parts
            and not self._parts[-1].strip()
            and self._parts[-1] != _BREAK_MARKER
        ):
            self._parts.pop()
        if self._parts[-1:] == [_BREAK_MARKER]:
            self._end_block()
        else:
            self._parts.append(_BREAK_MARKER)

    def _close(self) -> str:
        element = self._open.pop()
        self._open_names[element.name] -= 1
        self.items.append(Tag(element, True))
        return element.name

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            # Estimate the word count from the text length for languages written without spaces.
            count = max(len(words), len(text) // 12)
            self.items.append(
                TextBlock(self._open[-1], text, count, self._linked_length / len(text))
            )
        self._parts, self._linked_length, self._muted_depth = [], 0, 0


def _unescape_html(text: str) -> str:
    """Decode character references, replacing decimal ones of 100 or more digits with U+FFFD."""
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text
