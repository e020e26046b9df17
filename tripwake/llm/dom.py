"""Parse HTML into a tree of block elements, with runs of inline text as leaf nodes."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
# Block elements for text content and for page layout. All other elements are inline.
FLOW_TAGS = frozenset(
    """#text address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup
    legend li ol p pre summary th ul""".split()
)
LAYOUT_TAGS = frozenset(
    """article aside center dialog div fieldset footer form header main menu nav section table
    tbody td tfoot thead tr""".split()
)
# Elements whose content is not visible text: raw text (unparsed) and ignored (parsed) elements.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DIGITS_PATTERN = re.compile(r"\d+")


@dataclass(slots=True, eq=False)
class Node:
    """A block element or text node.

    `names` holds the element's class, id and role values with digits removed. `linked` is the
    number of characters inside links.
    """

    tag: str
    names: str = ""
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    parsed = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(parsed[name] for name in ("class", "id", "role") if name in parsed)
    hidden = "hidden" in parsed or _HIDDEN_STYLE_PATTERN.search(
        parsed.get("style", "").lower()
    )
    return _DIGITS_PATTERN.sub("", names), bool(hidden)


def parse(html: str) -> Node:
    """Parse any string as HTML, tolerating missing or unmatched end tags and any nesting depth."""
    root = Node("body")
    # Parallel stacks of open tags and the nodes that receive their content.
    open_tags, open_nodes = ["#root"], [root]
    text_buffer, link_chars, in_link = [], 0, False

    def flush_text() -> None:
        nonlocal link_chars
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            open_nodes[-1].children.append(
                Node(TEXT_TAG, text=text, linked=min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars = 0

    parts = _MARKUP_PATTERN.split(html) + [None] * 4
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and open_nodes[-1]:
            text_buffer.append(unescape(text))
            link_chars += len(text) * in_link
        if not tag:
            continue
        tag = tag.lower()
        is_block = tag in FLOW_TAGS or tag in LAYOUT_TAGS
        if open_nodes[-1] and (is_block or tag in ("br", "hr")):
            flush_text()
        if tag == "a":
            in_link = not slash and "href" in attributes.lower()
        if slash:
            in_link = in_link and not is_block
            if tag == open_tags[-1] or tag in open_tags:
                while open_tags.pop() != tag:
                    pass
                del open_nodes[len(open_tags) :]
        elif tag not in _VOID_TAGS and tag not in ("html", "body"):
            while is_block and open_tags[-1] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                del open_tags[-1], open_nodes[-1]
            should_parse = attributes and (
                is_block or "hidden" in attributes or "none" in attributes
            )
            names, hidden = (
                _parse_attributes(attributes) if should_parse else ("", False)
            )
            if hidden or tag in _IGNORED_TAGS or not open_nodes[-1]:
                if not attributes.endswith("/"):
                    open_tags.append(tag)
                    open_nodes.append(None)
            elif is_block:
                open_tags.append(tag)
                open_nodes.append(_child(open_nodes[-1], tag, names))
    open_nodes[-1] = next(node for node in reversed(open_nodes) if node)
    flush_text()
    return root


def _child(parent: Node, tag: str, names: str) -> Node:
    parent.children.append(Node(tag, names))
    return parent.children[-1]
