"""Parse HTML into text lines and classify each line by its markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Line kinds derived from markup, in order: site boilerplate, unmarked text, non-prose text inside
# the marked article, and the article's plain paragraphs and headings.
FURNITURE, UNMARKED, IN_ARTICLE, PROSE = range(4)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
      | [!?][^>]*>?
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | frozenset(
    "p blockquote pre li dt dd td th caption figcaption".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select svg".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body br center details dialog div dl fieldset figure footer form head
    header hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
# Elements that are implicitly closed by a following sibling with the same tag.
_SIBLING_TAGS = frozenset("a li dt dd td th tr option".split())
# Words in a class, id or role that indicate site boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Names like "has-sidebar" describe the layout around the article and do not indicate boilerplate.
_LAYOUT_WORDS = frozenset("has with without no tag category".split())


class Line(NamedTuple):
    text: str
    tag: str
    kind: int


class _Element(NamedTuple):
    tag: str
    block: str = ""
    kind: int = UNMARKED
    in_link: bool = False


def text_lines(html: str) -> list[Line]:
    """Return the text blocks in document order, with entities decoded and whitespace collapsed.

    Scripts, styles and comments are skipped. Unclosed elements are tolerated, and unmatched end
    tags are ignored. Outside an article, link-only lines are classified as boilerplate.
    """
    lines, fragments, has_plain_text = [], [], False
    stack, open_tags = [_Element("")], Counter()

    def flush_line() -> None:
        nonlocal has_plain_text
        if fragments and (text := " ".join("".join(fragments).split())):
            is_menu = (
                container.kind == UNMARKED
                and not has_plain_text
                and container.block != "h1"
            )
            lines.append(
                Line(text, container.block, FURNITURE if is_menu else container.kind)
            )
        fragments.clear()
        has_plain_text = False

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            open_tags[closed_tag := stack.pop().tag] -= 1
            if closed_tag == tag:
                return

    parts, container = _MARKUP_PATTERN.split(html) + [None] * 4, stack[0]
    for text, is_end_tag, tag, raw_attrs in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        # Omit the text of inline boilerplate, such as a button, from the enclosing line.
        if text and (stack[-1].kind != FURNITURE or container.kind == FURNITURE):
            fragments.append(text := unescape(text))
            has_plain_text |= not stack[-1].in_link and any(map(str.isalnum, text))
        if not tag:
            continue
        tag = tag.lower()
        if is_block := tag in _BLOCK_TAGS:
            flush_line()
            if tag != "br":
                close_element("p")
        if is_end_tag or tag in _SIBLING_TAGS and stack[-1].tag == tag:
            close_element(tag)
        if (
            not is_end_tag
            and tag not in _VOID_TAGS
            and not (tag == "svg" and raw_attrs[-1:] == "/")
        ):
            stack.append(_open_element(tag, raw_attrs, stack))
            open_tags[tag] += 1
        if is_block:
            container = stack[-1]
        elif container.kind == FURNITURE and stack[-1].kind != FURNITURE:
            flush_line()
            container = stack[-1]
    flush_line()
    return lines


def _open_element(tag: str, raw_attrs: str, stack: list[_Element]) -> _Element:
    parent = stack[-1]
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    kind = parent.kind
    if tag in _HEADINGS and parent.tag == "header" and stack[-2].kind >= IN_ARTICLE:
        kind = PROSE
    elif tag == "main" or attrs.get("role") == "main":
        kind = IN_ARTICLE
    elif (
        kind == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or attrs
        and _is_boilerplate(tag, attrs)
    ):
        kind = FURNITURE
    elif tag == "article" or attrs.get("itemprop") == "articleBody":
        kind = PROSE
    elif kind == PROSE and tag in _BLOCK_TAGS and (tag == "div" or "class" in attrs):
        kind = IN_ARTICLE
    block = tag if tag in _BLOCK_TAGS else parent.block
    return _Element(tag, block, kind, parent.in_link or tag == "a" and "href" in attrs)


def _is_boilerplate(tag: str, attrs: dict[str, str]) -> bool:
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    # Skip heading ids (derived from their text) and html/body attributes (describe the whole page).
    keys = () if tag in ("html", "body") else ("class", "role", "id")
    names = " ".join(
        attrs.get(key, "") for key in keys if key != "id" or tag not in _HEADINGS
    )
    for name in names.split():
        words = {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
        if words & _BOILERPLATE_WORDS and not words & _LAYOUT_WORDS:
            return True
    return False
