"""Parse HTML into text blocks annotated with their markup context.

The parser tolerates unclosed tags and truncated pages.
"""

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements grouped by layout role, following the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset figure footer form header hgroup html "
    "main menu nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr legend li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_STRUCTURAL_TAGS = _BLOCK_TAGS | _NON_CONTENT_TAGS
# Only these tags affect the context when they have no attributes.
_CONTEXT_TAGS = _CONTAINER_TAGS | _NON_CONTENT_TAGS | {"h1"}
# Keywords in a class, id or role that indicate a non-content element.
_NON_CONTENT_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_LAYOUT_MODIFIER = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")
_MAX_CACHED_ATTRIBUTE_CHARS = 200


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements. An element ID of 0 means none.

    `shape` hashes the DOM path, so containers reached through the same tags and classes share it.
    `furniture` marks non-content text such as navigation and ads.
    """

    container: int = 0
    shape: int = 0
    article: int = 0
    main: int = 0
    furniture: bool = False
    wrapped: bool = False
    link: bool = False
    title: bool = False


class TextBlock(NamedTuple):
    """Text between block-level tags. `is_links` marks non-title blocks that are mostly links."""

    text: str
    context: ElementContext
    is_links: bool


def parse_text_blocks(html: str) -> list[TextBlock]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed."""
    blocks, fragments = [], []
    stack = [("", ElementContext())]
    depths_by_tag = defaultdict(list)

    def close_element(tag: str) -> None:
        if depths_by_tag[tag]:
            depth = depths_by_tag[tag][-1]
            # Closing a dangling inline element must not close the containers nested inside it.
            if (
                tag in _STRUCTURAL_TAGS
                or stack[depth][1].container == stack[-1][1].container
            ):
                while len(stack) > depth:
                    depths_by_tag[stack.pop()[0]].pop()

    tokens = _MARKUP.split(html)
    for i in range(0, len(tokens), 5):
        if tokens[i]:
            fragments.append((unescape(tokens[i]), stack[-1][1]))
        closing_slash, tag, attributes = tokens[i + 2 : i + 5] or ("/", "html", "")
        if not tag:
            continue
        tag = tag.lower()
        if fragments and tag in _BLOCK_TAGS:
            blocks += _build_block(fragments)
            fragments = []
        if tag == "br":
            fragments.append((" ", stack[-1][1]))
        elif closing_slash:
            close_element(tag)
        elif tag not in _VOID_TAGS and not (
            "/" in attributes and _SELF_CLOSING.search(attributes)
        ):
            if tag in _BLOCK_TAGS and depths_by_tag["p"]:
                close_element("p")
            if tag == "a" or tag == stack[-1][0] in ("li", "dd", "dt", "td", "th"):
                close_element(tag)
            depths_by_tag[tag].append(len(stack))
            stack.append(
                (tag, _build_child_context(stack[-1][1], tag, attributes, i + 1))
            )
    titled_article_ids = {
        block.context.article for block in blocks if block.context.title
    }
    return [
        (
            block._replace(context=block.context._replace(furniture=True))
            if block.context.wrapped and block.context.article not in titled_article_ids
            else block
        )
        for block in blocks
    ]


def _build_block(fragments: list[tuple[str, ElementContext]]) -> list[TextBlock]:
    """Merge fragments into one block, or return an empty list if they are blank.

    Non-content fragments are dropped when they appear inline with other text.
    """
    texts, contexts = zip(*fragments)
    if contexts.count(context := contexts[0]) == len(fragments):
        text = " ".join("".join(texts).split())
        return (
            [TextBlock(text, context, context.link and not context.title)]
            if text
            else []
        )
    content = [fragment for fragment in fragments if not fragment[1].furniture]
    content = content if any(text.strip() for text, _ in content) else fragments
    if not (words := "".join(text for text, _ in content).split()):
        return []
    context = next(context for text, context in content if text.strip())
    n_link_chars = sum(
        len("".join(text.split())) for text, context in content if context.link
    )
    is_links = (
        n_link_chars > 0
        and not context.title
        and 2 * n_link_chars > sum(map(len, words))
    )
    return [TextBlock(" ".join(words), context, is_links)]


def _build_child_context(
    parent: ElementContext, tag: str, attributes: str, element_id: int
) -> ElementContext:
    if not attributes and tag not in _CONTEXT_TAGS:
        return parent
    parse_hints = (
        _cached_attribute_hints
        if len(attributes) <= _MAX_CACHED_ATTRIBUTE_CHARS
        else _parse_attribute_hints
    )
    keywords, is_hidden = (
        parse_hints(attributes) if attributes else (frozenset(), False)
    )
    is_main = tag == "main" or "role:main" in keywords
    is_container = tag in _CONTAINER_TAGS
    is_header = (tag == "header" or "header" in keywords) and not (
        parent.article or parent.main
    )
    has_non_content_hint = tag not in ("html", "body") and (
        is_header or bool(keywords & _NON_CONTENT_KEYWORDS)
    )
    # A form or a misleadingly named element may wrap the whole page. A main element inside it
    # still counts as content, as does an article that is later found to have a title.
    is_wrapped = tag == "article" and parent.furniture
    is_non_content = (
        (parent.furniture and not is_wrapped)
        or tag in _NON_CONTENT_TAGS
        or has_non_content_hint
    )
    return ElementContext(
        container=element_id if is_container else parent.container,
        shape=hash((parent.shape, tag, keywords)) if is_container else parent.shape,
        article=(
            element_id
            if tag == "article"
            else parent.article or element_id * ("articlebody" in keywords)
        ),
        main=parent.main or element_id * is_main,
        furniture=not is_main and (is_non_content or is_hidden),
        wrapped=not is_main and (parent.wrapped or is_wrapped),
        link=parent.link or (tag == "a" and "href" in attributes.lower()),
        title=parent.title or tag == "h1",
    )


def _parse_attribute_hints(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, id, role and itemprop keywords, and whether it is hidden."""
    parsed = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    tokens = " ".join(
        parsed.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    keyword_text = " ".join(
        token for token in tokens if not _LAYOUT_MODIFIER.search(token)
    )
    keywords = frozenset(
        [*re.findall("[a-z0-9]+", keyword_text), f"role:{parsed.get('role')}"]
    )
    return keywords, "hidden" in parsed or "display:none" in parsed.get(
        "style", ""
    ).replace(" ", "")


@lru_cache(2**14)
def _cached_attribute_hints(attributes: str) -> tuple[frozenset[str], bool]:
    """Cache `_parse_attribute_hints`, since most attributes repeat across a site's pages."""
    return _parse_attribute_hints(attributes)
