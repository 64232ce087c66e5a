"""Heuristic roles and hints for HTML tags and attributes, used as node classifier features."""

from __future__ import annotations

import re

# Block elements grouped by role. As in a browser, any other element is inline. A "fragment" is the
# text of an inline element that has markup hints, and so may not belong to its enclosing block.
ROLES = {
    "box": "address center details div fieldset hgroup hr legend search section summary",
    "text": "",
    "fragment": "",
    "paragraph": "blockquote p pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "caption figcaption figure table tbody td tfoot th thead tr",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "aside dialog footer menu nav",
    "form": "form",
}
ROLE = {name: index for index, name in enumerate(ROLES)}
TAG_TO_ROLE = {tag: ROLE[name] for name, tags in ROLES.items() for tag in tags.split()}

# Inline elements that never annotate a text span: they are empty or wrap the whole page.
IGNORED_TAGS = frozenset(
    "area base body br col embed head html img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset({"button", "input", "label"})
# Elements whose content is never rendered as page text.
NON_RENDERED_TAGS = (
    "audio canvas iframe noembed noscript script select style svg template textarea title video"
).split()
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class names, ids and ARIA roles, grouped by hint.
HINT_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination topbar",
    "frame": "banner bottom contentinfo copyright foot footer legal masthead",
    "header": "head header hero top",
    "side": "aside complementary more popular rail recommended related side sidebar teaser widget",
    "promotion": "ad ads adsbygoogle advert advertisement promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay popup",
    "widget": "byline login meta newsletter search share sharing signup social subscribe tags",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "hidden": "hidden",
}
# A keyword only sets "vague" when the name does not describe the element itself: a utility class
# ("border-top"), a state ("has-sidebar") or a heading slug ("side-effects"). "anchor" flags an id
# with unrecognized tokens, and "everyday" an id of common words, which may be a hint or an anchor.
_AMBIGUOUS_HINTS = ("vague", "anchor", "everyday")
HINT_BITS = {
    name: 1 << index
    for index, name in enumerate([*HINT_KEYWORDS, "control", *_AMBIGUOUS_HINTS])
}
BOILERPLATE_HINTS = HINT_BITS.keys() - {"content", "header", *_AMBIGUOUS_HINTS}

# Keywords that are also common words, neutral layout tokens, and state modifiers.
_COMMON_WORD_TOKENS = frozenset(
    "alert bottom consent dialog discussion foot head hero hidden legal meta more notice popular"
    " rail reply responses search share sharing side social tags top".split()
)
_LAYOUT_TOKENS = frozenset(
    "area articles bar block box btn button buttons col column container form global icons inline"
    " inner item items label left link links list outer page panel posts primary right secondary"
    " section site slot stories unit visually wrap wrapper".split()
)
_STATE_TOKENS = frozenset(
    "active category enabled free has is no open tag with without".split()
)
_TOKEN_TO_HINT = {
    token: HINT_BITS[name]
    for name, tokens in HINT_KEYWORDS.items()
    for token in tokens.split()
}

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def element_hints(tag: str, attributes: str) -> int:
    """Return the :data:`HINT_BITS` bitmask for a start tag."""
    hints = (
        _name_hints(tag) if "-" in tag else HINT_BITS["control"] * (tag in CONTROL_TAGS)
    )
    for key, raw_value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), raw_value.strip("\"'")
        if key == "id" and TAG_TO_ROLE.get(tag) in (ROLE["title"], ROLE["heading"]):
            continue
        if key in ("class", "id", "role", "itemprop"):
            for name in value.split():
                hints |= _name_hints(name, is_id=key == "id")
        elif key == "hidden" or key == "style" and _INVISIBLE.search(value):
            hints |= HINT_BITS["hidden"]
    return hints


def _name_hints(name: str, is_id: bool = False) -> int:
    tokens = {token.lower() for token in _TOKEN.findall(name)}
    all_known = _LAYOUT_TOKENS.issuperset(tokens - _TOKEN_TO_HINT.keys())
    hints = HINT_BITS["anchor"] * (is_id and not all_known)
    hints |= HINT_BITS["everyday"] * (is_id and tokens <= _COMMON_WORD_TOKENS)
    for token in tokens & _TOKEN_TO_HINT.keys():
        if all_known or not (
            is_id or token in _COMMON_WORD_TOKENS or tokens & _STATE_TOKENS
        ):
            hints |= _TOKEN_TO_HINT[token]
        elif _TOKEN_TO_HINT[token] != HINT_BITS["content"]:
            hints |= HINT_BITS["vague"]
    return hints
