"""Synthetic training pages with ground-truth main text.

Crawled pages are unlabeled, so these pages fill common site components with placeholder words, in
random layouts and three markup styles: semantic tags, descriptive class names, or neither. The
features never use the words themselves, so the placeholder text need not be a real language.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

# The tags and class names that sites commonly use for each page component.
PAGE_COMPONENTS = {
    "menu": ("nav", "nav menu main-nav navbar breadcrumbs top-menu pagination"),
    "masthead": ("header", "header site-header masthead top banner"),
    "footer": ("footer", "footer site-footer bottom legal"),
    "sidebar": ("aside", "sidebar side rail widget-area content-sidebar"),
    "related": (
        "aside nav",
        "related related-posts more-stories recommended share tags",
    ),
    "notice": ("dialog aside", "cookie-notice consent alert modal notice-text"),
    "advert": ("aside", "ad ads advert promo sponsored-content article-ad"),
    "form": ("form", "newsletter search subscribe login"),
    "comments": ("", "comments comment-list discussion responses post-comments"),
    "comment": ("article li", "comment reply comment-body"),
    "byline": ("footer", "byline post-meta entry-meta"),
    "heading": ("header", "entry-header article-head hero"),
    "article": (
        "article article main",
        "article post entry story content main-content",
    ),
    "body": ("section", "article-body entry-content post-text prose"),
    "column": ("main", "main content primary container"),
    "wrapper": ("", "page wrapper container row layout has-sidebar"),
}

# Classes that contain a boilerplate keyword but can appear on any element.
UTILITY_CLASSES = "pad-top sticky-bottom no-ads with-comments overflow-hidden tag-social u-side".split()
# Classes that only weakly identify an element as boilerplate.
OBSCURE_CLASSES = "js-share-thing x-notice-1 more-from-us my-search".split()
# IDs derived from article headings.
ANCHOR_IDS = "history methods first-steps legal-status top-speed cookie-recipes".split()
ANCHOR_IDS += ["discussion", "sharing"]
# Inline elements within a paragraph: first boilerplate, then those that only style its content.
INLINE_BOILERPLATE_TAGS = (
    'span class="ad"',
    'ins class="adsbygoogle"',
    'a class="promo"',
    "button",
    "span hidden",
)
INLINE_BOILERPLATE_TAGS += (
    'small style="display:none"',
    "x-advert",
    'a class="share"',
    'i class="subscribe"',
)
INLINE_STYLE_TAGS = (
    'span class="pad-top"',
    'a class="no-ads"',
    'b class="top"',
    "x-term",
    "x-side-note",
)


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``n_pages`` pairs of HTML and main text, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(rng.choices("aeioubdlmnrst", k=rng.randint(2, 9))) for _ in range(5000)
    ]
    for _ in range(n_pages):
        builder = _PageBuilder(rng, vocabulary)
        yield builder.compose(), "\n".join(builder.main_text)


class _PageBuilder:
    """Builds one synthetic page, recording each article text block in ``main_text``."""

    def __init__(self, rng: random.Random, vocabulary: list[str]) -> None:
        self.main_text: list[str] = []
        self._chance, self._words = rng, vocabulary
        self._habit = rng.choice(["semantic", "semantic", "named", "anonymous"])
        self._typical_words = rng.choice([3, 10, 30, 30, 60])
        self._paragraph_tag = rng.choice(["p"] * 8 + ["div", ""])
        self._variety = rng.choice([0, 0.15, 0.15, 0.8])
        self._styling = rng.choice([0, 0, 0.15, 0.5])

    def compose(self) -> str:
        if self._happens(0.05):
            return self._some(0.5, self._title) + self._body()
        article = self._some(0.96, self._article)
        column = self._some(0.15, self._menu, self._advert) + article
        column += self._some(
            0.25, self._related, self._advert, self._form, self._comments
        )
        columns = [self._maybe_part("column", column), self._some(0.5, self._sidebar)]
        self._chance.shuffle(columns)
        middle = self._maybe_part("wrapper", "".join(columns))
        if self._happens(0.08):
            rows = self._links(1), "<td>".join(columns), self._blurb(12)
            return f"<table><tr><td>{'<tr><td>'.join(rows[: self._chance.randint(2, 3)])}</table>"
        top = self._some(0.65, self._masthead, self._menu)
        top += self._some(0.3, self._notice, self._advert)
        bottom = self._some(
            0.15, self._related, self._comments, self._advert, self._notice
        )
        page = self._maybe_part(
            "wrapper", top + middle + bottom + self._some(0.85, self._footer)
        )
        return f"<form>{page}</form>" if self._happens(0.02) else page

    def _article(self) -> str:
        title = self._some(0.85, self._title) + self._some(0.15, self._byline)
        header = self._part("heading", title) if self._happens(0.2) else title
        wrap_body = self._happens(0.35)
        body = self._part("body", self._body()) if wrap_body else self._body()
        extras = self._some(
            0.08, self._related, self._byline, self._form, self._comments
        )
        container = "wrapper" if wrap_body and self._happens(0.3) else "article"
        return self._part(container, header + body + extras)

    def _title(self) -> str:
        return self._content("h1" if self._happens(0.9) else "h2", 7)

    def _body(self) -> str:
        def build_blocks() -> str:
            return "".join(self._block() for _ in range(self._count(5, 40)))

        def build_section() -> str:
            anchor = (
                f" id={self._chance.choice(ANCHOR_IDS)}"
                if self._happens(anchor_prob)
                else ""
            )
            return f"<{tag}{anchor}{self._style()}>{self._content('h2', 5)}{build_blocks()}</{tag}>"

        if self._happens(0.75):
            return build_blocks()
        tag = self._chance.choice(["section", "div"])
        anchor_prob = self._chance.choice([0, 0.5, 1])
        return (
            self._some(0.5, build_blocks)
            + self._repeat(2, build_section)
            + self._some(0.2, build_blocks)
        )

    def _block(self) -> str:
        def build_row() -> str:
            return f"<tr>{self._repeat(2, lambda: self._content('td', 5))}</tr>"

        container_tag = self._chance.choice(["blockquote", "section", "div"])
        block_builders = [
            lambda: self._content(self._chance.choice(["h2", "h3"]), 5),
            lambda: self._content("pre", 20),
            lambda: f"<{container_tag}>{self._content('p', 20)}</{container_tag}>",
            lambda: self._content(container_tag, 20),
            lambda: f"<ul>{self._repeat(2, lambda: self._content('li', 10))}</ul>",
            lambda: f"<table>{self._repeat(1, build_row)}</table>",
            lambda: f"<figure><img>{self._content('figcaption', 8)}</figure>",
        ]
        if self._happens(self._variety):
            block = self._chance.choice(block_builders)()
        else:
            block = self._content(self._paragraph_tag, self._typical_words)
        boilerplate_builders = (
            self._advert,
            self._related,
            self._hidden,
            self._notice,
            self._form,
        )
        return block + self._some(0.015, *boilerplate_builders, self._foreign_paragraph)

    def _foreign_paragraph(self) -> str:
        _, names = PAGE_COMPONENTS[
            self._chance.choice(["footer", "notice", "advert", "byline", "related"])
        ]
        return f'<p class="{self._chance.choice(names.split())}">{self._text(15)}</p>'

    def _content(self, tag: str, typical_words: int) -> str:
        words = self._text(typical_words).split()
        self.main_text.append(" ".join(words))
        if self._happens(0.3):
            inline_tag = self._chance.choice(
                INLINE_STYLE_TAGS if self._happens(self._styling) else "aabi"
            )
            first = self._chance.randrange(len(words))
            last = min(first + 2, len(words) - 1)
            if self._happens(0.25):
                first, last = 0, -1
            words[first] = f"<{inline_tag}>{words[first]}"
            words[last] += f"</{inline_tag.split()[0]}>"
        if self._happens(0.04):
            boilerplate_tag = self._chance.choice(INLINE_BOILERPLATE_TAGS)
            boilerplate = (
                f"<{boilerplate_tag}>{self._text(4)}</{boilerplate_tag.split()[0]}>"
            )
            words.insert(self._chance.randint(0, len(words)), boilerplate)
        text = " ".join(words)
        return f"<{tag}{self._style()}>{text}</{tag}>" if tag else f"{text}<br><br>"

    def _menu(self) -> str:
        return self._part("menu", self._links(1))

    def _masthead(self) -> str:
        site_name_template = self._chance.choice(
            ["<a>{}</a>", "<h1><a>{}</a></h1>", "<h2>{}</h2>", "<div>{}</div>"]
        )
        if self._habit != "anonymous" and self._happens(0.2):
            site_name_template = "<h1>{}</h1>"
        extras = self._some(0.35, lambda: self._blurb(8), self._menu, self._form)
        return self._part("masthead", site_name_template.format(self._text(2)) + extras)

    def _footer(self) -> str:
        notes = self._blurb(12) + self._some(
            0.4, lambda: self._links(2), lambda: self._blurb(25)
        )
        return self._part("footer", notes)

    def _sidebar(self) -> str:
        widgets = self._some(
            0.4, self._related, self._advert, self._form, lambda: self._blurb(30)
        )
        return self._part(
            "sidebar", self._some(0.5, self._label) + (widgets or self._links(3))
        )

    def _related(self) -> str:
        tag = "article" if self._habit == "semantic" else "div"

        def build_teaser() -> str:
            return (
                f"<{tag}><h3><a>{self._text(6)}</a></h3><p>{self._text(15)}</p></{tag}>"
            )

        entries = (
            self._repeat(3, build_teaser) if self._happens(0.25) else self._links(5)
        )
        return self._part("related", self._some(0.5, self._label) + entries)

    def _notice(self) -> str:
        button_template = self._chance.choice(["<button>{}</button>", "<a>{}</a>", ""])
        return self._part(
            "notice", self._blurb(20) + button_template.format(self._text(1))
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            f"<a>{self._text(8)}</a>" if self._happens(0.4) else self._blurb(10),
        )

    def _form(self) -> str:
        fields = (
            f"<label>{self._text(2)}</label><input><button>{self._text(1)}</button>"
        )
        return self._part(
            "form", self._some(0.4, self._label, lambda: self._blurb(12)) + fields
        )

    def _comments(self) -> str:
        author_template = self._chance.choice(
            ["<b>{}</b>", "<a>{}</a>", "<div><a>{}</a></div>", "<h4>{}</h4>", ""]
        )

        def build_comment() -> str:
            body = f"<p>{self._text(30)}</p>"
            return (
                self._part("comment", author_template.format(self._text(2)) + body)
                if wrap_comments
                else body
            )

        wrap_comments = self._habit == "anonymous" or self._happens(0.8)
        thread = self._some(0.7, self._label) + self._repeat(3, build_comment)
        return self._part("comments", thread + self._some(0.3, self._form))

    def _byline(self) -> str:
        return self._part(
            "byline",
            f"{self._text(1)} <a>{self._text(2)}</a> <time>{self._text(2)}</time>",
        )

    def _hidden(self) -> str:
        return f"<div hidden>{self._blurb(15)}</div>"

    def _links(self, typical_words: int) -> str:
        item_template, list_template = self._chance.choice(
            [("<li>{}</li>", "<ul>{}</ul>")] * 3
            + [("{} | ", "{}"), ("<p>{}</p>", "{}")]
        )
        return list_template.format(
            self._repeat(
                4, lambda: item_template.format(f"<a>{self._text(typical_words)}</a>")
            )
        )

    def _label(self) -> str:
        return f"<h3>{self._text(2)}</h3>"

    def _blurb(self, typical_words: int) -> str:
        return self._chance.choice(["<p>{}</p>", "{} "]).format(
            self._text(typical_words)
        )

    def _part(self, component: str, inner_html: str) -> str:
        tags, names = (options.split() for options in PAGE_COMPONENTS[component])
        if self._habit == "anonymous":
            return f"<div{self._style()}>{inner_html}</div>"
        is_semantic = tags and self._habit == "semantic" and self._happens(0.8)
        tag = self._chance.choice(tags) if is_semantic else "div"
        name = (
            self._chance.choice(names)
            if self._happens(0.95 if tag == "div" else 0.3)
            else ""
        )
        if component in ("related", "notice", "form", "sidebar") and self._happens(
            0.05
        ):
            name = self._chance.choice(OBSCURE_CLASSES)
        if name and "<" not in inner_html and self._happens(0.5):
            tag = self._chance.choice(["p", "span"])
        attribute = f" id={name}" if name and self._happens(0.2) else f' class="{name}"'
        return f"<{tag}{attribute}{self._style()}>{inner_html}</{tag}>"

    def _style(self) -> str:
        return (
            f" class={self._chance.choice(UTILITY_CLASSES)}"
            if self._happens(self._styling)
            else ""
        )

    def _maybe_part(self, component: str, inner_html: str) -> str:
        return self._part(component, inner_html) if self._happens(0.45) else inner_html

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._happens(probability))

    def _repeat(self, typical_count: int, build: Callable[[], str]) -> str:
        return "".join(build() for _ in range(self._count(typical_count, 10)))

    def _text(self, typical_words: int) -> str:
        n_words = self._count(typical_words, 8 * typical_words)
        return " ".join(self._chance.choices(self._words, k=n_words))

    def _count(self, typical_count: int, max_count: int) -> int:
        return min(
            max_count,
            max(1, round(typical_count * self._chance.lognormvariate(0, 0.9))),
        )

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability
