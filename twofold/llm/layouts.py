"""Synthetic training pages for the block classifier, built from corpus text in random layouts.

Crawled pages have no block labels, and training on pages with semantic markup does not generalise
to those without it. Generated pages provide ground-truth article labels regardless of their markup.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

from twofold.llm.html_blocks import ROLE_WORDS, Block, parse_leaf_blocks

# Common phrases for each boilerplate role.
PHRASES = {
    "menu": "Home|News|About us|Contact|Blog|Shop|Log in|Help|Next|Previous|Skip to content",
    "header": "Welcome to our site|Your daily news|Sign in or register|Menu",
    "footer": "© 2020 All rights reserved.|Privacy policy|Terms of use|Copyright ©|Powered by",
    "sidebar": "Related articles|Most read|You may also like|Archives|Categories|Read more",
    "notice": "We use cookies to improve your experience.|Accept all|Please enable JavaScript.",
    "advert": "Advertisement|Sponsored|Buy now and save 20%!|Limited offer, click here",
    "form": "Subscribe to our newsletter|Your email address|Search|Submit|Sign up",
    "social": "Share this|Follow us|Tags:|Print|Posted in",
    "comment": "Comments|3 comments|Leave a reply|Reply|says:|wrote:|2 days ago|Great post!",
    "hidden": "Loading|Close",
}

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_SEMANTIC_TAGS |= {"form": "form", "content": "article"}
_ROLES_BEFORE_ARTICLE = (
    "notice",
    "header",
    "menu",
    "form",
    "advert",
    "sidebar",
    "hidden",
)
_ROLES_WITHIN_ARTICLE = (
    "advert",
    "sidebar",
    "social",
    "form",
    "notice",
    "hidden",
    "menu",
)
_ROLES_AFTER_ARTICLE = (
    "social",
    "advert",
    "comment",
    "form",
    "sidebar",
    "menu",
    "footer",
    "notice",
)
_ARTICLE_MARK = ""
_FALLBACK_TEXT = (
    "Every page of the sample was empty, so this plain sentence stands in for its text."
)


class SyntheticPageGenerator:
    """Generates labelled pages from sample text. Output is deterministic for a given seed."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        text = " ".join([*paragraphs, _FALLBACK_TEXT]).replace(_ARTICLE_MARK, "")
        self._words = html.escape(text).split()
        self._random = random.Random(seed)
        self._marked = 1.0

    def page(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks and their labels (True for article content)."""
        self._marked = self._random.choice([1.0, 1.0, 0.8, 0.5, 0.0])
        before = self._furniture(_ROLES_BEFORE_ARTICLE)
        after = self._furniture(_ROLES_AFTER_ARTICLE)
        wrap_start, wrap_end = (
            self._random.randint(0, len(side)) for side in (before, after)
        )
        inner_html = "".join([*before[wrap_start:], self._article(), *after[:wrap_end]])
        if self._chance(0.5):
            inner_html = self._wrapper(inner_html)
        page = "".join([*before[:wrap_start], inner_html, *after[wrap_end:]])
        if self._chance(0.3):
            page = self._wrapper(page)
        blocks = parse_leaf_blocks(f"<body>{page}" if self._chance(0.9) else page)
        labels = [_ARTICLE_MARK in block.text for block in blocks]
        return [
            b._replace(text=b.text.replace(_ARTICLE_MARK, "")) for b in blocks
        ], labels

    def _article(self) -> str:
        tag = self._random.choice(["p"] * 6 + ["div", ""])
        parts = [
            self._prose(tag)
            for _ in range(self._random.choice([1, 1, 2, 3, 4, 6, 9, 14]))
        ]
        for _ in range(self._random.choice([0, 0, 0, 1, 2])):
            role = self._random.choice(_ROLES_WITHIN_ARTICLE)
            boilerplate = self._region(role, self._filling(role), always_marked=True)
            parts.insert(self._random.randint(0, len(parts)), boilerplate)
        if self._chance(0.15):
            parts = [f"<section>{part}</section>" for part in parts]
        body = "".join(parts)
        if self._chance(0.3):
            body = self._region("content", body)
        if self._chance(0.8):
            title = self._leaf(
                self._random.choice(["h1", "h1", "h1", "h2"]), self._main(1, 14)
            )
            body = (f"<header>{title}</header>" if self._chance(0.1) else title) + body
        if self._chance(0.15):
            role = self._random.choice(["comment", "footer"])
            body += self._region(role, self._filling(role), always_marked=True)
        return (
            "" if self._chance(0.03 * self._marked) else self._region("content", body)
        )

    def _prose(self, leaf_tag: str) -> str:
        paragraph = self._leaf(
            leaf_tag, self._main(1, self._random.choice([8, 40, 90, 90, 300]))
        )
        match self._random.choice(
            ["plain"] * 10 + ["heading"] * 2 + ["list", "quote", "table"]
        ):
            case "heading":
                return (
                    self._leaf(f"h{self._random.randint(2, 6)}", self._main(1, 9))
                    + paragraph
                )
            case "list":
                list_tag, item_tag = self._random.choice(
                    [("ul", "li"), ("ol", "li"), ("dl", "dd")]
                )
                items = (
                    self._leaf(item_tag, self._main(1, 20)) for _ in self._several(2, 5)
                )
                return paragraph + self._leaf(list_tag, "".join(items))
            case "quote":
                tag = self._random.choice(["blockquote", "pre", "figcaption"])
                return paragraph + self._leaf(tag, self._main(3, 50))
            case "table":
                cells = (
                    self._leaf(tag, self._main(1, 4)) * 2 for tag in ("th", "td", "td")
                )
                return paragraph + self._leaf(
                    "table", "".join(f"<tr>{row}" for row in cells)
                )
        return paragraph

    def _furniture(self, roles: Sequence[str]) -> list[str]:
        sample_rate = self._random.choice([0, 0.3, 0.5, 0.5, 0.7])
        sampled_roles = [role for role in roles if self._chance(sample_rate)]
        if self._chance(0.3):
            self._random.shuffle(sampled_roles)
        return [self._region(role, self._filling(role)) for role in sampled_roles]

    def _filling(self, role: str) -> str:
        leaf_tag = self._random.choice(["p", "div", ""])
        title = self._leaf(
            self._random.choice(["h2", "h3", "h4", "div"]), self._say(role, 3)
        )
        match role:
            case "menu" | "social":
                return self._links(role, 2)
            case "sidebar":
                teaser = self._leaf(leaf_tag, self._say(role, 50)) * self._chance(0.5)
                links = self._links(role, 10) * (not teaser or self._chance(0.6))
                return title * self._chance(0.7) + teaser + links
            case "header":
                name = self._leaf(
                    self._random.choice(["h1", "div", "a href"]), self._say(role, 4)
                )
                return name + self._leaf(leaf_tag, self._say(role, 10)) * self._chance(
                    0.5
                )
            case "comment":
                return title * self._chance(0.8) + self._comments(leaf_tag)
            case "form":
                fields = (
                    self._leaf(tag, self._say(role, 8))
                    for tag in (leaf_tag, "label", "button")
                )
                return "".join(field for field in fields if self._chance(0.7))
        text = self._leaf(leaf_tag, self._say(role, self._random.choice([12, 25, 50])))
        return text + self._links(role, 3) * self._chance(0.3)

    def _comments(self, leaf_tag: str) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        class_attr = ' class="comment"' * self._chance(0.7 * self._marked)
        has_author = self._chance(0.8)
        comments = []
        for _ in self._several(1, 5):
            text = self._leaf(leaf_tag, self._text(2, self._random.choice([20, 90])))
            if self._chance(0.2 * self._marked):
                text = f'<div class="content">{text}</div>'
            author = self._leaf("div", self._say("comment", 2)) * has_author
            comments.append(self._leaf(tag + class_attr, author + text))
        return "".join(comments)

    def _links(self, role: str, max_words: int) -> str:
        links = [
            self._leaf("a href", self._say(role, max_words))
            for _ in self._several(1, 7)
        ]
        if self._chance(0.6):
            return self._leaf("ul", "".join(f"<li>{link}" for link in links))
        return self._random.choice([" ", " | ", " · "]).join(links)

    def _region(self, role: str, inner_html: str, always_marked: bool = False) -> str:
        tag = self._random.choice(["div"] * 6 + ["section", "td"])
        if role == "hidden":
            tag += " hidden"
        elif always_marked or self._chance(self._marked):
            tag_with_class = (
                f'{tag} class="{self._random.choice(ROLE_WORDS[role].split())}"'
            )
            tag = (
                _SEMANTIC_TAGS.get(role, tag_with_class)
                if self._chance(0.5)
                else tag_with_class
            )
            if "</" not in inner_html and role != "content" and self._chance(0.3):
                tag = f"p {tag_with_class.partition(' ')[2]}"
        return self._leaf(tag, inner_html)

    def _wrapper(self, inner_html: str) -> str:
        """Wrap the article and nearby boilerplate in a container whose markup may be misleading."""
        tags = [
            "div",
            "div",
            "div",
            "main",
            "main",
            'div id="content"',
            "table",
            "center",
        ]
        return self._leaf(
            self._random.choice([*tags, "form", 'div class="has-sidebar"']), inner_html
        )

    def _main(self, min_words: int, max_words: int) -> str:
        text = _ARTICLE_MARK + self._text(min_words, max_words)
        if max_words > 20 and self._chance(0.2):
            text += f" {self._leaf('a href', self._text(1, 5))} {self._text(1, 12)}"
        return text

    def _say(self, role: str, max_words: int) -> str:
        phrase = self._random.choice(PHRASES[role].split("|"))
        words = self._text(1, max_words)
        return self._random.choice([phrase, words, words, f"{phrase} {words}"])

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        return " ".join(
            self._words[start : start + self._random.randint(min_words, max_words)]
        )

    @staticmethod
    def _leaf(tag: str, inner_html: str) -> str:
        return (
            f"<{tag}>{inner_html}</{tag.split()[0]}>"
            if tag
            else f"{inner_html}<br><br>"
        )

    def _several(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
