"""Generate synthetic pages with known main text to train the starter labeller.

Layouts vary as real sites do: containers are semantic tags, ``div`` elements with a class or plain
ones, and boilerplate appears both around and inside the article. Main text and boilerplate share
the same filler words, so the labeller learns from structure and stock phrases and generalises
across languages.
"""

from collections.abc import Iterator
from random import Random

from revtide.llm.extraction.labeller import BLOCK_SEPARATOR

# Maps each page component to its semantic tags and common class names.
PAGE_COMPONENTS = {
    "article": (
        "article article main",
        "article article-body content entry-content main post story",
    ),
    "menu": (
        "nav nav menu",
        "breadcrumb breadcrumbs menu nav navbar navigation pagination tags toc",
    ),
    "header": ("header", "banner header logo masthead site-header top-bar topbar"),
    "footer": ("footer", "bottom contentinfo copyright foot footer legal site-footer"),
    "sidebar": (
        "aside",
        "complementary popular recommended related share side sidebar social widget",
    ),
    "notice": (
        "dialog noscript",
        "alert consent cookie cookies disclaimer gdpr modal notice popup",
    ),
    "advert": ("", "ad ad ads advert advertisement promo sponsor sponsored"),
    "form": ("form", "form login newsletter search signup subscribe"),
    "comments": (
        "",
        "comment comments comments discussion disqus replies reply responses",
    ),
}
WRAPPER_NAMES = """
    body box col container grid inner item layout page row site text wrap wrapper
""".split()
STOCK_PHRASES = {
    "menu": ("Home", "About us", "Contact", "News", "Next page", "Skip to content"),
    "header": ("Welcome to our site", "Sign in", "Log in or register"),
    "footer": (
        "© All rights reserved.",
        "Privacy policy · Terms of use",
        "Copyright ©",
        "Powered by",
    ),
    "sidebar": (
        "Related articles",
        "Most read",
        "Share this",
        "Follow us",
        "Read more",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept all cookies",
        "Enable JavaScript",
    ),
    "advert": (
        "Advertisement",
        "Sponsored",
        "Buy now and save",
        "Click here for a free offer",
    ),
    "form": ("Subscribe to our newsletter", "Your email address", "Search", "Submit"),
    "comments": (
        "Leave a comment",
        "Reply",
        "Comments",
        "Posted by a reader, who wrote:",
    ),
}
FILLER_WORDS = """
    a and as at be by das de der des die ein el en et for from in is it la le les los mit of on
    que that the this to un und was with y | . , river stone light garden winter market
""".split()
# Tag paths for article content other than paragraphs, from the outermost tag to the leaf.
CONTENT_TAG_PATHS = """
    h2 h3 pre div ul/li ol/li dl/dd blockquote/p blockquote section/p figure/figcaption
    table/tr/td table/tbody/tr/td table/thead/tr/th
""".split()
TITLE_TEMPLATES = ("<header>{}</header>", '<div class="entry-header">{}</div>')
SECTION_TEMPLATES = (
    "<section>{}</section>",
    "<div>{}</div>",
    '<div class="text">{}</div>',
)
BOILERPLATE_LEAF_TAGS = "p p p div h2 h3 h4 button span b".split()


def generate_synthetic_pages(
    num_pages: int = 2_400, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (html, main text) pairs, deterministically for a given seed."""
    rng = Random(seed)
    for _ in range(num_pages):
        page = _PageGenerator(rng)
        yield page.html(), BLOCK_SEPARATOR.join(page.main_blocks)


class _PageGenerator:
    def __init__(self, rng: Random):
        self.main_blocks: list[str] = []
        self._random = rng
        self._semantic_share = rng.choice([0.0, 0.5, 1.0, 1.0])
        self._unnamed_share = rng.choice([0.0, 0.0, 0.3, 0.6, 1.0])
        self._paragraph_tag = rng.choice(["p"] * 9 + ["div"])
        self._filler = rng.choice([FILLER_WORDS, rng.sample(FILLER_WORDS, 4), [], []])

    def html(self) -> str:
        above = self._some(
            ["header", "menu", "menu", "notice", "advert", "sidebar", "form"], 4
        )
        article = self._article()
        below = self._some(
            ["comments", "sidebar", "advert", "form", "menu", "notice"], 3
        )
        footer = self._boilerplate("footer") if self._chance(0.85) else ""
        content = article + below
        if self._chance(0.2):
            content = self._container("article", content)
        elif self._chance(0.1):
            rows = (
                f"<tr><td>{article}</td><td>{below}</td></tr><tr><td>{footer}</td></tr>"
            )
            content, footer = f"<table>{rows}</table>", ""
        return f"<html><body>{self._wrapped(above + self._wrapped(content) + footer)}</body></html>"

    def _article(self) -> str:
        title = self._main("h1", 10) if self._chance(0.9) else ""
        if title and self._chance(0.1):
            title = self._random.choice(TITLE_TEMPLATES).format(title)
        body = []
        section = self._random.choice(SECTION_TEMPLATES) if self._chance(0.2) else None
        for _ in range(self._random.choice([0, 1, 1, 2, 3, 5, 8, 14]) + (not title)):
            if section:
                passages = (self._passage() for _ in range(self._random.randint(1, 2)))
                body.append(section.format("".join(passages)))
            else:
                body.append(self._passage())
            if self._chance(0.25 if section else 0.1):
                kind = self._random.choice(list(STOCK_PHRASES)[2:])
                body.append(self._boilerplate(kind, in_article=True))
        return self._container("article", title + self._wrapped("".join(body)))

    def _passage(self) -> str:
        if self._chance(0.75):
            return self._main(self._paragraph_tag, self._random.choice([2, 8, 25, 70]))
        *outer_tags, leaf_tag = self._random.choice(CONTENT_TAG_PATHS).split("/")
        num_leaves = self._random.randint(1, 3) if outer_tags else 1
        html = "".join(self._main(leaf_tag, 12) for _ in range(num_leaves))
        for tag in reversed(outer_tags):
            html = f"<{tag}>{html}</{tag}>"
        return html

    def _main(self, tag: str, max_words: int) -> str:
        text = self._words(max_words)
        if self._chance(0.04):
            text = f"{self._phrase(self._random.choice(list(STOCK_PHRASES)))} {text}"
        self.main_blocks.append(text)
        if self._chance(0.25):
            inline_tag = self._random.choice(
                ["a", "b", "b", "code", "em", "i", "span", "strong"]
            )
            inline_text, space, rest = (
                (text, "", "") if self._chance(0.5) else text.partition(" ")
            )
            text = f"<{inline_tag}>{inline_text}</{inline_tag}>{space}{rest}"
        return f"<{tag}>{text}</{tag}>"

    def _some(self, kinds: list[str], max_count: int) -> str:
        sampled_kinds = self._random.sample(kinds, self._random.randint(0, max_count))
        return "".join(map(self._boilerplate, sampled_kinds))

    def _boilerplate(self, kind: str, in_article: bool = False) -> str:
        """Generate a boilerplate component.

        Inside an article it always gets a semantic tag or class name, since it would otherwise be
        indistinguishable from main text.
        """
        return (self._named if in_article else self._container)(
            kind, self._boilerplate_content(kind)
        )

    def _boilerplate_content(self, kind: str) -> str:
        def make_text(max_words: int) -> str:
            use_phrase = self._chance(0.3)
            return (
                f"{self._phrase(kind)} {self._words(3)}"
                if use_phrase
                else self._words(max_words)
            )

        def make_leaf() -> str:
            tag = self._random.choice(
                BOILERPLATE_LEAF_TAGS + ["h1"] * 3 * (kind == "header")
            )
            return f"<{tag}>{make_text(self._random.choice([4, 15, 50]))}</{tag}> "

        if kind == "menu" and self._chance(0.9) or self._chance(0.15):
            links = [
                f"<a href=/>{make_text(3)}</a>"
                for _ in range(self._random.randint(1, 6))
            ]
            list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
            return list_html if self._chance(0.7) else " | ".join(links)
        if self._chance(0.35):
            return make_text(20)
        inner = "".join(make_leaf() for _ in range(self._random.randint(1, 3)))
        if kind in ("comments", "sidebar") and self._chance(0.3):
            inner = self._container("article", inner)
        return self._wrapped(inner)

    def _container(self, kind: str, inner: str) -> str:
        use_plain_div = self._chance(self._unnamed_share)
        return f"<div>{inner}</div>" if use_plain_div else self._named(kind, inner)

    def _named(self, kind: str, inner: str) -> str:
        tags, class_names = (options.split() for options in PAGE_COMPONENTS[kind])
        class_name = self._random.choice(class_names)
        if self._chance(0.2):
            class_name += f"-{self._random.choice(WRAPPER_NAMES)}"
        if tags and self._chance(self._semantic_share):
            tag = self._random.choice(tags)
            class_name = class_name if self._chance(0.2) else ""
        else:
            tag = self._random.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _wrapped(self, inner: str) -> str:
        while self._chance(0.25):
            inner = f'<div class="{self._random.choice([*WRAPPER_NAMES, "", ""])}">{inner}</div>'
        return inner

    def _words(self, max_words: int) -> str:
        """Generate filler words, or random numbers that simulate words of an unknown language."""
        count = self._random.randint(1, max_words) - 1
        words = self._random.choices(self._filler or range(10**9), k=count)
        return " ".join(map(str, [*words, self._random.getrandbits(30)]))

    def _phrase(self, kind: str) -> str:
        return self._random.choice(STOCK_PHRASES[kind])

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
