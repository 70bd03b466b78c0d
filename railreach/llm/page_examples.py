"""Synthetic HTML pages with known main text, used to train the default extractor.

Pages are built from templates of common page sections. In a template, `{3-9}` expands to three to
nine words, and `[...]` marks a repeated fragment. The extractor learns only from the structure of a
block, never from its words.
"""

from __future__ import annotations

import math
import random
import re

# The typical tag, CSS class and template of each boilerplate section.
_MENU = "nav", "menu", "<ul>[<li><a href=x>{1-3}</a></li>]</ul>"
_ADVERT = "div", "ad", "{1-40}"
_SHARE_LINKS = "div", "share", "<ul>[<li><a href=x>{1-2}</a></li>]</ul>"
_RELATED_LINKS = "aside", "related", "<ul>[<li><a href=x>{3-12}</a></li>]</ul>"
_SIDEBAR = (
    "aside",
    "sidebar",
    "<h3>{1-3}</h3><p>{5-80}</p><ul>[<li><a href=x>{2-9}</a></li>]</ul>",
)
_FORM = (
    "form",
    "signup",
    "<p>{3-25}</p><label>{1-3}</label><input><button>{1-2}</button>",
)
_COMMENTS = (
    "section",
    "comments",
    "<h3>{1-3}</h3>[<div><a href=x>{1-2}</a> {1-4}<p>{2-120}</div>]",
)
_SECTIONS_ABOVE_ARTICLE = (
    ("nav", "topbar", "[<a href=x>{1-2}</a> | ]"),
    ("div", "notice", "<p>{5-60} <a href=x>{1-3}</a></p>"),
    ("header", "header", "<h1><a href=x>{1-3}</a></h1><p>{2-12}</p>"),
    ("header", "masthead", "<h1>{1-4}</h1>"),
    _MENU,
    ("nav", "breadcrumb", "[<a href=x>{1-2}</a> / ]{1-5}"),
    _ADVERT,
)
_SECTIONS_BELOW_ARTICLE = (
    *(_SHARE_LINKS, _ADVERT, _RELATED_LINKS, _COMMENTS, _FORM, _SIDEBAR),
    ("section", "promo", "[<div><h3><a href=x>{3-10}</a></h3><p>{8-30}</p></div>]"),
    ("footer", "footer", "[<a href=x>{1-2}</a> | ]<p>{2-15}</p>"),
    ("footer", "copyright", "{2-60}"),
)

# Article passage templates and their sampling weights.
_PASSAGE_WEIGHTS = {
    "<p>{15-250}</p>": 8,
    "<p>{1-15}</p>": 4,
    "<p>{1-60} <a href=x>{1-6}</a> {1-40}</p>": 4,
    "<p>{2-8} <a href=x>{1-2}</a> {1-8}</p>": 2,
    "<h2>{1-9}</h2><p>{10-150}</p>": 2,
    "<p>{10-90}</p><p><a href=x>{1-6}</a></p><p>{10-90}</p>": 1,
    "<ul>[<li>{1-20}</li>]</ul>": 1,
    "<blockquote><p>{5-60}</p></blockquote>": 1,
    "<div>{1-150}</div>": 1,
    "<section><h2>{1-9}</h2>[<p>{5-150}</p>]</section>": 3,
    "<div>[<p>{1-40}</p>]</div>": 2,
}

# How sections are marked up: semantic tags, CSS classes, plain divs, or no containers.
_MARKUP_STYLES = ("elements", "classes", "boxes", "flat")
_ARTICLE_WORD, _OTHER_WORD = "story", "other"


def generate_example_pages(
    count: int = 400, seed: int = 0
) -> list[tuple[int, str, str]]:
    """Generate synthetic pages as `(page_id, html, main_text)` tuples."""
    rng = random.Random(seed)
    pages = [_generate_page(rng) for _ in range(count)]
    return [
        (page_id, html, " ".join(re.findall(_ARTICLE_WORD, html)))
        for page_id, html in enumerate(pages)
    ]


def _generate_page(rng: random.Random) -> str:
    style = rng.choice(_MARKUP_STYLES)
    # Without containers, long boilerplate is indistinguishable from the article, so cap its length.
    max_words = 16 if style == "flat" else math.inf

    def sample_sections(sections: tuple, probability: float) -> str:
        return "".join(
            _wrap_in_tag(
                style,
                tag,
                css_class,
                _render_template(rng, template, _OTHER_WORD, max_words),
            )
            for tag, css_class, template in sections
            if rng.random() < probability
        )

    has_semantic_markup = style in _MARKUP_STYLES[:2]
    title = _render_template(rng, "<h1>{1-16}</h1>", _ARTICLE_WORD)
    header = _wrap_in_tag(style, "header", "header", title)
    lead, body = rng.choice(
        [("", title)] * 4 + [("", ""), (title, "")] * 2 + [("", header)]
    )
    for template in rng.choices(
        list(_PASSAGE_WEIGHTS), _PASSAGE_WEIGHTS.values(), k=rng.randint(1, 9)
    ):
        body += _render_template(rng, template, _ARTICLE_WORD)
        body += sample_sections(
            (
                (_ADVERT, _RELATED_LINKS, _FORM, _SIDEBAR)
                if has_semantic_markup
                else (_RELATED_LINKS,)
            ),
            0.05,
        )
    body += sample_sections(
        (_SHARE_LINKS, _COMMENTS) if has_semantic_markup else (), 0.15
    )
    # Some pages mark up the article but not the boilerplate, or vice versa.
    article = _wrap_in_tag(
        rng.choice([style] * 3 + list(_MARKUP_STYLES[:3])), "article", "content", body
    )
    above, below = (
        sample_sections(sections, rng.choice([0, 0.3, 0.4, 0.6]))
        for sections in (_SECTIONS_ABOVE_ARTICLE, _SECTIONS_BELOW_ARTICLE)
    )
    return f"<body>{above}{lead}{article}{below}</body>"


def _wrap_in_tag(style: str, tag: str, css_class: str, inner_html: str) -> str:
    if style == "flat":
        return f"<hr>{inner_html}<hr>"
    tag = tag if style == "elements" else "div"
    return f"<{tag}{'' if style == 'boxes' else f' class={css_class}'}>{inner_html}</{tag}>"


def _render_template(
    rng: random.Random, template: str, word: str, max_words: float = math.inf
) -> str:
    """Expand a template, drawing word counts from a log-uniform distribution."""

    def generate_words(match: re.Match) -> str:
        low, high = (min(int(limit), max_words) for limit in match.groups())
        return " ".join([word] * round(low * (high / low) ** rng.random()))

    expanded = re.sub(
        r"\[(.*?)\]", lambda match: match[1] * rng.randint(2, 6), template
    )
    return re.sub(r"\{(\d+)-(\d+)\}", generate_words, expanded)
