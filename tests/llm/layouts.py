"""Synthetic HTML pages in varied layouts, each paired with its ground-truth main text."""

import random
from itertools import count

from tests.llm.support import prose

# Separate training and held-out layouts, so a fitted model can be evaluated on unseen markup.
TRAINING_LAYOUTS = {
    "bodies": (
        "article",
        "main",
        "div",
        'div class="post-body"',
        'div class="story ads-enabled"',
    ),
    "topics": ("method", "notice-period", "social-effects", "consent"),
    "asides": (
        "aside",
        'div class="sidebar"',
        'div class="social-feed"',
        "div",
        'div id="promo"',
    ),
    "comments": (
        'section id="comments"',
        'div class="replies"',
        'div id="discussion"',
        "div",
    ),
    "inserts": (
        'div class="ad"',
        'span class="sponsored"',
        "form",
        'div class="related-teaser"',
    ),
}
HELD_OUT_LAYOUTS = {
    "bodies": (
        'div role="main"',
        'div id="entry"',
        "section",
        'article class="post sharing-on"',
    ),
    "topics": ("results", "side-effects", "related-studies", "discussion"),
    "asides": (
        'div role="complementary"',
        'div class="widget"',
        'div class="recommended-reads"',
    ),
    "comments": (
        'div class="comment-list"',
        'ol id="commentsArea"',
        'div class="user-comments"',
    ),
    "inserts": (
        'ins class="adverts"',
        'div class="newsletter-box"',
        'div class="share-this"',
    ),
}


def made_up_page(seed: int, names: dict = TRAINING_LAYOUTS) -> tuple[str, str]:
    rng = random.Random(seed)
    main_lines = []
    counter = count()

    def make_text(*word_counts):
        return f"{next(counter)} {prose(rng.randrange(10**9), rng.choice(word_counts))}"

    def wrap(start_tag, content):
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def wrap_as(category, content):
        return wrap(rng.choice(names[category]), content)

    def add_content(tag, *word_counts, link=False):
        main_lines.append(make_text(*word_counts))
        return wrap(
            tag, wrap('a href="/x"', main_lines[-1]) if link else main_lines[-1]
        )

    def maybe(probability, factory):
        return factory() if rng.random() < probability else ""

    def repeat(min_count, max_count, factory):
        return "".join(factory() for _ in range(rng.randint(min_count, max_count)))

    def make_links():
        return wrap(
            "ul", repeat(3, 7, lambda: f'<li><a href="/x">{make_text(1, 2, 5)}</a>')
        )

    def make_passage():
        return (
            add_content("p", 24, 48, 96)
            + maybe(
                0.3,
                lambda: add_content(rng.choice(["p", "h2", "blockquote"]), 1, 3, 12),
            )
            + maybe(
                0.1, lambda: add_content("p", 2, 4, link=True) + add_content("p", 24)
            )
            + maybe(
                0.1, lambda: wrap("ul", repeat(2, 4, lambda: add_content("li", 2, 7)))
            )
            + maybe(0.2, lambda: wrap_as("inserts", make_text(3, 9, 24)))
            + maybe(0.05, lambda: wrap("aside", make_text(7, 24)))
        )

    def make_section():
        return wrap(
            f'section id="{rng.choice(names["topics"])}"',
            add_content("h2", 1, 2) + make_passage(),
        )

    def make_comment():
        return f"<div><b>{make_text(1)}</b><p>{make_text(7, 12, 24, 60)}</p></div>"

    headline = maybe(0.9, lambda: add_content("h1", 1, 4, 8))
    byline = maybe(0.3, lambda: wrap("header", wrap("p", make_text(2, 5))))
    # An intro in its own container can only be attributed to the article through the markup.
    wrapper = rng.choice(names["bodies"])
    intro = maybe(
        0.4 * (wrapper not in ("div", "section")), lambda: add_content("p", 12, 24)
    )
    body = (
        repeat(2, 4, make_passage)
        + maybe(0.4, lambda: repeat(1, 2, make_section))
        + maybe(0.2, make_links)
    )
    if intro:
        body = wrap('div class="intro"', intro) + wrap("div", body)
    headline_outside = rng.random() < 0.3
    article = headline * headline_outside + wrap(
        wrapper, headline * (not headline_outside) + byline + body
    )
    page = (
        maybe(
            0.4, lambda: wrap("header", wrap(rng.choice(["h1", "p"]), make_text(2, 12)))
        )
        + maybe(
            0.9,
            lambda: wrap(rng.choice(["nav", "div", 'div class="menu"']), make_links()),
        )
        + maybe(0.3, lambda: wrap('div id="cookie-banner"', make_text(24)))
        + article
        + maybe(0.5, lambda: wrap_as("comments", repeat(1, 4, make_comment)))
        + maybe(
            0.6,
            lambda: wrap_as(
                "asides", wrap("p", make_text(5, 12, 24, 36)) + maybe(0.5, make_links)
            ),
        )
        + maybe(
            0.9, lambda: wrap(rng.choice(["footer", "div"]), f"© {make_text(2, 8)}")
        )
    )
    return page, "\n".join(main_lines)
