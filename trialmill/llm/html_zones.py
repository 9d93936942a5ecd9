"""Classify blocks as article or boilerplate from a single page, before site-level signals are applied."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import accumulate

from trialmill.llm.html_blocks import Element, Page

# Zone labels: boilerplate, article content, or undetermined from the page alone.
FURNITURE, ARTICLE, UNCLEAR = range(3)

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_AD_AND_COMMENT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments replies".split()
)
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar
    social sponsor sponsored subscribe widget""".split()
)
_HEADER_WORDS = frozenset(["header"])
# Words allowed alongside those keywords in a name. Any other word rules out a match.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container form global icons inline inner
    item items left links list main page panel posts primary respond right secondary section side signup
    site slot stories text thread top unit wrap wrapper""".split()
)
_NAME_WORD = re.compile("[a-z]+")
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

ElementSum = Callable[[Element], int]


def classify_zones(page: Page) -> list[int]:
    """Return the zone label for each block of a page."""
    blocks = page.blocks
    is_boilerplate = _boilerplate_mask(page)
    prose_chars = [
        0 if excluded else len(block.text) - block.link_chars
        for block, excluded in zip(blocks, is_boilerplate)
    ]
    title_indices = (
        i
        for i, block in enumerate(blocks)
        if block.parent.tag == "h1" and not is_boilerplate[i]
    )
    title_idx = next(title_indices, -1)
    count_chars = _make_element_sum(prose_chars)
    if articles := _find_article_elements(page, count_chars, title_idx):
        in_article = _coverage_mask(articles, len(blocks))
        if 0 <= title_idx < min(element.first for element in articles):
            in_article[title_idx] = in_article[title_idx + 1]
        return [
            ARTICLE if covered and not excluded else FURNITURE
            for covered, excluded in zip(in_article, is_boilerplate)
        ]

    # Without semantic markup, fall back to the title's container, then to the DOM path with the most prose.
    chars_by_path: Counter[int] = Counter()
    for block, chars in zip(blocks, prose_chars):
        chars_by_path[block.parent.path] += chars
    dominant_path = max(chars_by_path, key=chars_by_path.get, default=0)
    title_ancestors = (
        element for element in page.elements if element.first <= title_idx < element.end
    )
    min_body_chars = sum(prose_chars) / 3
    body = next(
        (
            element
            for element in title_ancestors
            if count_chars(element) - prose_chars[title_idx] >= min_body_chars
        ),
        None,
    )

    def classify_block(i: int) -> int:
        if is_boilerplate[i] or (
            2 * prose_chars[i] < len(blocks[i].text) and i != title_idx
        ):
            return FURNITURE
        on_dominant_path = blocks[i].parent.path == dominant_path
        if body is None:
            return ARTICLE if on_dominant_path else UNCLEAR
        if body.first <= i < body.end:
            return (
                ARTICLE
                if on_dominant_path
                or count_chars(body) < 3 * min_body_chars
                or i == title_idx
                else UNCLEAR
            )
        return UNCLEAR if on_dominant_path else FURNITURE

    return [classify_block(i) for i in range(len(blocks))]


def _matches_tag_or_name(element: Element, *targets: str) -> bool:
    return element.tag in targets or not set(targets).isdisjoint(element.names.split())


@lru_cache(4096)
def _matches_keywords(names: str, words: frozenset[str]) -> bool:
    """Check whether any name contains one of ``words``, ignoring content slugs like ``related-work``."""
    for name in names.split():
        name_words = set(_NAME_WORD.findall(name))
        if (
            name_words & words
            and name_words <= words | _BOILERPLATE_WORDS | _LAYOUT_WORDS
        ):
            return True
    return False


def _boilerplate_mask(page: Page) -> list[bool]:
    """Flag blocks inside boilerplate elements, except elements that are or contain the article."""
    n_blocks = len(page.blocks)
    count_chars = _make_element_sum(
        len(block.text) - block.link_chars for block in page.blocks
    )
    count_titles = _make_element_sum(block.parent.tag == "h1" for block in page.blocks)
    content_elements = [
        element
        for element in page.elements
        if _matches_tag_or_name(element, "article", "articlebody", "main")
    ]
    in_content = _coverage_mask(content_elements, n_blocks)
    in_article = _coverage_mask(
        (
            element
            for element in content_elements
            if not _matches_tag_or_name(element, "main")
        ),
        n_blocks,
    )

    def is_ad_or_comment(element: Element) -> bool:
        return _matches_keywords(f"{element.names} {element.id}", _AD_AND_COMMENT_WORDS)

    def is_boilerplate(element: Element) -> bool:
        if element.tag in _HEADING_TAGS or element.tag in ("html", "body", "main"):
            return False
        # Ignore ids inside an article, where they are anchors generated from its headings.
        names = (
            element.names
            if in_article[element.first]
            else f"{element.names} {element.id}"
        )
        if (
            element.tag in _BOILERPLATE_TAGS
            or _matches_keywords(names, _BOILERPLATE_WORDS)
            or is_ad_or_comment(element)
        ):
            return True
        is_header = element.tag == "header" or _matches_keywords(names, _HEADER_WORDS)
        return is_header and not in_content[element.first]

    def is_content_wrapper(element: Element) -> bool:
        return count_titles(element) > 0 and 2 * count_chars(element) > count_chars(
            page.elements[-1]
        )

    flagged = [
        element
        for element in page.elements
        if is_boilerplate(element) and not is_content_wrapper(element)
    ]
    # Comments and teasers also use article markup. The main article must be longer than all unflagged prose.
    unflagged_blocks = (
        block
        for block, excluded in zip(page.blocks, _coverage_mask(flagged, n_blocks))
        if not excluded
    )
    unflagged_chars = sum(
        len(block.text) - block.link_chars
        for block in unflagged_blocks
        if block.parent.tag != "h1"
    )
    in_ad_or_comment = _coverage_mask(filter(is_ad_or_comment, flagged), n_blocks)
    article = max(
        (
            element
            for element in content_elements
            if not in_ad_or_comment[element.first]
        ),
        key=count_chars,
        default=None,
    )
    if article and count_chars(article) > unflagged_chars:
        flagged = [
            element
            for element in flagged
            if not element.first <= article.first < article.end <= element.end
        ]
    return _coverage_mask(flagged, n_blocks)


def _find_article_elements(
    page: Page, count_chars: ElementSum, title_idx: int
) -> list[Element]:
    """Find the article or main element with the title, else those totalling at least a third of the prose."""
    for targets in (("article", "articlebody"), ("main",)):
        candidates = [
            element
            for element in page.elements
            if _matches_tag_or_name(element, *targets) and count_chars(element)
        ]
        with_title = [
            element
            for element in candidates
            if element.first <= title_idx < element.end
        ]
        if with_title or (
            candidates
            and 3 * sum(map(count_chars, candidates)) >= count_chars(page.elements[-1])
        ):
            return with_title[:1] or candidates
    return []


def _make_element_sum(block_values: Iterable[int]) -> ElementSum:
    prefix_sums = list(accumulate(block_values, initial=0))
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _coverage_mask(elements: Iterable[Element], n_blocks: int) -> list[bool]:
    depth_deltas = [0] * (n_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas)]
