"""Extract the main text of web pages by removing each site's template.

Every DOM subtree is hashed, and Spark counts the pages per host that contain each hash. Frequent
subtrees are treated as the site's template and removed. Frequency cannot detect reader comments or
boilerplate on single-page hosts, so blocks that a page's own markup identifies as boilerplate are
then removed as well (see ``html_zones``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, assign_once, aliased_columns
from trialmill.llm.batches import map_rows
from trialmill.llm.html_blocks import Page, hash64
from trialmill.llm.html_zones import ARTICLE, FURNITURE, classify_zones
from trialmill.llm.skew import salted_join, bloom_filter
from trialmill.llm.text import extract_host
from trialmill.scale.staging import stage


@dataclass(frozen=True)
class RecurrenceThreshold:
    """The minimum count (``pages``) and fraction (``share``) of a host's distinct pages with a subtree."""

    pages: int
    share: float

    def reached(self) -> str:
        return f"n_pages >= {self.pages} AND n_pages >= {self.share} * n_host_pages"


AROUND_ARTICLE = RecurrenceThreshold(pages=3, share=0.02)
# Articles quote each other, so subtrees within an article need a higher threshold.
WITHIN_ARTICLE = RecurrenceThreshold(pages=5, share=0.5)


def extract_text(
    pages_df: DataFrame,
    around_article: RecurrenceThreshold = AROUND_ARTICLE,
    within_article: RecurrenceThreshold = WITHIN_ARTICLE,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_blocks`` and the number of blocks each step removed.

    ``n_template_blocks`` counts blocks that recur on the host, and ``n_marked_blocks`` counts other
    blocks removed based on markup. The text has one line per remaining block, with character
    references decoded and whitespace collapsed. Null ``html`` yields empty text. Pages without a host
    have no template. Duplicate rows are preserved, but copies of a page count once towards their
    host. Extra columns are ignored, pages are never truncated, and empty input returns no rows.
    """
    # Distinguish different pages whose IDs are null or duplicated.
    version_expr = "concat_ws(':', page_id, xxhash64(url, html))"
    pages_df = pages_df.select(
        *aliased_columns(version=version_expr), "page_id", "url", "html"
    )
    subtrees_df = _extract_subtrees(pages_df)
    templates_df = stage(_find_templates(subtrees_df, around_article, within_article))
    template_blocks_df = (
        salted_join(
            bloom_filter(subtrees_df, templates_df, ["subtree"]),
            templates_df,
            ["subtree"],
            "version",
        )
        .groupBy("version")
        .agg(
            *aliased_columns(
                deleted="array_distinct(flatten(collect_set(sequence(first, last))))"
            )
        )
    )
    # Reparsing is cheaper than persisting every page's text between the two steps.
    parsed_df = map_rows(
        pages_df,
        lambda *row: (*row[:3], _non_boilerplate_blocks(row[3])),
        "version string, page_id bigint, url string, blocks array<string>",
    )
    remaining_indices = (
        "array_except(sequence(0, size(blocks)), coalesce(deleted, array()))"
    )
    text_expr = (
        f"array_join(transform({remaining_indices}, n -> get(blocks, n)), '\\n')"
    )
    return assign_once(
        parsed_df.join(template_blocks_df, "version", "left"), text=text_expr
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "size(blocks) AS n_blocks",
        "coalesce(array_size(deleted), 0) AS n_template_blocks",
        f"size(filter({remaining_indices}, n -> get(blocks, n) IS NULL)) - 1 AS n_marked_blocks",
    )


def _extract_subtrees(pages_df: DataFrame) -> DataFrame:
    """Return one row per subtree of each page, with its ``first`` and ``last`` block indices."""
    with_host_df = pages_df.selectExpr(
        "version", f"{extract_host('url')} AS host", "html"
    ).dropna()
    hashed_df = map_rows(
        with_host_df,
        lambda version, host, html: (version, host, *_hash_subtrees(html)),
        "version string, host string, content bigint, "
        "subtrees array<struct<digest bigint, first int, last int, in_article boolean>>",
    )
    exploded_df = stage(hashed_df).selectExpr(
        "version", "host", "content", "inline(subtrees)"
    )
    return assign(
        exploded_df, host="xxhash64(host)", subtree="xxhash64(host, digest, in_article)"
    )


def _find_templates(
    subtrees_df: DataFrame,
    around_article: RecurrenceThreshold,
    within_article: RecurrenceThreshold,
) -> DataFrame:
    host_counts_df = subtrees_df.groupBy("host").agg(
        *aliased_columns(n_host_pages="count(DISTINCT content)")
    )
    subtree_counts_df = subtrees_df.groupBy("host", "subtree", "in_article").agg(
        *aliased_columns(n_pages="count(DISTINCT content)")
    )
    candidates_df = stage(
        subtree_counts_df.where(
            f"n_pages >= {min(around_article.pages, within_article.pages)}"
        )
    )
    joined_df = salted_join(candidates_df, host_counts_df, ["host"], "subtree")
    return joined_df.where(
        f"if(in_article, {within_article.reached()}, {around_article.reached()})"
    ).select("subtree")


def _hash_subtrees(html: str) -> tuple[int, list[tuple]]:
    """Return a digest of the page's non-boilerplate text and a list of its hashed subtrees.

    When nested subtrees span the same blocks, only the outermost is kept.
    """
    page = Page(html)
    zones = classify_zones(page)
    digests = {(n, n): block.digest for n, block in enumerate(page.blocks)}
    digests.update(
        {(element.first, element.end - 1): element.digest for element in page.elements}
    )
    article_indices = [n for n, zone in enumerate(zones) if zone == ARTICLE]
    content_digests = [
        block.digest for block, zone in zip(page.blocks, zones) if zone != FURNITURE
    ]
    return hash64(str(content_digests)), [
        (
            digest,
            first,
            last,
            bool(article_indices)
            and first <= article_indices[-1]
            and last >= article_indices[0],
        )
        for (first, last), digest in digests.items()
    ]


def _non_boilerplate_blocks(html: str | None) -> list[str | None]:
    page = Page(html or "")
    blocks_with_zones = zip(page.blocks, classify_zones(page))
    return [
        None if zone == FURNITURE else block.text for block, zone in blocks_with_zones
    ]
