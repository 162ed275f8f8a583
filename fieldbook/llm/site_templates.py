"""Extract the main text of web pages by removing each site's template.

The first pass hashes the subtrees of every page, and Spark counts how many pages of the same host contain each one. The
second pass removes the recurring subtrees. Quotations and stock sentences also recur within articles, so a subtree
inside the article is only removed if it appears on nearly all pages of the host. Frequency counts cannot detect reader
comments, rotating ads or the template of a host with few pages, so anything the markup itself identifies as boilerplate
is removed afterwards.
"""

from __future__ import annotations

import itertools
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import iter_slices, struct_array
from fieldbook.llm.frames import (
    materialize,
    map_texts,
    unique_column_name,
    with_struct_fields,
    join_lookup,
    workspace,
)
from fieldbook.llm.html_blocks import (
    ARTICLE,
    CONTAINER_TAGS,
    FURNITURE,
    HEADER,
    MAIN,
    Page,
    Subtree,
    read_page,
    text_digest,
)
from fieldbook.llm.urls import extract_host
from fieldbook.operators.joins import lookup
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

# Minimum number and fraction of a host's distinct pages that must contain a subtree for it to count as template.
AROUND_ARTICLE_THRESHOLDS = (3, 0.05)
WITHIN_ARTICLE_THRESHOLDS = (8, 0.9)

# Broadcast the templates if they contain at most this many digests. Otherwise use a shuffle join.
MAX_BROADCAST_DIGESTS = 2_000_000

# Sentinel digest emitted for every page, so its count equals the page count.
_EVERY_PAGE = 0
_SLICE_BYTES = 1 << 21


def _get_block_indices(page: Page, subtrees: Iterable[Subtree]) -> set[int]:
    """Return the indices of the blocks covered by the subtrees."""
    deltas = [0] * (len(page.blocks) + 1)
    for subtree in subtrees:
        deltas[subtree.first] += 1
        deltas[subtree.end] -= 1
    return set(itertools.compress(itertools.count(), itertools.accumulate(deltas)))


def _cumulative_char_counts(page: Page, block_indices: Collection[int]) -> list[int]:
    """Return prefix sums of the block lengths in characters, counting only the given blocks."""
    return [
        0,
        *itertools.accumulate(
            len(text) * (index in block_indices)
            for index, text in enumerate(page.blocks)
        ),
    ]


def _classify_by_markup(page: Page) -> tuple[set[int], list[Subtree]]:
    """Return the boilerplate block indices and the article subtrees, as identified by the markup."""
    by_role = {role: [] for role in (ARTICLE, MAIN, HEADER, FURNITURE, None)}
    for subtree in page.subtrees:
        by_role[subtree.role].append(subtree)
    # Ancestors of the main element or of an article with the headline are layout, such as a form wrapping the page.
    h1_offsets = _cumulative_char_counts(
        page,
        _get_block_indices(
            page, (subtree for subtree in by_role[None] if subtree.tag == "h1")
        ),
    )
    main = next(
        iter(
            by_role[MAIN]
            + [s for s in by_role[ARTICLE] if h1_offsets[s.first] < h1_offsets[s.end]]
        ),
        None,
    )

    def get_non_layout_blocks(role: str) -> set[int]:
        return _get_block_indices(
            page,
            (
                s
                for s in by_role[role]
                if not (main and s.first <= main.first and main.end <= s.end)
            ),
        )

    boilerplate = get_non_layout_blocks(FURNITURE)
    offsets = _cumulative_char_counts(page, set(range(len(page.blocks))) - boilerplate)
    articles, main_elements = (
        [s for s in by_role[role] if offsets[s.first] < offsets[s.end]]
        for role in (ARTICLE, MAIN)
    )
    articles = articles or main_elements
    return (
        boilerplate
        | get_non_layout_blocks(HEADER) - _get_block_indices(page, articles),
        articles,
    )


def _find_densest_container(page: Page, content_blocks: set[int]) -> list[Subtree]:
    """Return the smallest container with more than half of the page-specific text, if there is one."""
    offsets = _cumulative_char_counts(page, content_blocks)
    candidates = (
        s
        for s in page.subtrees
        if s.tag in CONTAINER_TAGS
        and 2 * (offsets[s.end] - offsets[s.first]) > offsets[-1]
    )
    return list(itertools.islice(candidates, 1))


def main_text(
    markup: str | None, recurring: Collection[int] = (), pervasive: Collection[int] = ()
) -> tuple[str, int]:
    """Return a page's main text and the number of template characters removed.

    ``recurring`` subtrees are removed outside the article, and ``pervasive`` subtrees are removed everywhere.
    """
    page = read_page(markup)
    all_blocks, (boilerplate, articles) = set(
        range(len(page.blocks))
    ), _classify_by_markup(page)
    recurring_blocks = _get_block_indices(
        page, (subtree for subtree in page.subtrees if subtree.digest in recurring)
    )
    content_blocks = all_blocks - recurring_blocks - boilerplate
    offsets = _cumulative_char_counts(page, content_blocks)
    # Teasers are also marked up as articles, but contain no page-specific text.
    articles = [
        subtree for subtree in articles if offsets[subtree.first] < offsets[subtree.end]
    ] or articles
    article_blocks = _get_block_indices(
        page, articles or _find_densest_container(page, content_blocks)
    )
    template_blocks = recurring_blocks - article_blocks | _get_block_indices(
        page, (subtree for subtree in page.subtrees if subtree.digest in pervasive)
    )
    remaining = all_blocks - template_blocks - boilerplate
    if articles:
        remaining &= article_blocks
    else:
        remaining -= {
            block
            for block in remaining - article_blocks
            if 2 * page.linked[block] > len(page.blocks[block])
        }
    return (
        "\n\n".join(page.blocks[block] for block in sorted(remaining)),
        _cumulative_char_counts(page, template_blocks)[-1],
    )


def _subtree_digests(pages: pa.Array) -> pa.StructArray:
    """Return each page's distinct subtree digests, plus a content digest used to deduplicate pages."""
    content_digests, digests = [], []
    for page in map(read_page, pages.to_pylist()):
        boilerplate, _ = _classify_by_markup(page)
        content = (
            text for block, text in enumerate(page.blocks) if block not in boilerplate
        )
        content_digests.append(text_digest("\n".join(content)))
        digests.append(
            list({_EVERY_PAGE, *(subtree.digest for subtree in page.subtrees)})
        )
    return struct_array(
        content=pa.array(content_digests, pa.int64()),
        digests=pa.array(digests, pa.list_(pa.int64())),
    )


def find_templates(
    pages: DataFrame,
    around_article: tuple[int, float] = AROUND_ARTICLE_THRESHOLDS,
    within_article: tuple[int, float] = WITHIN_ARTICLE_THRESHOLDS,
) -> DataFrame:
    """Return the ``recurring`` and ``pervasive`` subtree digests for each ``host`` that has a template.

    All pages are used, but pages with the same content count once. The minimum fraction bounds the size of a host's
    list regardless of its page count: at 5%, the limit is twenty times the average number of subtrees per page.
    """

    def meets_threshold(min_pages: int, min_fraction: float) -> Column:
        return F.col("count") >= F.greatest(
            F.lit(min_pages), F.col("n_pages") * min_fraction
        )

    host = extract_host(F.col("url"))
    schema = "content bigint, digests array<bigint>"
    page_digests = map_texts(
        F.make_valid_utf8("html"), _subtree_digests, schema, _SLICE_BYTES
    )
    parsed = pages.where(host.isNotNull()).select(
        host.alias("host"), page_digests.alias("page")
    )
    subtrees = parsed.select(
        "host", "page.content", F.explode("page.digests").alias("digest")
    ).distinct()
    counts = subtrees.groupBy("host", "digest").count()
    with workspace(pages.sparkSession, "subtrees") as store:
        counts = store(
            counts.where(F.col("count") >= min(around_article[0], within_article[0]))
        )
        page_counts = counts.where(F.col("digest") == _EVERY_PAGE).selectExpr(
            "host", "count AS n_pages"
        )
        conditions = {
            "recurring": meets_threshold(*around_article),
            "pervasive": meets_threshold(*within_article),
        }
        frequent = lookup(counts, page_counts, ["host"]).where(
            conditions["recurring"] | conditions["pervasive"]
        )
        aggregations = [
            F.collect_list(F.when(condition, F.col("digest"))).alias(name)
            for name, condition in conditions.items()
        ]
        return materialize(
            frequent.where(F.col("digest") != _EVERY_PAGE)
            .groupBy("host")
            .agg(*aggregations),
            "site-templates",
        )


def _extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for rows in (
        batch[part]
        for batch in batches
        for part in iter_slices(batch.field("html"), _SLICE_BYTES)
    ):
        digest_lists = [
            rows.field(name).to_numpy(zero_copy_only=False)
            for name in ("recurring", "pervasive")
        ]
        digest_sets = [
            (() if digests is None else set(digests.tolist()) for digests in column)
            for column in digest_lists
        ]
        texts, n_template_chars = zip(
            *map(main_text, rows.field("html").to_pylist(), *digest_sets)
        )
        yield struct_array(
            text=pa.array(texts, pa.string()),
            n_template_chars=pa.array(n_template_chars, pa.int64()),
        )


def with_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    max_broadcast_digests: int = MAX_BROADCAST_DIGESTS,
) -> DataFrame:
    """Add the main ``text`` of each full ``html`` and ``n_template_chars``, the number of template characters removed.

    ``templates`` is the output of :func:`find_templates` and is computed from ``pages`` by default. Character references
    are decoded, whitespace within a block is collapsed to one space, and blocks are joined with two newlines. A page
    that is null or has no main text yields an empty string. A page whose ``url`` has no host has no template. All rows
    are preserved, including duplicates, and empty input produces empty output.
    """
    templates = find_templates(pages) if templates is None else templates
    n_digests = (
        templates.agg(
            F.sum(F.size("recurring") + F.size("pervasive") + F.length("host"))
        ).first()[0]
        or 0
    )
    template_col = unique_column_name(pages, "template")
    templates = templates.select(
        "host", F.struct("recurring", "pervasive").alias(template_col)
    )
    templates = (
        F.broadcast(templates) if n_digests <= max_broadcast_digests else templates
    )
    page = F.struct(
        F.make_valid_utf8("html").alias("html"),
        f"{template_col}.recurring",
        f"{template_col}.pervasive",
    )
    extracted = F.arrow_udf(
        _extract_main_text, "text string, n_template_chars bigint"
    ).asNondeterministic()(page)
    return with_struct_fields(
        join_lookup(pages, extract_host(F.col("url")), templates, "host"), extracted
    ).drop(template_col)
