"""Per-node features for the page model. All features are language-independent and computed within a single page."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trackyard.llm.page_tree import (
    ARTICLE_HINT,
    FURNITURE_HINT,
    HEADER_HINT,
    ROLE,
    SLUG_HINT,
    PageTrees,
)

# Node zones: the main content container and its ancestors, inside the main content, elsewhere, or inside boilerplate.
ZONES = 4


class _Regions(NamedTuple):
    """Per-node boolean masks for the page regions inferred from tags and attribute hints."""

    in_article: np.ndarray
    in_masthead: np.ndarray
    in_furniture: np.ndarray
    is_headline: np.ndarray
    holds_headline: np.ndarray
    in_title: np.ndarray


def node_features(trees: PageTrees) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's zone and a feature matrix with one row per node."""
    regions = _detect_regions(trees)
    zones, position = _position_features(trees, regions)
    columns = [
        *_markup_features(trees, regions),
        *_text_features(trees),
        *_context_features(trees, regions),
        *position,
    ]
    return zones, np.stack(columns, axis=1, dtype=np.float32)


def _detect_regions(trees: PageTrees) -> _Regions:
    """Compute the region masks. Headline ancestors and forms that wrap a whole page are not treated as boilerplate."""
    roles = trees.roles
    in_article = trees.at_or_below(
        (trees.hints & ARTICLE_HINT > 0)
        | np.isin(roles, [ROLE["article"], ROLE["main"]])
    )
    in_masthead = (
        trees.at_or_below((trees.hints & HEADER_HINT > 0) | (roles == ROLE["header"]))
        & ~in_article
    )
    is_form = roles == ROLE["form"]
    is_peripheral = np.isin(roles, [ROLE["menu"], ROLE["footer"], ROLE["aside"]])
    maybe_boilerplate = (trees.hints & FURNITURE_HINT > 0) | is_form | is_peripheral

    # If a page has several <h1> elements, use those with the fewest boilerplate ancestors as its headlines.
    has_text = np.where(in_article, trees.chars, trees.plain_chars) > 0
    is_candidate = (
        (roles == ROLE["headline"]) & has_text & ~trees.at_or_below(is_peripheral)
    )
    penalties = np.where(
        is_candidate, trees.path_sums(maybe_boilerplate) + in_masthead, np.inf
    )
    is_headline = is_candidate & (
        penalties == np.minimum.reduceat(penalties, trees.levels[0])[trees.pages]
    )
    contains_headline = trees.at_or_above(is_headline)
    in_title = trees.at_or_below(is_headline | (roles == ROLE["heading"]))

    wraps_page = (
        is_form & (trees.page_share > 0.9) & trees.at_or_above(in_title | in_article)
    )
    in_boilerplate = trees.at_or_below(
        maybe_boilerplate & ~contains_headline & ~wraps_page
    )
    return _Regions(
        in_article,
        in_masthead,
        in_boilerplate,
        is_headline,
        contains_headline,
        in_title,
    )


def _markup_features(trees: PageTrees, regions: _Regions) -> list[np.ndarray]:
    return [
        np.ones(len(trees.roles)),
        *(trees.roles == role for role in ROLE.values()),
        *(
            trees.hints & hint > 0
            for hint in (ARTICLE_HINT, HEADER_HINT, FURNITURE_HINT, SLUG_HINT)
        ),
        regions.in_furniture,
        regions.in_article,
        regions.in_masthead,
        regions.in_masthead & regions.holds_headline,
        regions.holds_headline,
        trees.at_or_below(regions.is_headline),
    ]


def _text_features(trees: PageTrees) -> list[np.ndarray]:
    unlinked = trees.plain_chars
    return [
        trees.chars == 0,
        trees.link_share,
        trees.link_share > 0.5,
        trees.at_or_above((trees.lengths > 0) & (trees.link_share > 0.9)),
        trees.page_share,
        np.log1p(unlinked) / 8,
        np.log1p(unlinked / np.maximum(trees.blocks, 1)) / 8,
        np.bincount(trees.likenesses, unlinked)[trees.likenesses]
        / np.maximum(unlinked[trees.parents], unlinked + 1),
    ]


def _context_features(trees: PageTrees, regions: _Regions) -> list[np.ndarray]:
    """Build features from preceding nodes, siblings and the first text block, the only cues for unnamed containers."""
    is_container = trees.roles >= ROLE["box"]
    is_paragraph = trees.roles == ROLE["paragraph"]
    previous = trees.previous_siblings(trees.chars > 0)
    headlines_seen = np.cumsum(regions.is_headline)
    node_ids = np.arange(len(trees.roles))
    first_blocks = np.minimum.accumulate(
        np.where(trees.lengths > 0, node_ids, node_ids[-1])[::-1]
    )[::-1]
    return [
        (headlines_seen > headlines_seen[trees.roots]) & ~regions.holds_headline,
        regions.holds_headline[previous] & (trees.blocks[previous] == 1),
        regions.holds_headline[previous] & (trees.blocks[previous] > 1),
        is_container & is_paragraph[previous],
        is_container & np.isin(trees.parents, trees.parents[is_paragraph]),
        is_container & (np.bincount(trees.likenesses)[trees.likenesses] > 1),
        is_container & (trees.blocks > 0) & regions.in_title[first_blocks],
        is_container & (trees.blocks == 1),
        is_container & trees.at_or_above(is_paragraph),
    ]


def _position_features(
    trees: PageTrees, regions: _Regions
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each node's zone and its position features relative to the page's main content container."""
    node_ids = np.arange(len(trees.roles))
    main_ids = _find_densest_container(trees, regions)[trees.pages]
    main_ids = _expand_to_article(trees, regions, main_ids)
    # A container without the headline may be one of several sibling sections, with the headline alongside them.
    is_section = ~regions.holds_headline[main_ids]
    in_main = trees.at_or_below(
        (node_ids == main_ids)
        | is_section & (trees.likenesses == trees.likenesses[main_ids])
    )
    near_main = trees.at_or_below(
        node_ids == np.where(is_section, trees.parents[main_ids], main_ids)
    )

    in_title = regions.in_title
    is_content = (
        (trees.lengths > 0)
        & ~regions.in_furniture
        & (in_title | (trees.link_share < 0.5))
    )
    before, after = trees.neighbours(is_content)
    leading_titles = before[
        in_title[before] & ~in_main[before] & in_main[after] & ~in_title[after]
    ]
    contains_leading_title = trees.at_or_above(np.isin(node_ids, leading_titles))

    zones = np.select(
        [trees.at_or_above(node_ids == main_ids), regions.in_furniture, in_main],
        [0, 3, 1],
        2,
    )
    return zones, [
        near_main,
        near_main & regions.holds_headline,
        is_section,
        node_ids < main_ids,
        contains_leading_title,
        contains_leading_title & is_section,
        regions.in_article[main_ids] & regions.in_article,
        regions.in_article[main_ids] & ~regions.in_article,
        trees.roles[main_ids] == ROLE["article"],
    ]


def _expand_to_article(
    trees: PageTrees, regions: _Regions, main_ids: np.ndarray
) -> np.ndarray:
    """Expand ``main_ids`` to the innermost enclosing standalone ``<article>`` (one that has a title), if any."""
    node_ids = np.arange(len(main_ids))
    is_titled_article = (trees.roles == ROLE["article"]) & trees.at_or_above(
        regions.in_title
    )
    is_enclosing = is_titled_article & trees.at_or_above(node_ids == main_ids)
    article_ids = np.maximum.reduceat(
        np.where(is_enclosing, node_ids, -1), trees.levels[0]
    )[trees.pages]
    return np.where(article_ids < 0, main_ids, article_ids)


def _find_densest_container(trees: PageTrees, regions: _Regions) -> np.ndarray:
    """Return the container on each page that directly holds the most unlinked text, breaking ties by document order.

    A generic container with a single text block is treated as a paragraph. Text is upweighted in an article or
    directly after a headline, and downweighted in boilerplate.
    """
    in_article = regions.in_article
    in_boilerplate = regions.in_furniture | regions.in_masthead
    containers = np.arange(len(trees.roles))
    wraps_single_block = (
        (trees.roles == ROLE["box"]) & (trees.blocks == 1) & ~in_boilerplate
    )
    is_prose = (trees.roles < ROLE["table"]) | wraps_single_block
    for level in trees.levels[1:]:
        prose_ids = level[is_prose[level]]
        containers[prose_ids] = containers[trees.parents[prose_ids]]
    unlinked = trees.lengths - trees.linked
    weights = (
        np.sqrt(np.bincount(containers, unlinked, len(containers)))
        * (1 + in_article)
        / (1 + 9 * in_boilerplate)
    )

    in_headline = trees.at_or_below(regions.is_headline) & (trees.lengths > 0)
    before, after = trees.neighbours(
        (in_headline | (unlinked > trees.linked)) & ~in_boilerplate
    )
    weights[containers[after[in_headline[before]]]] *= 3
    return np.lexsort([-weights, trees.pages])[trees.levels[0]]
