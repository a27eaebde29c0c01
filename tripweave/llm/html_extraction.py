"""Main-text extraction from HTML using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013) and "via Tag Path Feature Fusion" (2016). An
article's paragraphs share a tag path from the root, and that path has a lot of text and punctuation, both in total
and per block; menus and notices have little. Paths are therefore scored, and each block inherits its path's score.
Links and names such as ``class="ad"`` are penalties rather than hard filters. Each page is processed in its input
partition, without a shuffle.
"""

from collections import defaultdict
from functools import lru_cache
from itertools import chain, dropwhile, pairwise
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, struct

from tripweave.llm.kernels.tag_paths import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    PageOutline,
    outline,
)
from tripweave.llm.rows import map_texts, sanitize_utf8, merge_result_columns

DEFAULT_SCORE_THRESHOLD = 0.7

# Sentence punctuation in Latin, Chinese and Japanese, Arabic and Indic scripts.
PUNCTUATION = ".,;:!?。，、；：！？،؟।"

# Semantic HTML tags and element name tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo reactions related replies reply responses share sidebar signup social sponsor "
    "sponsored subscribe widget".split()
)
# Name tokens that indicate main content, and neutral tokens that only describe layout or position.
CONTENT_NAMES = frozenset("article body content entry main post story".split())
NEUTRAL_NAMES = CONTENT_NAMES | frozenset(
    "area articles bar block bottom box buttons container form inline inner item items left links list page panel "
    "posts primary reader right secondary section site slot stories text thread top unit user wrap wrapper".split()
)

# Score multipliers for a name that clearly indicates boilerplate, and for one that only contains a boilerplate token.
_NAMED, _MENTIONED = 0.02, 0.85
# Per-link score multipliers for a link-only path, in body text and in a layout element respectively.
_PER_LINK, _PER_LAYOUT_LINK = 0.75, 0.5
# Score multipliers for crossing a layout element, and for paths outside the page's <article> or <main>.
_CROSS_LAYOUT_FACTOR = 0.25
_OUTSIDE_ARTICLE_FACTOR = 0.05
# Text density, relative to the main paragraphs, that a subtree needs to inherit the article's full score. The first
# applies up to the last main paragraph, the second after it.
_LIKE_AMONG, _LIKE_AFTER = 0.3, 0.7
# Elements whose text is short or unpunctuated even within an article.
_SHORT_CONTENT_TAGS = frozenset("blockquote figure pre table".split())
# Score boost for a headline and the prose after it, and the fraction of the best score that bylines fall below.
_HEADLINE_FACTOR = 4.0
_MIN_PROSE_SHARE = 0.2


@lru_cache(maxsize=4096)
def _name_score_factor(names: frozenset[tuple[str, ...]], heads_article: bool) -> float:
    """Return the score multiplier for these names. ``ad-slot`` is boilerplate; ``related-work`` is a partial match."""
    boilerplate_tokens = (
        BOILERPLATE_NAMES - {"header"} if heads_article else BOILERPLATE_NAMES
    )
    matching_names = [name for name in names if not boilerplate_tokens.isdisjoint(name)]
    known_tokens = boilerplate_tokens | NEUTRAL_NAMES
    is_boilerplate = any(
        all(token in known_tokens or token.isdigit() for token in name)
        for name in matching_names
    )
    if is_boilerplate and not any(map(CONTENT_NAMES.issuperset, names)):
        return _NAMED
    return _MENTIONED if matching_names else 1.0


class _PathScorer:
    """Aggregates features for each tag path of a page and computes path scores from them."""

    def __init__(self, page: PageOutline):
        self.page = page
        self.parents = page.parents
        self.steps = page.steps
        self.paths = range(len(page.steps))
        self.blocks, self.chars, self.links, self.link_chars, self.marks = (
            [0] * len(page.steps) for _ in range(5)
        )
        for path, text, links, link_chars in page.blocks:
            self.blocks[path] += 1
            self.chars[path] += len(text) - link_chars
            self.links[path] += links
            self.link_chars[path] += link_chars
            self.marks[path] += sum(map(text.count, PUNCTUATION))
        self.in_heading = page.inherited(
            [step.tag in HEADING_TAGS for step in self.steps]
        )
        self.in_headline = page.inherited([step.tag == "h1" for step in self.steps])
        self.in_article = page.inherited([step.tag == "article" for step in self.steps])
        self.declared = page.inherited(
            [step.tag in ("article", "main") for step in self.steps]
        )
        self.credits = self._credits()

    def _wrappers(self) -> list[bool]:
        """Flag the paths that contain both the start and the majority of the page's prose, regardless of name."""
        block_paths = [block.path for block in self.page.blocks]
        lead_paths = {
            path
            for pair in pairwise(block_paths)
            if self.in_headline[pair[0]]
            for path in pair
        }
        lead_paths = lead_paths or {
            next(filter(self.declared.__getitem__, block_paths), 0)
        }
        lead_counts = self.page.subtree_totals(
            [path in lead_paths for path in self.paths]
        )
        subtree_chars = self.page.subtree_totals(self.chars.copy())
        return [
            count > 0 and 2 * n_chars > subtree_chars[0]
            for count, n_chars in zip(lead_counts, subtree_chars)
        ]

    def _credits(self) -> list[float]:
        """Return each path's boilerplate multiplier, the minimum over all elements on the path."""
        headline_counts = self.page.subtree_totals(
            [step.tag == "h1" for step in self.steps]
        )
        factors = [1.0] * len(self.steps)
        for path, (step, is_wrapper) in enumerate(zip(self.steps, self._wrappers())):
            heads_article = self.declared[path] or bool(
                headline_counts[path] and self.parents[path]
            )
            element_factor = max(
                _name_score_factor(step.names, heads_article), _MENTIONED * is_wrapper
            )
            if step.tag in BOILERPLATE_TAGS or {
                "header": not heads_article,
                "form": not is_wrapper,
            }.get(step.tag):
                element_factor = 0.0
            factors[path] = min(factors[self.parents[path]], element_factor)
        return factors

    def _density(self, path: int) -> float:
        """Return the geometric mean of a path's text length per block and punctuation count per block."""
        return (self.chars[path] * (self.marks[path] + 1)) ** 0.5 / max(
            1, self.blocks[path]
        )

    def link_factor(self, path: int) -> float:
        """Return the link-density multiplier, which penalizes menus. Headings are exempt as they are often links."""
        if self.in_heading[path] or self.link_chars[path] <= self.chars[path]:
            return 1.0
        excess_ratio = (self.link_chars[path] - self.chars[path]) / (
            self.link_chars[path] + self.chars[path]
        )
        per_link = (
            _PER_LAYOUT_LINK
            if self.steps[path].tag in LAYOUT_TAGS or not path
            else _PER_LINK
        )
        return per_link ** (excess_ratio * self.links[path])

    def fused_scores(self) -> list[float]:
        """Score each path by the geometric mean of its text length, punctuation count and their per-block ratios."""
        has_article = any(
            self.declared[path] and self.credits[path] > _NAMED for path in self.paths
        )
        outside_factor = _OUTSIDE_ARTICLE_FACTOR if has_article else 1
        factors = [
            self.credits[path] * (1 if self.declared[path] else outside_factor)
            for path in self.paths
        ]
        return [
            self._density(path) * self.blocks[path] ** 0.5 * factors[path]
            for path in self.paths
        ]

    def openings(self, scores: list[float]) -> dict[int, int]:
        """Map the paths of each headline and its lead paragraph to the container element they share."""
        min_score = _MIN_PROSE_SHARE * max(scores)
        containers = {}
        headline = None
        for path in (
            block.path
            for block in self.page.blocks
            if self.credits[block.path] > _NAMED
        ):
            if self.in_headline[path]:
                headline = path
            elif headline is not None and scores[path] >= min_score:
                container, ancestor = headline, path
                while self.in_headline[container]:
                    container = self.parents[container]
                if self.steps[container].tag in (
                    "header",
                    "hgroup",
                ) or "header" in chain(*self.steps[container].names):
                    container = self.parents[container]
                while ancestor > container:
                    ancestor = self.parents[ancestor]
                if ancestor == container:
                    containers |= {headline: container, path: container}
                headline = None
        return containers

    def favour(
        self, lead_containers: dict[int, int], scores: list[float]
    ) -> list[float]:
        """Boost the scores inside each headline's container, with an extra boost for the headline's own paragraphs."""
        containers = set(lead_containers.values())
        in_container = self.page.inherited([path in containers for path in self.paths])
        return [
            score
            * (_HEADLINE_FACTOR if in_container[path] else 1)
            * (2 if path in lead_containers and self.blocks[path] > 1 else 1)
            for path, score in enumerate(scores)
        ]

    def _likeness(self, best_path: int) -> list[float]:
        """Return each subtree's text-density similarity to ``best_path``, as a score multiplier capped at 1."""
        is_short_content = self.page.inherited(
            [step.tag in _SHORT_CONTENT_TAGS for step in self.steps]
        )
        densities = [
            (
                inf
                if is_short_content[path] or self.in_headline[path]
                else self._density(path)
            )
            for path in self.paths
        ]
        for path in reversed(self.paths):
            densities[self.parents[path]] = max(
                densities[self.parents[path]], densities[path]
            )
        block_paths = [block.path for block in self.page.blocks]
        paths_before_end = set(dropwhile(best_path.__ne__, reversed(block_paths)))
        in_body = self.page.subtree_totals(
            [path in paths_before_end for path in self.paths]
        )
        prose_counts = self.page.subtree_totals(
            [self.blocks[path] * (not self.in_heading[path]) for path in self.paths]
        )
        baseline = max(1.0, self._density(best_path))
        return [
            (
                min(
                    1.0,
                    densities[path]
                    / baseline
                    / (_LIKE_AMONG if in_body[path] else _LIKE_AFTER),
                )
                if prose_counts[path]
                else 1.0
            )
            for path in self.paths
        ]

    def _shares(self, path: int, similarity: float) -> tuple[float, float]:
        """Return the weights for propagating a score up from a path to its parent, and down from the parent."""
        (tag, _, _, container_no), parent = self.steps[path], self.parents[path]
        relative_factor = self.credits[path] / (self.credits[parent] or 1)
        if tag not in LAYOUT_TAGS or (tag == "td" and container_no is None):
            return 1.0, relative_factor
        if self.in_article[parent]:
            return 1.0, relative_factor * (1.0 if tag == "section" else similarity)
        return (
            1.0 if container_no is None else _CROSS_LAYOUT_FACTOR
        ), relative_factor * _CROSS_LAYOUT_FACTOR

    def smoothed(self, scores: list[float]) -> list[float]:
        """Raise each path's score to the best nearby score, attenuated by the elements between them.

        This lets short headings, list items and quotations score as high as the article paragraphs around them.
        Siblings with the same class, and sibling sections, are treated as one text and share their best score.
        """
        similarities = self._likeness(scores.index(max(scores)))
        scores, (up_weights, down_weights) = list(scores), zip(
            *map(self._shares, self.paths, similarities)
        )

        def get_group_key(path: int) -> tuple | int:
            tag, names = self.steps[path][:2]
            if tag == "section" and (
                not names or (self.declared[path] and self.credits[path] > _NAMED)
            ):
                return self.parents[path], tag
            return (self.parents[path], tag, names) if names else path

        group_keys = list(map(get_group_key, self.paths))
        group_max = defaultdict(float)
        for path in reversed(self.paths):
            scores[self.parents[path]] = max(
                scores[self.parents[path]], scores[path] * up_weights[path]
            )
            group_max[group_keys[path]] = max(group_max[group_keys[path]], scores[path])
        for path in self.paths:
            scores[path] = max(
                group_max[group_keys[path]],
                scores[self.parents[path]] * down_weights[path],
            )
        return scores


def score_blocks(html: str) -> list[tuple[str, float]]:
    """Return a page's text blocks in order, each with its path's smoothed score normalized by the page maximum."""
    page = outline(html)
    scorer = _PathScorer(page)
    fused_scores = scorer.fused_scores()
    lead_containers = scorer.openings(fused_scores)
    scores = scorer.smoothed(scorer.favour(lead_containers, fused_scores))
    # A single character scores 1, so a maximum below 1 means the page contains only penalized text.
    max_score = max(1.0, *scores)
    # The headline and lead paragraph often sit just outside the element that contains the article body.
    for path in lead_containers:
        scores[path] = max(
            scores[path], scores[lead_containers[path]] / _CROSS_LAYOUT_FACTOR
        )
    return [
        (
            block.text,
            min(1.0, scores[block.path] / max_score) * scorer.link_factor(block.path),
        )
        for block in page.blocks
    ]


def html_to_main_text(html: str, threshold: float = DEFAULT_SCORE_THRESHOLD) -> str:
    """Return the blocks from :func:`score_blocks` that score at least ``threshold``, one per line."""
    return "\n".join(text for text, score in score_blocks(html) if score >= threshold)


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Add each page's article ``text`` and its length in code points, ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and ``<br>`` ends a block.

    ``html`` is parsed in full regardless of length or depth. If it is null, empty or has no article, the text is empty.
    Paths with equal scores are kept or dropped together, identical rows get identical text, and other columns are
    preserved. Empty input returns an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html, threshold) for html in html_batch.to_pylist()],
            pa.string(),
        )

    text = map_texts(pages.sparkSession, sanitize_utf8("html"), extract_batch, "string")
    extracted = pages.select(struct("*").alias("row"), text.alias("text"))
    return merge_result_columns(
        extracted.withColumn("n_chars", length("text").cast("long")), "text", "n_chars"
    )
