"""Extract the main text of web pages as the maximum-scoring subsequence of words and tags.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Words have positive scores and tags have negative scores, and a linear scan
finds the contiguous segment with the highest sum. If p is the probability that an item of a given
kind is content, a word scores p and a tag scores log p.

Probabilities are estimated from a sample of pages that mark their content with `article` or `main`.
In training, this markup is only the label and does not leak into the item kinds, of which there are
at most a few hundred. In extraction, a page's markup is scored with fixed probabilities and
determines the result, unless it covers disjoint regions or excludes a longer text. The scan then
chooses among those candidates.

Boilerplate elements (menus, adverts, comments, etc.) are removed before the scan, so boilerplate
inside an article neither appears in the output nor splits the article. Standalone rows and lists of
links are scored in the scan but excluded from the output.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrisk.llm.markup import HEADING_TAGS, TEXT_LEVEL_TAGS, TextBlock, Element, Page
from vitalrisk.llm.segments import find_best_segment
from vitalrisk.llm.tasks import map_texts, slice_batches, sanitise_text

# Item zones: inside or outside the marked content or, as a fallback, the most text-dense element.
MARKED = "marked"
UNMARKED = "unmarked"
CORE = "core"
FRINGE = "fringe"
# Prior content probabilities per zone, in order: prose, link-heavy text, paragraph-like tags and
# all other tags.
_PRIORS = {
    MARKED: (0.999, 0.9, 0.999, 0.99),
    UNMARKED: (0.002, 0.001, 0.01, 0.01),
    CORE: (0.99, 0.01, 0.95, 0.7),
    FRINGE: (0.1, 0.01, 0.5, 0.03),
}
_PRIOR_PSEUDOCOUNT = 20
# Unlabelled pages are structured differently, so limit how far training counts shift the priors.
_EVIDENCE_WEIGHT = 0.5
_NAMED_TAGS = TEXT_LEVEL_TAGS | {"div", "section", "table", "tbody", "td", "th", "tr"}


class ItemKind(NamedTuple):
    """The features used to score an item. `form` is "text", "links" or "tag"."""

    zone: str
    name: str
    form: str


class PageLayout:
    """A page's `items` with boilerplate removed, and the elements in its marked and core zones."""

    def __init__(self, html: str):
        page = Page(html)
        retained = self._without_furniture(page)
        self.elements = [element for element in page.elements if element in retained]
        self.items = [item for item in page.items if item.element in retained]
        self.prose = [
            item
            for item in self.items
            if isinstance(item, TextBlock) and not item.linked
        ]

    @staticmethod
    def _totals(
        elements: Sequence[Element], values: Iterable[tuple[Element, int]]
    ) -> Counter:
        """Sum `values` over each element and its descendants."""
        totals = Counter()
        for element, value in values:
            totals[element] += value
        for element in reversed(elements):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _without_furniture(self, page: Page) -> set[Element]:
        elements, root = page.elements, page.elements[0]
        prose = (
            item
            for item in page.items
            if isinstance(item, TextBlock) and not item.linked
        )
        words = self._totals(
            elements, ((block.element, block.words) for block in prose)
        )
        main_counts = self._totals(elements, ((e, 1) for e in elements if e.main))
        h1_counts = self._totals(elements, ((e, 1) for e in elements if e.name == "h1"))
        articles = self._totals(
            elements, ((e, 1) for e in elements if e.name == "article")
        )

        def wraps_content(element: Element) -> bool:
            """Check if an element, such as a form or "sidebar" layout, wraps the main content."""
            if element.name == "header":
                return False
            has_body = (
                articles[element]
                if articles[root]
                else 2 * words[element] > words[root]
            )
            return bool(main_counts[element] or (h1_counts[element] and has_body))

        retained = {root}
        for element in elements[1:]:
            parent = element.parent
            # Keep only the headline from an article's header.
            if (
                element.name == "h1"
                and parent.name == "header"
                and parent.parent.name == "article"
            ):
                element.parent = parent = parent.parent
            if parent in retained and (not element.furniture or wraps_content(element)):
                retained.add(element)
        return retained

    def _within(self, roots: Iterable[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _length(self, elements: set[Element]) -> int:
        return sum(block.words for block in self.prose if block.element in elements)

    def _articles(self) -> set[Element]:
        """Return subtrees of articles with an h1 or a large text share, and of sibling articles."""
        words = self._totals(
            self.elements, ((block.element, block.words) for block in self.prose)
        )
        h1_counts = self._totals(
            self.elements, ((e, 1) for e in self.elements if e.name == "h1")
        )
        linked = (
            item.element
            for item in self.items
            if isinstance(item, TextBlock) and item.linked
        )
        linked_titles = self._totals(
            self.elements, ((e, 1) for e in linked if e.name in HEADING_TAGS)
        )
        articles = [e for e in self.elements if e.name == "article" and words[e]]
        # Exclude teasers: articles with their own title that are much shorter than one with an h1.
        cutoff = max((words[e] for e in articles if h1_counts[e]), default=0) / 4
        parts = [
            e
            for e in articles
            if words[e] >= cutoff or not (h1_counts[e] or linked_titles[e])
        ]
        min_words = words[self.elements[0]] / 4
        parents = {e.parent for e in parts if h1_counts[e] or words[e] >= min_words}
        return self._within(e for e in parts if e.parent in parents)

    def _rivals(self, marked: set[Element]) -> set[Element]:
        """Return unmarked elements that directly contain more prose than all of `marked`."""
        (word_counts, _), marked_length = self._own_text, self._length(marked)
        return {
            e for e in word_counts if e not in marked and word_counts[e] > marked_length
        }

    def marked(self) -> set[Element]:
        """Return the elements in the page's articles, falling back to those in `main`.

        Articles are skipped if a separate `main`, or another element with an h1, has more prose.
        """
        articles, (_, with_h1) = self._articles(), self._own_text
        main = self._within(e for e in self.elements if e.main)
        main_is_longer = main.isdisjoint(articles) and self._length(
            main
        ) > self._length(articles)
        if (
            articles
            and not main_is_longer
            and with_h1.isdisjoint(self._rivals(articles))
        ):
            return articles
        return main if self._length(main) else set()

    @cached_property
    def _own_text(self) -> tuple[Counter, set[Element]]:
        """Prose word counts per container (excluding nested ones), and containers with an h1."""
        containers = {}
        word_counts = Counter()
        with_h1 = set()
        for element in self.elements:
            containers[element] = (
                containers[element.parent]
                if element.name in TEXT_LEVEL_TAGS
                else element
            )
        block_counts = Counter(block.element for block in self.prose)
        parents = {element.parent for element in self.elements}
        for block in self.prose:
            element = containers[block.element]
            # Treat a leaf element with a single text block as a paragraph, regardless of its tag.
            if element not in parents and block_counts[element] == 1 and element.parent:
                element = containers[element.parent]
            word_counts[element] += block.words
            if block.element.name == "h1":
                with_h1.add(element)
        return word_counts, with_h1

    def core(self) -> set[Element]:
        """Return the subtree of the container with the most prose, boosting those with an h1."""
        word_counts, with_h1 = self._own_text
        ranked = sorted(
            word_counts, key=lambda e: -word_counts[e] * (4 if e in with_h1 else 1)
        )
        return self._within(ranked[:1])

    def zones(self, marked: set[Element]) -> dict[Element, str]:
        """Map elements to zones, waiving the `UNMARKED` penalty if `marked` omits a longer text."""
        core = self._within(self._rivals(marked)) if marked else self.core()
        default = UNMARKED if marked and not core else FRINGE
        return {
            e: MARKED if e in marked else CORE if e in core else default
            for e in self.elements
        }

    def kinds(self, marked: set[Element]) -> Iterator[ItemKind]:
        zones = self.zones(marked)
        for item in self.items:
            name = item.element.name if item.element.name in _NAMED_TAGS else "div"
            form = (
                ("links" if item.linked else "text")
                if isinstance(item, TextBlock)
                else "tag"
            )
            yield ItemKind(zones[item.element], name, form)


@dataclass(frozen=True)
class ExtractionWeights:
    """Content and total counts per item kind. Kinds without counts fall back to their priors."""

    counts: Mapping[ItemKind, tuple[int, int]] = field(default_factory=dict)

    def of(self, kind: ItemKind) -> float:
        """Return the score of a single word (positive) or tag (negative) of this kind."""
        text_prior, links_prior, paragraph_prior, container_prior = _PRIORS[kind.zone]
        tag_prior = paragraph_prior if kind.name in TEXT_LEVEL_TAGS else container_prior
        prior = {"text": text_prior, "links": links_prior, "tag": tag_prior}[kind.form]
        content_count, total_count = self.counts.get(kind, (0, 0))
        smoothed = (content_count + _PRIOR_PSEUDOCOUNT * prior) / (
            total_count + _PRIOR_PSEUDOCOUNT
        )
        prob = prior + _EVIDENCE_WEIGHT * (smoothed - prior)
        return math.log(prob) if kind.form == "tag" else prob

    def main_text(self, html: str) -> str:
        layout = PageLayout(html)
        kinds = list(layout.kinds(layout.marked()))
        weights = {kind: self.of(kind) for kind in set(kinds)}
        start, end = find_best_segment(
            weights[kind] * (item.words if isinstance(item, TextBlock) else 1)
            for kind, item in zip(kinds, layout.items)
        )
        blocks = (
            item for item in layout.items[start:end] if isinstance(item, TextBlock)
        )
        return "\n\n".join(block.text for block in blocks if not block.is_menu)


def _count_kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in slice_batches(batches, "html"):
        for layout in map(PageLayout, batch["html"].to_pylist()):
            if marked := layout.marked():
                labels = [item.element in marked for item in layout.items]
                counts.update(zip(layout.kinds(marked=set()), labels))
    if counts:
        yield pa.RecordBatch.from_pylist(
            [
                kind._asdict() | {"content": n * label, "seen": n}
                for (kind, label), n in counts.items()
            ]
        )


def learn_weights(pages_df: DataFrame, sample_pages: int = 20_000) -> ExtractionWeights:
    """Learn extraction weights from the `(page_id, html)` rows that mark their content.

    Samples up to roughly `sample_pages` pages, deterministically, by hashing their id and HTML.
    """
    unit_hash = F.xxhash64("page_id", "html") / float(2**64) + 0.5
    sample_df = pages_df.where(unit_hash * pages_df.count() <= sample_pages)
    schema = "zone string, name string, form string, content bigint, seen bigint"
    counts_df = sample_df.select(sanitise_text("html").alias("html")).mapInArrow(
        _count_kinds, schema
    )
    kind_totals = counts_df.groupBy(*ItemKind._fields).sum("content", "seen").collect()
    return ExtractionWeights(
        {ItemKind(*row[:3]): tuple(row[3:]) for row in kind_totals}
    )


def extract_text(
    pages_df: DataFrame,
    weights: ExtractionWeights,
    keep_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return `keep_cols` and the main `text` extracted from each page's `html`.

    Null pages and pages without content yield an empty string. Character references are decoded,
    whitespace within a block is collapsed, and blocks are separated by a blank line. If segments
    tie on score, the first is used.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[weights.main_text(html) for html in html_batch.to_pylist()]]

    return map_texts(pages_df, extract_batch, "text string", keep_cols, column="html")
