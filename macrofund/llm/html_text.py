"""Main content extraction from HTML pages by DOM tree scoring.

Paragraphs are scored by length and comma count, and scores propagate to their ancestors, halving
at each level. A container's score is penalized by its link density. The highest-scoring container
is selected as the article, along with any siblings that appear to continue it. Pages are processed
independently, so no shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import median

import pyarrow as pa
from pyspark.sql import DataFrame

from macrofund.llm.batches import make_batch_udf
from macrofund.llm.columns import null_to_empty
from macrofund.llm.html_outline import HEADING_TAGS, Block, Element, parse_outline

# Tags and class/id/role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_COMMENT_WORDS = frozenset("comment discussion replies reply respond responses".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert alert aside banner breadcrumb complementary consent contentinfo cookie copyright"
    " dialog foot footer gdpr header masthead menu modal nav newsletter notice pager pagination"
    " popup promo related search share sharing side sidebar signup social sponsor subscribe toolbar"
    " topbar widget".split()
)
# Boilerplate words that also match as substrings, e.g. in "commentlist" and "topnav".
_BOILERPLATE_SUBSTRING = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|cookie|footer|menu|nav(?=bar|igation|\b)|sidebar"
    r"|sponsor"
)
# Headings of boilerplate sections in English, German, French, Spanish and Portuguese.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|responses|kommentare|commentaires|coment[aá]rios)"
    r"( \(\d+\))?:?|leave a (comment|reply)|related (articles|posts|stories)|advertisement",
    re.IGNORECASE,
)
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | {"content", "main"}
# Modifier classes such as "has-sidebar" and "tag-social" do not identify an element's role.
_MODIFIER_CLASS = re.compile(r"\b(has|with|without|no|tag|category)[-_]\S+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that are part of their container's text flow and cannot be article candidates.
_FLOW_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary"
    " table tbody tfoot th thead tr ul".split()
)

SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
MENU_LINK_DENSITY = 0.5
# A comment thread has at least THREAD_ENTRIES entries with a byline, and follows an article that
# scores at least ARTICLE_ENTRIES times the median entry score.
THREAD_ENTRIES = 3
ARTICLE_ENTRIES = 2
BYLINE_CHARS = 60


def extract_articles(
    pages: DataFrame, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add a `text` column with each full page's article, excluding boilerplate and comments.

    Character references are decoded and whitespace within a block is collapsed to single spaces.
    Blocks are joined in document order by two line feeds. Null or empty pages, and pages without
    an article, produce an empty string. Score ties resolve to the first container. All rows,
    including duplicates, and all columns are preserved; an existing `text` column is overwritten.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(map(article_text, batch.to_pylist()), pa.string())

    return pages.withColumn(
        text, make_batch_udf("extract", extract, "string")(null_to_empty(html))
    )


@dataclass(slots=True)
class _TextStats:
    """Text statistics for a subtree. `own_points` scores its direct flow, not nested containers."""

    chars: int = 0
    link_chars: int = 0
    points: float = 0
    own_points: float = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


def article_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse_outline(html)
    tokens = {element: _extract_name_tokens(element) for element in elements}
    boilerplate = _find_boilerplate(elements, blocks, tokens)
    blocks = [block for block in blocks if block.element not in boilerplate]
    text_stats = _compute_text_stats(elements, blocks)
    if comments := _find_unlabeled_comments(elements, blocks, tokens, text_stats):
        blocks = [block for block in blocks if block.element not in comments]
        text_stats = _compute_text_stats(elements, blocks)

    best = _find_best_container(elements, blocks, tokens, text_stats)
    selected = set(_with_siblings(best, elements, text_stats)) if best else set()
    for element in elements:
        is_container = element.tag not in _FLOW_TAGS or element.tag in ("ul", "ol")
        is_menu = is_container and text_stats[element].link_density > MENU_LINK_DENSITY
        if element.parent in selected and not is_menu:
            selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.element in selected)


def _find_best_container(
    elements: list[Element],
    blocks: list[Block],
    tokens: dict[Element, set[str]],
    text_stats: dict[Element, _TextStats],
) -> Element | None:
    headline_parents = _find_headline_parents(blocks)

    def score(element: Element) -> float:
        stats = text_stats[element]
        points = stats.points + stats.own_points * (element in headline_parents)
        if element.tag == "article":
            points = 3 * points + 10
        elif tokens[element] & _ARTICLE_WORDS:
            points = 1.25 * points + 5
        return points * (1 - stats.link_density) if stats.chars else 0

    best = max(
        (element for element in elements if element.tag not in _FLOW_TAGS), key=score
    )
    return best if score(best) else None


def _find_headline_parents(blocks: list[Block]) -> set[Element]:
    return {block.element.parent for block in blocks if block.element.tag == "h1"}


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element, then each of its ancestors up to the root."""
    while element:
        yield element
        element = element.parent


def _with_descendants(
    roots: Iterable[Element], elements: list[Element]
) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _first_block_indices(blocks: list[Block]) -> dict[Element, int]:
    """Map each element that contains text to the index of its first block."""
    first_indices = {}
    for index, block in enumerate(blocks):
        for element in _self_and_ancestors(block.element):
            if first_indices.setdefault(element, index) < index:
                break
    return first_indices


def _extract_name_tokens(element: Element) -> set[str]:
    # A heading's id is usually a slug of its text, so it carries no layout information.
    if not element.names or element.tag in HEADING_TAGS:
        return {element.tag}
    names = _MODIFIER_CLASS.sub("", element.names)
    return {
        element.tag,
        *map(str.lower, _WORD.findall(names)),
        *_BOILERPLATE_SUBSTRING.findall(names.lower()),
    }


def _compute_text_stats(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _TextStats]:
    text_stats = {element: _TextStats() for element in elements}
    for block in blocks:
        stats = text_stats[block.element]
        chars = len(block.text)
        commas = sum(map(block.text.count, ",，、،"))
        points = (min(chars / 25, 1) + chars / 100 + commas) * (
            1 - block.link_chars / chars
        )
        stats.chars += chars
        stats.link_chars += block.link_chars
        stats.points += points
        stats.own_points += points
    bottom_up = [
        (element, text_stats[element], text_stats[element.parent])
        for element in elements[:0:-1]
    ]
    for _, stats, parent_stats in bottom_up:
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
    for element, stats, parent_stats in bottom_up:
        # Skip the score decay when the parent is only a wrapper with no other text.
        if element.tag in _FLOW_TAGS or stats.chars == parent_stats.chars:
            parent_stats.points += stats.points
            parent_stats.own_points += stats.own_points
        else:
            parent_stats.points += stats.points / 2
    return text_stats


def _find_boilerplate(
    elements: list[Element], blocks: list[Block], tokens: dict[Element, set[str]]
) -> set[Element]:
    """Return elements flagged as boilerplate by tag, name or heading, and their descendants."""
    flagged = {
        element
        for element in elements[1:]
        if element.tag in _BOILERPLATE_TAGS
        or tokens[element]
        & (_COMMENT_WORDS if element.tag == "article" else _BOILERPLATE_WORDS)
    }
    first_indices = _first_block_indices(blocks)
    for index, block in enumerate(blocks):
        element = block.element
        if element.tag in HEADING_TAGS and first_indices[element.parent] == index:
            if element.tag != "h1" and _BOILERPLATE_HEADING.fullmatch(block.text):
                flagged.add(element.parent)
    flagged = {
        element
        for element in flagged
        if element.tag not in ("", "html", "body", "main")
    }

    boilerplate = _with_descendants(flagged, elements)
    candidates = [
        e
        for e in elements
        if tokens[e] & _ARTICLE_WORDS and e in first_indices and e not in flagged
    ]
    if candidates and boilerplate.issuperset(candidates):
        # A form or layout element may wrap the whole page, or a menu tag may be unclosed.
        text_stats = _compute_text_stats(elements, blocks)
        wrapper = max(candidates, key=lambda element: text_stats[element].chars)
        while wrapper and 2 * text_stats[wrapper].chars > text_stats[elements[0]].chars:
            if (
                wrapper.tag not in ("aside", "footer")
                and not tokens[wrapper] & _COMMENT_WORDS
            ):
                flagged.discard(wrapper)
            wrapper = wrapper.parent
        boilerplate = _with_descendants(flagged, elements)

    def is_headline(element: Element) -> bool:
        """Return whether the element is a heading in the article's own header."""
        header = element.parent
        if element.tag not in HEADING_TAGS or "header" not in tokens[header]:
            return False
        return header.parent not in boilerplate and bool(
            tokens[header.parent] & _STORY_WORDS
        )

    return {element for element in boilerplate if not is_headline(element)}


def _find_unlabeled_comments(
    elements: list[Element],
    blocks: list[Block],
    tokens: dict[Element, set[str]],
    text_stats: dict[Element, _TextStats],
) -> set[Element]:
    """Return reader comments detected from DOM structure alone, and their descendants.

    Comments are sibling elements that each start with a byline, located after and outside a much
    longer article.
    """
    first_indices = _first_block_indices(blocks)
    byline_groups = defaultdict(list)
    for element, index in first_indices.items():
        byline = blocks[index]
        is_label = byline.element is element or byline.element.tag not in _FLOW_TAGS
        if is_label and len(byline.text) < min(BYLINE_CHARS, text_stats[element].chars):
            byline_groups[element.parent, element.tag].append(element)
    entries = max(byline_groups.values(), key=len, default=[])
    if len(entries) < THREAD_ENTRIES:
        return set()

    preceding_blocks = blocks[: first_indices[entries[0]]]
    preceding_stats = _compute_text_stats(elements, preceding_blocks)
    # Reverse the order so that ties resolve to the inner container rather than its wrappers.
    article = _find_best_container(
        elements[::-1], preceding_blocks, tokens, preceding_stats
    )
    median_score = median(text_stats[entry].points for entry in entries)
    if not article or preceding_stats[article].points < ARTICLE_ENTRIES * median_score:
        return set()
    ancestors = set(_self_and_ancestors(article))
    common_ancestor = next(
        element for element in _self_and_ancestors(entries[0]) if element in ancestors
    )
    if (
        common_ancestor is article
        or tokens[common_ancestor] & _STORY_WORDS
        or common_ancestor in _find_headline_parents(preceding_blocks)
    ):
        return set()
    return _with_descendants(entries, elements)


def _with_siblings(
    best: Element, elements: list[Element], text_stats: dict[Element, _TextStats]
) -> list[Element]:
    """Return `best`, or its enclosing article, plus any siblings that hold article content."""
    article = next(
        (element for element in _self_and_ancestors(best) if element.tag == "article"),
        None,
    )
    best = article or best
    while best.parent and text_stats[best.parent].chars == text_stats[best].chars:
        best = best.parent
    min_score = max(MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * text_stats[best].points)

    def is_article_content(sibling: Element) -> bool:
        stats = text_stats[sibling]
        same_tag_and_class = (sibling.tag, sibling.style_class) == (
            best.tag,
            best.style_class,
        )
        if stats.link_density > MENU_LINK_DENSITY / 2:
            return False
        if article or best.tag == "main":
            return (
                sibling.tag == "h1" or same_tag_and_class and stats.points >= min_score
            )
        if sibling.tag in _FLOW_TAGS:
            return sibling.tag in HEADING_TAGS or stats.chars > 80
        is_matching_section = same_tag_and_class and (
            best.tag == "section" or bool(best.style_class)
        )
        return is_matching_section or stats.own_points >= min_score

    return [
        best,
        *(e for e in elements[1:] if e.parent is best.parent and is_article_content(e)),
    ]
