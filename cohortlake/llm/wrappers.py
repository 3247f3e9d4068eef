"""Wrapper induction: align the DOM trees of a host's pages using Yang's simple tree matching (SP&E 1991).

The wrapper is the union of the aligned trees. Slots whose text is constant across pages are template boilerplate.
The main text comes from the varying slots, under the slot where most of the varying prose is concentrated.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from cohortlake.llm.page_tree import BOILERPLATE_WORDS, HEADINGS, PROSE_TAGS, TEXT, Node

# A page is merged into the first wrapper that matches this fraction of its slots; a host may have several layouts.
MIN_SIMILARITY = 0.6

# A text is constant if it appears in a slot on at least this fraction of the slot's distinct pages.
_CONSTANT_SHARE = 0.9

# Minimum number of distinct pages on which a line of body text must be constant to count as boilerplate.
_MIN_PAGES_FOR_CONSTANT_LINES = 8

# A slot with a link density above this is a menu, unless it is a paragraph or heading.
_MENU_SHARE = 0.7

# Above this many runs, siblings are grouped regardless of order to keep tree matching cheap.
_MAX_RUNS = 64


@dataclass(slots=True, eq=False)
class Slot:
    """A layout position, filled on each page by a run of similar siblings. Text slots store their ``blocks``."""

    tag: str
    name: str
    children: list[Slot]
    elements: int
    pages: int = 1
    blocks: dict[int, list[Node]] = field(default_factory=dict)

    def walk(self) -> Iterator[Slot]:
        """Yield this slot and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


def extract_host_texts(pages: Sequence[Node]) -> list[str]:
    """Extract the main text of each page from a single host, as blocks in page order separated by blank lines."""
    content_keys = [tuple(block.text for block in page.blocks()) for page in pages]
    # Deduplicate before aligning, since duplicate pages are no evidence that a text is constant.
    unique_pages = dict(zip(content_keys, pages))
    wrappers: list[Slot] = []
    for page_index, page in enumerate(unique_pages.values()):
        _add_to_wrappers(wrappers, build_outline([page], page_index))
    content_blocks = {
        block for wrapper in wrappers for block in _extract_content_blocks(wrapper)
    }
    texts = {
        key: "\n\n".join(b.text for b in page.blocks() if b in content_blocks)
        for key, page in unique_pages.items()
    }
    return [texts[key] for key in content_keys]


def build_outline(siblings: Sequence[Node], page_index: int) -> Slot:
    """Build a single page's wrapper, with one slot per run of similar siblings, such as an article's paragraphs."""
    tag, name = _get_node_label(siblings[0])
    if tag == TEXT:
        return Slot(tag, name, [], len(siblings), blocks={page_index: list(siblings)})
    children = [child for node in siblings for child in node.children]
    # Prose elements can appear in any order, so group them by label regardless of position.
    group_keys = {
        node: _get_node_label(node) if node.tag in PROSE_TAGS else run_index
        for run_index, (_, run) in enumerate(
            itertools.groupby(children, _get_node_signature)
        )
        for node in run
    }
    runs = _group_nodes(children, group_keys.get)
    if len(siblings) > 1 or len(runs) > _MAX_RUNS:
        label_groups = _group_nodes(children, _get_node_label)
        runs = (
            label_groups
            if len(label_groups) <= _MAX_RUNS
            else _group_nodes(children, lambda child: child.tag)
        )
    return Slot(
        tag, name, [build_outline(run, page_index) for run in runs], len(siblings)
    )


def match_trees(left: Slot, right: Slot) -> tuple[float, list]:
    """Return the score and mapping of the maximum matching that preserves tags, ancestry and order.

    A matched pair of slots scores 1 if their names are also equal, and 0.5 otherwise. The mapping holds a
    ``(left index, right index, child mapping)`` tuple for each matched pair of children.
    """
    if left.tag != right.tag:
        return 0, []
    row = [(0.0, [])] * (len(right.children) + 1)
    for i, left_child in enumerate(left.children):
        prev_row, row = row, [(0.0, [])]
        for j, right_child in enumerate(right.children):
            score, mapping = match_trees(left_child, right_child)
            best_without_pair = (
                prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            )
            is_better = score > 0 and prev_row[j][0] + score > best_without_pair[0]
            row.append(
                (prev_row[j][0] + score, [*prev_row[j][1], (i, j, mapping)])
                if is_better
                else best_without_pair
            )
    return row[-1][0] + (1 if left.name == right.name else 0.5), row[-1][1]


def _get_node_label(node: Node) -> tuple[str, str]:
    """Return ``(tag, name)``, treating unnamed subheadings as paragraphs because the two appear in any order."""
    return (
        ("p", "")
        if node.tag in HEADINGS and node.tag != "h1" and not node.name
        else (node.tag, node.name)
    )


def _get_node_signature(node: Node) -> tuple:
    return _get_node_label(node), (
        None
        if node.tag in PROSE_TAGS
        else frozenset(map(_get_node_label, node.children))
    )


def _group_nodes(nodes: list[Node], key: Callable[[Node], object]) -> list[list[Node]]:
    groups = defaultdict(list)
    for node in nodes:
        groups[key(node)].append(node)
    return list(groups.values())


def _add_to_wrappers(wrappers: list[Slot], page: Slot) -> None:
    num_slots = sum(1 for _ in page.walk())
    for wrapper in wrappers:
        score, mapping = match_trees(wrapper, page)
        if score >= MIN_SIMILARITY * num_slots:
            _merge(wrapper, page, mapping)
            return
    wrappers.append(page)


def _merge(wrapper: Slot, page: Slot, mapping: list) -> None:
    """Merge a page's blocks into the matched wrapper slots, and insert its unmatched slots as optional ones."""
    wrapper.elements += page.elements
    wrapper.pages += 1
    wrapper.blocks |= page.blocks
    children, wrapper_pos, page_pos = [], 0, 0
    for i, j, child_mapping in mapping:
        _merge(wrapper.children[i], page.children[j], child_mapping)
        children += [
            *wrapper.children[wrapper_pos:i],
            *page.children[page_pos:j],
            wrapper.children[i],
        ]
        wrapper_pos, page_pos = i + 1, j + 1
    wrapper.children = [
        *children,
        *wrapper.children[wrapper_pos:],
        *page.children[page_pos:],
    ]


def _extract_content_blocks(wrapper: Slot) -> list[Node]:
    """Return the blocks that make up the main text of the wrapper's pages."""
    semantic_roots = [
        slot
        for slot in wrapper.walk()
        if slot.tag in ("article", "main") and slot.elements == slot.pages
    ]
    varying_blocks = {slot: _get_varying_blocks(slot) for slot in wrapper.walk()}
    if semantic_roots and not any(
        varying_blocks[slot] for root in semantic_roots for slot in root.walk()
    ):
        # The pages differ only outside the article, so it is duplicate content rather than boilerplate.
        varying_blocks |= {
            slot: _get_all_blocks(slot)
            for root in semantic_roots
            for slot in root.walk()
        }

    *ancestors, body = max(
        _iter_candidate_paths((wrapper,)),
        key=lambda path: _score_article_candidate(path, varying_blocks),
    )
    article = next(
        (slot for slot in (body, *reversed(ancestors)) if slot.tag == "article"), None
    )
    # Without an enclosing <article>, use the body and its siblings with the same tag and name.
    siblings = ancestors[-1].children if ancestors and body.name else [body]
    content_roots = (
        [article]
        if article
        else [
            slot for slot in siblings if (slot.tag, slot.name) == (body.tag, body.name)
        ]
    )
    candidate_blocks = varying_blocks | _get_protected_prose(
        [body, *content_roots], varying_blocks
    )
    blocks = [
        block
        for root in content_roots
        for block in _filter_boilerplate(
            root, candidate_blocks, needed={*ancestors, body}
        )
    ]
    has_headline = any(
        slot.tag == "h1" for root in content_roots for slot in root.walk()
    )
    return (
        blocks
        if has_headline
        else blocks
        + _find_preceding_headline(content_roots[0], wrapper, varying_blocks)
    )


def _find_preceding_headline(
    article: Slot, wrapper: Slot, varying_blocks: dict[Slot, list[Node]]
) -> list[Node]:
    """Return the last varying headline before the article.

    For a single-page wrapper, a headline in the page header is assumed to be the site name and skipped.
    """
    site_headers = [
        child
        for child in wrapper.children
        if child.tag == "header" and wrapper.pages == 1
    ]
    header_slots = {slot for header in site_headers for slot in header.walk()}
    preceding_slots = itertools.takewhile(
        lambda slot: slot is not article, wrapper.walk()
    )
    headlines = [
        slot
        for slot in preceding_slots
        if slot.tag == "h1" and slot not in header_slots
    ]
    return next(
        filter(
            None,
            (
                list(_filter_boilerplate(slot, varying_blocks))
                for slot in reversed(headlines)
            ),
        ),
        [],
    )


def _get_all_blocks(slot: Slot) -> list[Node]:
    return list(itertools.chain(*slot.blocks.values()))


def _get_varying_blocks(slot: Slot) -> list[Node]:
    """Return the slot's own blocks, excluding those that are constant across pages."""
    blocks = _get_all_blocks(slot)
    text_sets = {
        frozenset(block.text for block in page_blocks)
        for page_blocks in slot.blocks.values()
    }
    counts = Counter(itertools.chain(*text_sets))
    return [
        block
        for block in blocks
        if len(slot.blocks) == 1
        or counts[block.text] < _CONSTANT_SHARE * len(text_sets)
    ]


def _get_protected_prose(
    containers: list[Slot], varying_blocks: dict[Slot, list[Node]]
) -> dict[Slot, list[Node]]:
    """Return all of the article's own headline and paragraph blocks when constant text does not imply boilerplate.

    This applies when there are few pages, which may share a line by chance, or when most of the text is constant,
    which means the pages are near-duplicates of one article.
    """
    prose_slots = (
        child
        for container in containers
        for child in container.children
        if child.tag == "h1" or _is_paragraph(child)
    )
    prose_blocks = {
        slot: _get_all_blocks(slot) for child in prose_slots for slot in child.walk()
    }
    is_mostly_constant = 2 * sum(
        _length(varying_blocks[slot]) for slot in prose_blocks
    ) < sum(map(_length, prose_blocks.values()))
    return (
        prose_blocks
        if is_mostly_constant or containers[0].pages < _MIN_PAGES_FOR_CONSTANT_LINES
        else {}
    )


def _is_paragraph(slot: Slot) -> bool:
    return slot.tag == "p" and (not slot.name or slot.elements > slot.pages)


def _length(blocks: list[Node]) -> int:
    return sum(max(len(block.text) - block.linked, 0) for block in blocks)


def _iter_candidate_paths(path: tuple[Slot, ...]) -> Iterator[tuple[Slot, ...]]:
    """Yield the path from the root to each slot that could contain an article."""
    yield path
    for child in path[-1].children:
        if child.tag not in (TEXT, "header", *PROSE_TAGS):
            yield from _iter_candidate_paths((*path, child))


def _is_prose(slot: Slot) -> bool:
    """Check if the slot is its parent's body text: paragraphs, or repeated sections or one-paragraph containers."""
    if slot.tag in PROSE_TAGS or slot.tag == TEXT:
        return True
    wraps_paragraph = [child.tag for child in slot.children] in ([TEXT], ["p"])
    return slot.elements > slot.pages and (wraps_paragraph or slot.tag == "section")


def _score_article_candidate(
    path: tuple[Slot, ...], varying_blocks: dict[Slot, list[Node]]
) -> float:
    """Score the path's last slot as a candidate article body, based on the varying prose directly inside it.

    Comments and teasers repeat within a page while the article does not, so the score is normalized by the slot's
    element count. A varying child or sibling headline and an ``<article>`` or ``<main>`` on the path each boost it.
    """

    def get_varying_length(roots: Iterable[Slot]) -> int:
        return sum(
            _length(varying_blocks[descendant])
            for root in roots
            for descendant in root.walk()
        )

    slot = path[-1]
    headline_lengths = [
        get_varying_length(child for child in container.children if child.tag == "h1")
        for container in path[-2:]
    ]
    has_semantic_tag = any(
        container.tag in ("article", "main") and container.elements == container.pages
        for container in path
    )
    weight = (8 if headline_lengths[-1] else 3 if headline_lengths[0] else 1) * (
        4 if has_semantic_tag else 1
    )
    if _is_widget(slot, varying_blocks) and not headline_lengths[-1]:
        weight /= 20
    # Exclude the headline from the prose length: a headline-only container is not the body.
    prose_length = get_varying_length(
        child for child in slot.children if _is_prose(child) and child.tag != "h1"
    )
    return (weight * prose_length + headline_lengths[-1]) * (
        slot.pages / slot.elements
    ) ** 2


def _filter_boilerplate(
    slot: Slot, varying_blocks: dict[Slot, list[Node]], needed: Collection[Slot] = ()
) -> Iterator[Node]:
    """Yield the varying blocks under a slot, skipping forms, menus, widgets and non-heading content in headers."""
    yield from varying_blocks[slot]
    for child in slot.children:
        if child.tag == "header":
            for heading in (
                descendant for descendant in child.walk() if descendant.tag in HEADINGS
            ):
                yield from _filter_boilerplate(heading, varying_blocks)
        elif child in needed or not (
            child.tag == "form" or _is_menu(child) or _is_widget(child, varying_blocks)
        ):
            yield from _filter_boilerplate(child, varying_blocks, needed)


def _is_widget(slot: Slot, varying_blocks: dict[Slot, list[Node]]) -> bool:
    """Check if the slot is a site widget: a container that starts with a constant label such as "Comments".

    An article section may also have a constant label, such as "Ingredients", but paragraphs or lists follow directly.
    """
    if slot.tag not in ("div", "section"):
        return False
    first_text_slot = next(
        descendant for descendant in slot.walk() if descendant.blocks
    )
    label = _get_all_blocks(first_text_slot)[0]
    has_prose = any(
        varying_blocks[descendant]
        for child in slot.children
        if child.tag in PROSE_TAGS
        for descendant in child.walk()
    )
    has_boilerplate_word = not BOILERPLATE_WORDS.isdisjoint(
        re.findall(r"\w+", label.text.lower())
    )
    return label not in varying_blocks[first_text_slot] and (
        has_boilerplate_word or not has_prose
    )


def _is_menu(slot: Slot) -> bool:
    if slot.tag in HEADINGS or slot.tag in ("p", TEXT):
        return False
    blocks = [
        block for descendant in slot.walk() for block in _get_all_blocks(descendant)
    ]
    return _length(blocks) < (1 - _MENU_SHARE) * sum(
        len(block.text) for block in blocks
    )
