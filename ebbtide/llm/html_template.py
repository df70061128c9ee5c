"""Infer a layout's template from the equivalence classes of its tokens and apply it to pages.

A *token* is the path of an element, or a block of text together with its path. Tokens that occur
equally often on every page of a layout come from the same template fragment and form a class.
See Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from ebbtide.llm.html_blocks import CONTAINER_TAGS, HEADING_TAGS, Block, Element

# The article is the innermost container whose fraction of its parent's slot text exceeds this
# threshold. The lower threshold applies if the container also includes the headline.
_MIN_ARTICLE_RATIO = 0.6
_MIN_ARTICLE_RATIO_WITH_HEADLINE = 0.3
# A slot is a menu if its link density exceeds this, or an ad slot if its recurring text ratio does.
_BOILERPLATE_RATIO = 0.8


@dataclass
class Token:
    """Token statistics summed over the ``pages`` containing it; ``tag`` is empty for text tokens.

    ``parent`` is the enclosing path and ``place`` the position of the first occurrence. ``blocks``,
    ``chars`` and ``link_chars`` measure its direct text, excluding boilerplate. ``vector`` hashes
    its per-page occurrence counts. ``recurring_chars`` measures text repeated across pages.
    """

    token: int
    parent: int
    tag: str
    depth: int
    place: int
    occurrences: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    pages: int = 1
    vector: int = 0
    recurring_chars: int = 0


class HostTemplate(NamedTuple):
    """A template's ``article`` path, ``skipped`` slots and equivalence classes with static text.

    ``paths`` lists every path the template covers, and ``adverts`` holds the recurring text
    tokens in the slots returned by ``find_recurring_text_slots``.
    """

    article: int
    skipped: list[int]
    classes: list[list[int]]
    paths: list[int]
    adverts: frozenset[int] = frozenset()


def compute_layout_signature(nodes: list[Element | Block]) -> int:
    """Hash a page's headline path and top-level regions into a layout signature.

    Variable content within a region, such as lists and comments, does not affect the signature.
    """
    elements = [
        node for node in nodes if isinstance(node, Element) and not node.is_furniture
    ]
    children_by_parent = defaultdict(list)
    for element in elements:
        children_by_parent[element.parent].append(element)
    wrapper = nodes[0]
    while (
        len(children := children_by_parent[wrapper]) == 1
        and children[0].tag in CONTAINER_TAGS
    ):
        wrapper = children[0]
    is_prose = wrapper.tag == "article" or any(child.tag == "p" for child in children)
    regions = (
        ()
        if is_prose
        else {child.path for child in children if child.tag in CONTAINER_TAGS}
    )
    headline_path = next(
        (element.path for element in elements if element.tag == "h1"), 0
    )
    return _combine_hashes([headline_path, wrapper.path, *sorted(regions)])


def extract_page_tokens(nodes: list[Element | Block]) -> list[Token]:
    """Return the distinct tokens of a page with their statistics."""
    tokens: dict[int, Token] = {}
    for position, node in enumerate(nodes):
        is_text = isinstance(node, Block)
        key, parent = (
            (node.token, node.element) if is_text else (node.path, node.parent)
        )
        if key not in tokens:
            parent_path, depth = (
                (parent.path, tokens[parent.path].depth + 1) if parent else (0, 0)
            )
            tokens[key] = Token(
                key, parent_path, "" if is_text else node.tag, depth, position
            )
        tokens[key].occurrences += 1
        if is_text and not parent.is_furniture:
            for token in (tokens[key], tokens[parent.path]):
                token.blocks += 1
                token.chars += len(node.text)
                token.link_chars += node.link_chars
    return list(tokens.values())


def infer_template(frequent_tokens: Iterable[Token]) -> HostTemplate:
    """Build nested equivalence classes from a layout's frequent tokens and find its article slots.

    Tokens from a single page cannot identify static text, but can still locate the article.
    """
    tokens = sorted(
        frequent_tokens, key=lambda token: (token.depth, token.place, token.token)
    )
    paths = {token.token: token for token in tokens if token.tag}
    classes = _build_equivalence_classes(tokens, paths)
    texts = [
        token
        for members in classes
        for token in members
        if not token.tag and token.pages > 1
    ]
    static_texts = _find_static_texts(texts, paths)

    non_link_chars = {
        path: token.chars - token.link_chars for path, token in paths.items()
    }
    slot_chars = dict(non_link_chars)
    for text in texts:
        slot_chars[text.parent] -= text.chars - text.link_chars
    if not any(slot_chars.values()) or _has_static_article(paths, slot_chars):
        # The pages are duplicates of one article, so their shared text is not template text.
        static_texts, slot_chars = [], non_link_chars
    for path in find_recurring_text_slots(tokens):
        slot_chars[path] = min(
            slot_chars[path], paths[path].chars - paths[path].recurring_chars
        )

    skipped = _find_menu_slots(paths) | _find_record_slots(classes, paths)
    if not any(chars for path, chars in slot_chars.items() if path not in skipped):
        skipped = set()
    article_path = _find_article_path(
        paths, {path: slot_chars[path] for path in slot_chars if path not in skipped}
    )

    template_tokens = paths.keys() | {text.token for text in static_texts}
    sorted_classes = (
        sorted(members, key=lambda token: token.place) for members in classes
    )
    sequences = (
        [token.token for token in members if token.token in template_tokens]
        for members in sorted_classes
    )
    text_classes = [
        sequence
        for sequence in sequences
        if any(token not in paths for token in sequence)
    ]
    return HostTemplate(article_path, sorted(skipped), text_classes, sorted(paths))


def find_recurring_text_slots(tokens: list[Token]) -> list[int]:
    """Return the minor slots that consist mostly of text repeated across articles."""
    paths = [token for token in tokens if token.tag]
    non_recurring_chars = sum(token.chars - token.recurring_chars for token in paths)
    minor_slots = (
        token
        for token in paths
        if token.tag not in HEADING_TAGS and token.chars < non_recurring_chars
    )
    return [
        slot.token
        for slot in minor_slots
        if slot.recurring_chars > _BOILERPLATE_RATIO * slot.chars
    ]


def combine_templates(
    layout_template: HostTemplate | None, shared_template: HostTemplate | None
) -> HostTemplate | None:
    """Merge the host-wide template into a layout's to cover tokens too rare in that layout."""
    if layout_template is None or shared_template is None:
        return layout_template or shared_template
    return layout_template._replace(
        skipped=layout_template.skipped
        + sorted(set(shared_template.skipped).difference(layout_template.paths)),
        classes=layout_template.classes + shared_template.classes,
        adverts=layout_template.adverts | shared_template.adverts,
    )


def extract_article(nodes: list[Element | Block], template: HostTemplate | None) -> str:
    """Return a page's article text, inferring a template from the page itself if none matches."""
    return "\n\n".join(block.text for block in _select_article_blocks(nodes, template))


def fingerprint_article(
    nodes: list[Element | Block], draft_template: HostTemplate | None
) -> tuple[int, int]:
    """Return hashes of the article's body (the slot with the most non-link text) and headline.

    Duplicates share the body hash, and edited copies share the headline hash. If there is no
    headline, the body hash is used for both.
    """
    blocks = _select_article_blocks(nodes, draft_template)
    slot_chars = Counter()
    for block in blocks:
        slot_chars[block.element.path] += len(block.text) - block.link_chars
    largest_slot = max(slot_chars, key=slot_chars.get, default=None)
    body = [block.token for block in blocks if block.element.path == largest_slot]
    headline = [block.token for block in blocks if block.element.tag == "h1"]
    return _combine_hashes(body), _combine_hashes(headline or body)


def _select_article_blocks(
    nodes: list[Element | Block], template: HostTemplate | None
) -> list[Block]:
    positions = {}
    for position, node in enumerate(nodes):
        positions.setdefault(
            node.token if isinstance(node, Block) else node.path, position
        )
    boilerplate = (
        {token for token in positions if token in template.adverts}
        if template
        else set()
    )
    for members in template.classes if template else ():
        member_positions = [positions.get(token) for token in members]
        # A class matches this page only if all its tokens are present in template order.
        if None not in member_positions and member_positions == sorted(
            member_positions
        ):
            boilerplate.update(
                token for token in members if isinstance(nodes[positions[token]], Block)
            )
    nodes = [
        node
        for node in nodes
        if not (isinstance(node, Block) and node.token in boilerplate)
    ]

    skipped = set(template.skipped if template else ())
    if (
        template is None
        or template.article == nodes[0].path
        or template.article not in positions
    ):
        template = infer_template(extract_page_tokens(nodes))
        skipped.update(template.skipped)

    article_elements, blocks, headline = set(), [], []
    for node in nodes:
        if isinstance(node, Element):
            if node.path == template.article or node.parent in article_elements:
                article_elements.add(node)
        elif not (node.element.is_furniture or node.element.path in skipped):
            if node.element in article_elements:
                blocks.append(node)
            elif node.element.tag == "h1" and not blocks:
                headline = [node]
    if blocks and all(block.element.tag != "h1" for block in blocks):
        blocks = headline + blocks
    return blocks


def _combine_hashes(hashes: list[int]) -> int:
    return xxh3_64_intdigest(repr(hashes).encode()) >> 1


def _build_equivalence_classes(
    tokens: list[Token], paths: dict[int, Token]
) -> list[list[Token]]:
    """Return the valid classes, outermost token first. ``tokens`` must list parents first.

    A token joins the class of its nearest ancestor with the same occurrence vector. Other elements
    must share a parent to form a class, which separates those whose vectors match by chance. Other
    text tokens get no class: they are passages that some articles have in common.
    """
    class_keys, classes = {}, defaultdict(list)
    for token in tokens:
        vector = (token.pages, token.occurrences, token.vector)
        ancestor = paths.get(token.parent)
        while ancestor and class_keys[ancestor.token][0] != vector:
            ancestor = (
                paths.get(ancestor.parent) if ancestor.pages == token.pages else None
            )
        if ancestor:
            class_keys[token.token] = class_keys[ancestor.token]
        elif token.tag:
            class_keys[token.token] = (vector, token.parent)
        else:
            continue
        classes[class_keys[token.token]].append(token)
    return list(classes.values())


def _find_static_texts(texts: list[Token], paths: dict[int, Token]) -> list[Token]:
    """Return static texts, except those filling most but not all of a slot, as in edited copies."""
    texts = [text for text in texts if text.chars]
    static_chars = Counter()
    for text in texts:
        static_chars[text.parent] += text.chars
    return [
        text
        for text in texts
        if not 0.5 < static_chars[text.parent] / paths[text.parent].chars < 1
    ]


def _has_static_article(paths: dict[int, Token], slot_chars: dict[int, int]) -> bool:
    """Check whether all headlines are static and one has multiple static sibling paragraphs."""
    text_slots = [token for token in paths.values() if token.chars > token.link_chars]
    headlines = [token for token in text_slots if token.tag == "h1"]
    headline_parents = {token.parent for token in headlines}
    paragraphs = (
        token
        for token in text_slots
        if token.tag == "p" and token.parent in headline_parents
    )
    return not any(slot_chars[token.token] for token in headlines) and any(
        token.blocks > token.pages and not slot_chars[token.token]
        for token in paragraphs
    )


def _find_menu_slots(paths: dict[int, Token]) -> set[int]:
    """Return the non-heading slots with high link density."""
    return {
        path
        for path, token in paths.items()
        if token.tag not in HEADING_TAGS
        and token.link_chars > _BOILERPLATE_RATIO * token.chars
    }


def _find_record_slots(classes: list[list[Token]], paths: dict[int, Token]) -> set[int]:
    """Return the slots of repeated multi-field records, such as comments and teasers."""
    record_slots = set()
    for container, *descendants in classes:
        is_repeated = (
            container.parent in paths
            and container.occurrences > paths[container.parent].occurrences
        )
        descendants = [token for token in descendants if token.depth > container.depth]
        fields = [
            token for token in (container, *descendants) if token.tag and token.chars
        ]
        is_section = any(
            token.tag in HEADING_TAGS and not token.link_chars for token in fields
        )
        if (
            is_repeated
            and container.tag in ("article", "div")
            and len(fields) > 1
            and not is_section
        ):
            record_slots.update(token.token for token in fields)
    return record_slots


def _find_article_path(paths: dict[int, Token], slot_chars: dict[int, int]) -> int:
    char_counts = Counter(slot_chars)
    block_counts = Counter()
    children = defaultdict(list)
    headline_paths = {
        path
        for path, token in paths.items()
        if token.tag == "h1" and slot_chars.get(path)
    }
    for path, token in reversed(paths.items()):
        if path in headline_paths:
            headline_paths.add(token.parent)
        block_counts[path] += token.blocks
        block_counts[token.parent] += block_counts[path]
        char_counts[token.parent] += char_counts[path]
        children[token.parent].append(token)

    def contains_article(token: Token) -> bool:
        min_ratio = (
            _MIN_ARTICLE_RATIO_WITH_HEADLINE
            if token.token in headline_paths
            else _MIN_ARTICLE_RATIO
        )
        # A single block, with or without a headline, is a paragraph or lead rather than an article.
        has_body = block_counts[token.token] > token.occurrences * (
            1 + (token.token in headline_paths)
        )
        is_container = token.tag == "article" or (
            token.tag in CONTAINER_TAGS and has_body
        )
        return (
            is_container
            and char_counts[token.token] > min_ratio * char_counts[token.parent]
        )

    current = next(iter(paths.values()))
    while current.tag != "article" and (
        candidates := [*filter(contains_article, children[current.token])]
    ):
        current = max(
            candidates,
            key=lambda token: (token.token in headline_paths, char_counts[token.token]),
        )
    return current.token
