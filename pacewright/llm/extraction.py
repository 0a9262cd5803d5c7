"""Extract the main text of web pages by labelling their text blocks with a minimum cut.

A linear classifier predicts each block's log odds of being content from its text, links and DOM
position. The log odds set the capacity of the block's edge to the content or boilerplate terminal.
Edges between consecutive blocks, or blocks close in the tree, penalize giving them different
labels. As a result, a short line inside an article is kept and a long line inside a menu is dropped.

Pages are processed independently, so extraction needs no shuffle.
"""

from collections.abc import Iterator
from math import log1p, sumprod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pacewright.llm.batches import (
    Columns,
    map_partitions,
    make_arrow_udf,
    split_text_batches,
    sanitize_text,
)
from pacewright.llm.columns import with_struct_fields
from pacewright.llm.html_blocks import (
    HEADING_TAGS,
    TEXT_TAGS,
    Block,
    Element,
    BoilerplateHint,
    ElementRole,
    parse_page,
)
from pacewright.llm.min_cut import find_source_side
from pacewright.llm.optimize import minimize
from pacewright.sources.folders import stage

_CAPACITY_SCALE = 100
_SATURATION_LENGTH = 400
_MAX_HOPS = 6
_MIN_LEAD_LENGTH = 60
_CONTENT_ROLES = (ElementRole.ARTICLE, ElementRole.MAIN, ElementRole.NAMED_CONTENT)
# Weight given to prose under an ambiguous class name or id when locating the main content.
_AMBIGUOUS_PROSE_WEIGHT = 0.25
_SENTENCE_TERMINATORS = tuple('.!?…。"”»')


class BlockFeatures(NamedTuple):
    """A block's classifier features, each in [0, 1]. Also used to hold one weight per feature."""

    bias: float
    length: float
    link_share: float
    ends_sentence: float
    is_headline: float
    in_chrome: float
    named_as_chrome: float
    doubtfully_named: float
    in_topic_section: float
    elsewhere_in_marked_content: float
    beside_marked_content: float
    in_densest_container: float


# Fitted on synthetic pages with varied layouts. Use ``fit_weights`` to fine-tune on labelled pages.
DEFAULT_WEIGHTS = BlockFeatures(
    bias=-6.91,
    length=3.02,
    link_share=-8.33,
    ends_sentence=-0.42,
    is_headline=12.37,
    in_chrome=-15.03,
    named_as_chrome=-15.06,
    doubtfully_named=-13.52,
    in_topic_section=19.2,
    elsewhere_in_marked_content=11.45,
    beside_marked_content=-3.76,
    in_densest_container=13.27,
)


def extract_main_text(
    pages: DataFrame,
    *,
    weights: BlockFeatures = DEFAULT_WEIGHTS,
    smoothness: float = 1.5,
    html: str = "html",
) -> DataFrame:
    """Add ``text`` (newline-joined content blocks) and ``n_chars`` (its length in code points).

    ``smoothness`` is the penalty, in log odds, for labelling two adjacent paragraphs differently.
    Character references are decoded. Whitespace within a block, or a single ``<br>``, collapses to
    one space. Null pages, empty pages and pages without content produce an empty string. There is
    no limit on page length or depth, malformed markup is parsed on a best-effort basis, and blocks
    whose label is tied are dropped.

    Rows are processed independently, including duplicates. Input columns are preserved, except that
    existing ``text`` and ``n_chars`` columns are replaced. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> Columns:
        texts = [
            extract_page_text(page, weights, smoothness) for page in batch.to_pylist()
        ]
        return texts, [len(text) for text in texts]

    extract_udf = make_arrow_udf(
        pages.sparkSession, extract_batch, "text string, n_chars long"
    )
    return with_struct_fields(pages, extract_udf(sanitize_text(html)))


def fit_weights(
    examples: DataFrame,
    *,
    prior: BlockFeatures = DEFAULT_WEIGHTS,
    penalty: float = 1.0,
    passes: int = 20,
    html: str = "html",
    text: str = "text",
) -> BlockFeatures:
    """Fit the block classifier by logistic regression on pages labelled with their main ``text``.

    A block is labelled as content if it equals a line of that text. An L2 ``penalty`` regularizes
    the weights toward ``prior``. Features absent from the examples get their prior weight, as do
    all features if there are no examples.
    """

    def build_training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            rows = []
            for page, main_text in zip(*batch.to_pydict().values(), strict=True):
                (blocks, elements), content_lines = parse_page(page), set(
                    main_text.split("\n")
                )
                block_features = zip(
                    blocks, _extract_features(blocks, elements), strict=True
                )
                rows += [
                    (block.text in content_lines, *features)
                    for block, features in block_features
                ]
            yield list(np.array(rows, float).reshape(-1, len(DEFAULT_WEIGHTS) + 1).T)

    feature_names = BlockFeatures._fields
    pages_df = examples.select(
        sanitize_text(html).alias("text"), sanitize_text(text).alias("known")
    )
    schema = ", ".join(f"{name} double" for name in ("label", *feature_names))
    training_df = stage(map_partitions(pages_df, build_training_rows, schema))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logit_expr = " + ".join(
            f"{weight}D * {name}" for weight, name in zip(weights, feature_names)
        )
        terms = [
            "greatest(odds, 0) + log1p(exp(-abs(odds))) - label * odds",
            *(f"((1 + tanh(odds / 2)) / 2 - label) * {name}" for name in feature_names),
        ]
        sum_exprs = (f"coalesce(sum({term}), 0D)" for term in terms)
        loss, *gradient = (
            training_df.selectExpr("*", f"{logit_expr} AS odds")
            .selectExpr(*sum_exprs)
            .first()
        )
        delta = weights - prior
        return loss + penalty * delta @ delta / 2, gradient + penalty * delta

    scales = np.full(len(DEFAULT_WEIGHTS), 4 / (4 + training_df.count()))
    return BlockFeatures(
        *minimize(objective, np.array(DEFAULT_WEIGHTS), scales, passes).tolist()
    )


def extract_page_text(
    html: str, weights: BlockFeatures = DEFAULT_WEIGHTS, smoothness: float = 1.5
) -> str:
    """Return the main text of a single page."""
    blocks, elements = parse_page(html)
    capacities = [
        round(_CAPACITY_SCALE * sumprod(weights, features))
        for features in _extract_features(blocks, elements)
    ]
    content_mask = find_source_side(
        capacities, _build_edges(blocks, elements, _CAPACITY_SCALE * smoothness)
    )
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, content_mask, strict=True)
        if is_content
    )


def _extract_features(
    blocks: list[Block], elements: list[Element]
) -> Iterator[BlockFeatures]:
    prose_lengths = [0.0] * len(elements)
    for block in blocks:
        prose_lengths[block.element] += len(block.text) * (1 - block.link_share)
    has_headline = _sum_subtrees(
        [element.tag == "h1" for element in elements], elements
    )
    in_chrome = _flag_boilerplate_by_markup(elements)
    named_as_chrome = _flag_boilerplate_by_name(elements, prose_lengths, has_headline)
    prose_lengths = [
        0 if in_chrome[i] or named_as_chrome[i] else length
        for i, length in enumerate(prose_lengths)
    ]
    is_ambiguous, in_section = _flag_ambiguous_names(blocks, elements, prose_lengths)
    prose_lengths = [
        length * _AMBIGUOUS_PROSE_WEIGHT if is_ambiguous[i] else length
        for i, length in enumerate(prose_lengths)
    ]
    in_marked_content = _flag_marked_content(elements, prose_lengths)
    in_densest = _flag_densest_container(
        elements, prose_lengths, has_headline, in_marked_content
    )
    has_marked_content = any(in_marked_content)
    for block in blocks:
        i = block.element
        is_headline = elements[i].tag == "h1"
        yield BlockFeatures(
            1,
            min(log1p(len(block.text) / 6) / log1p(_SATURATION_LENGTH / 6), 1),
            block.link_share,
            block.text.endswith(_SENTENCE_TERMINATORS),
            is_headline,
            in_chrome[i],
            named_as_chrome[i],
            is_ambiguous[i],
            in_section[i] and (in_marked_content[i] or in_densest[i]),
            in_marked_content[i] and not in_densest[i],
            has_marked_content and not in_marked_content[i] and not is_headline,
            in_densest[i],
        )


def _build_edges(
    blocks: list[Block], elements: list[Element], base_capacity: float
) -> Iterator[tuple[int, int, int]]:
    """Yield edges to the previous block and previous sibling, halving capacity per extra hop."""
    last_child: dict[int, int] = {}
    for index, block in enumerate(blocks):
        if index:
            hops = _tree_distance(elements, blocks[index - 1].element, block.element)
            yield index - 1, index, round(base_capacity / 2 ** max(hops - 2, 0))
        parent = elements[block.element].parent
        if last_child.get(parent, index) < index - 1:
            yield last_child[parent], index, round(base_capacity / 2)
        last_child[parent] = index


def _tree_distance(elements: list[Element], i: int, j: int) -> int:
    hops = 0
    while i != j and hops < _MAX_HOPS:
        if elements[i].depth < elements[j].depth:
            i, j = j, i
        i, hops = elements[i].parent, hops + 1
    return hops


def _flag_boilerplate_by_markup(elements: list[Element]) -> list[bool]:
    """Flag subtrees whose tag or role marks them as boilerplate, except an article's headings."""
    in_content = _propagate_to_descendants(
        [element.part in _CONTENT_ROLES for element in elements], elements
    )
    in_header = _propagate_to_descendants(
        [element.part is ElementRole.HEADER for element in elements], elements
    )
    chrome_flags = _propagate_to_descendants(
        [element.part is ElementRole.CHROME for element in elements], elements
    )
    return [
        in_chrome
        or in_header[i]
        and not (in_content[i] and elements[i].tag in HEADING_TAGS)
        for i, in_chrome in enumerate(chrome_flags)
    ]


def _flag_boilerplate_by_name(
    elements: list[Element], prose_lengths: list[float], has_headline: list[int]
) -> list[bool]:
    """Flag forms and subtrees named like ``sidebar-left``, unless they wrap the main content."""
    has_main = _sum_subtrees(
        [element.part is ElementRole.MAIN for element in elements], elements
    )
    subtree_lengths = _sum_subtrees(prose_lengths, elements)
    is_boilerplate_root = [
        element.naming is BoilerplateHint.PLAIN
        and not (
            has_main[i]
            or has_headline[i]
            and 2 * subtree_lengths[i] > subtree_lengths[0]
        )
        for i, element in enumerate(elements)
    ]
    return _propagate_to_descendants(is_boilerplate_root, elements)


def _flag_ambiguous_names(
    blocks: list[Block], elements: list[Element], prose_lengths: list[float]
) -> tuple[list[bool], list[bool]]:
    """Flag ambiguously named subtrees and, separately, the body text of such ``<section>`` tags.

    An ambiguous name is ignored on an element containing the lead (the first paragraph after the
    headline) if that element is also marked as content or has more prose than all unambiguous
    elements combined.
    """
    is_ambiguous_root = [
        element.naming is BoilerplateHint.DOUBTFUL for element in elements
    ]
    if not any(is_ambiguous_root):
        return is_ambiguous_root, is_ambiguous_root
    unambiguous_length = sum(prose_lengths) - sumprod(
        _propagate_to_descendants(list(is_ambiguous_root), elements), prose_lengths
    )
    headline_index = next(
        (n for n, b in enumerate(blocks) if elements[b.element].tag == "h1"), -1
    )
    after_headline = (block.element for block in blocks[headline_index + 1 :])
    lead_index = next(
        (i for i in after_headline if prose_lengths[i] >= _MIN_LEAD_LENGTH), None
    )
    has_lead = _sum_subtrees([i == lead_index for i in range(len(elements))], elements)
    for i, subtree_length in enumerate(_sum_subtrees(prose_lengths, elements)):
        if has_lead[i] and (
            elements[i].part in _CONTENT_ROLES or subtree_length > unambiguous_length
        ):
            is_ambiguous_root[i] = False
    in_section = []
    for i, element in enumerate(elements):
        is_section_text = (
            element.tag in TEXT_TAGS
            and not is_ambiguous_root[i]
            and in_section[element.parent]
        )
        in_section.append(
            is_section_text or is_ambiguous_root[i] and element.tag == "section"
        )
    return _propagate_to_descendants(is_ambiguous_root, elements), in_section


def _flag_marked_content(
    elements: list[Element], prose_lengths: list[float]
) -> list[bool]:
    """Flag subtrees with the most specific content role that covers over 20% of the prose."""
    for role in _CONTENT_ROLES:
        in_role = _propagate_to_descendants(
            [element.part is role for element in elements], elements
        )
        if 5 * sumprod(in_role, prose_lengths) > sum(prose_lengths):
            return in_role
    return [False] * len(elements)


def _flag_densest_container(
    elements: list[Element],
    prose_lengths: list[float],
    has_headline: list[int],
    in_marked_content: list[bool],
) -> list[bool]:
    """Flag the subtrees of the container with the most direct prose and its same-class siblings."""
    containers, scores = [], [0.0] * len(elements)
    parent_indices = {element.parent for element in elements}
    for i, element in enumerate(elements):
        is_text = (
            element.tag in TEXT_TAGS
            or i not in parent_indices
            and element.part is ElementRole.PLAIN
        )
        containers.append(container := containers[element.parent] if is_text else i)
        scores[container] += prose_lengths[i]
        if container:
            scores[elements[container].parent] += prose_lengths[i] / 3
    best_index = max(
        range(len(elements)),
        key=lambda i: scores[i]
        * (3 if i and has_headline[i] else 1)
        * (1 + 4 * in_marked_content[i]),
    )
    best = elements[best_index]
    sibling_key = (
        (best.parent, best.tag, best.classes)
        if best.classes or best.tag == "section"
        else None
    )
    is_selected = [
        i == best_index or (e.parent, e.tag, e.classes) == sibling_key
        for i, e in enumerate(elements)
    ]
    return _propagate_to_descendants(is_selected, elements)


def _sum_subtrees(values: list, elements: list[Element]) -> list:
    """Return each element's value plus the values of all its descendants."""
    totals = list(values)
    for i in range(len(elements) - 1, 0, -1):
        totals[elements[i].parent] += totals[i]
    return totals


def _propagate_to_descendants(flags: list[bool], elements: list[Element]) -> list[bool]:
    """Flag every descendant of a flagged element. Modifies ``flags`` in place and returns it."""
    for i, element in enumerate(elements):
        flags[i] = flags[i] or flags[element.parent]
    return flags
