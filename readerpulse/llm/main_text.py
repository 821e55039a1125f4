"""Main text of web pages by a tree-structured graphical model.

Every block element is a variable with two states, main text or other. Features
of the element speak for a state, and a potential between parent and child says
how often the state changes from one to the other, for each kind of child. Sum-product messages, first from the leaves up
and then from the root down, give each element's exact probability given the
whole page; text of elements that are more likely main text is kept.

Both kinds of potentials are counted from labelled pages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.dom import Block, Page, read_page
from readerpulse.llm.page_layouts import MAIN, OTHER

#: Added to every count, so that nothing is impossible.
PRIOR = 1.0
#: Log-likelihoods (other, main) by feature or potential. A feature not seen in training speaks for neither.
Model = dict[str, tuple[float, float]]


def features(block: Block) -> Iterator[str]:
    """What speaks for a block's state, beside its neighbours. Length does not: articles may consist of short lines."""
    yield f"links {(2 * block.link_length > block.text_length) + (block.link_length > 0)}"
    for word in block.words:
        yield f"word {word}"


def outline(page: Page) -> Iterator[str]:
    """What speaks for the state of the page itself: the kinds of blocks that stand directly in it, and text outside links."""
    yield from {f"holds {block.tag}" for block in page.blocks[1:] if block.parent == 0}
    if page.blocks[0].text_length > page.blocks[0].link_length:
        yield "holds text"


def potentials(parent: int, block: Block) -> tuple[str, str]:
    """Names of the potential between a parent's state and this block: for its tag, and for any. The page itself is a parent of its own kind."""
    kind = "parent" if block.parent else "page"
    return f"{kind} {parent} {block.tag}", f"{kind} {parent}"


def labelled(page: Page) -> list[int]:
    """States of a labelled page's blocks: 1 within `data-main`, 0 elsewhere and within `data-other`."""
    states = [int(MAIN in page.blocks[0].attributes)]
    for block in page.blocks[1:]:
        states.append(0 if OTHER in block.attributes else 1 if MAIN in block.attributes else states[block.parent])
    return states


def train(pages: DataFrame, html: str = "html") -> Model:
    """Count the potentials on labelled pages, in Spark. The model holds one entry per distinct feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[tuple[str, int]] = Counter()
            for text in batch.column(0).to_pylist():
                page = read_page(text or "")
                states = labelled(page)
                seen.update((name, states[0]) for name in ("root", *outline(page)))
                for block, state in zip(page.blocks[1:], states[1:], strict=True):
                    seen.update((name, state) for name in potentials(states[block.parent], block))
                    seen.update((feature, state) for feature in features(block))
            names, states = zip(*seen, strict=True) if seen else ((), ())
            yield pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string()), "state": pa.array(states, pa.int32()), "n": pa.array(seen.values(), pa.int64())})

    counted = pages.select(html).mapInArrow(count, "feature string, state int, n long").groupBy("feature", "state").agg(F.sum("n").alias("n"))
    counts = {(row.feature, row.state): row.n for row in counted.collect()}
    totals = [sum(counts.get((f"{kind} {parent}", s), 0) for kind in ("parent", "page") for parent in (0, 1)) for s in (0, 1)]
    pages_in = [counts.get(("root", s), 0) for s in (0, 1)]
    model: Model = {}
    for feature in {feature for feature, _ in counts}:
        n = [counts.get((feature, s), 0) + PRIOR for s in (0, 1)]
        # A potential is a distribution over the child's states; a feature is one outcome among all in each state.
        outcomes = pages_in if feature.startswith("holds ") else totals
        of = (sum(n), sum(n)) if feature.startswith(("parent ", "page ", "root")) else (outcomes[0] + 2 * PRIOR, outcomes[1] + 2 * PRIOR)
        model[feature] = (math.log(n[0] / of[0]), math.log(n[1] / of[1]))
    return model


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def probabilities(page: Page, model: Model) -> list[float]:
    """Each block's probability to be main text, given the whole page. The page itself is one where main text stands directly in it."""
    blocks = page.blocks
    given = [[next(model[name] for name in potentials(parent, block) if name in model) for parent in (0, 1)] for block in blocks]
    known = [[0.0, 0.0] for _ in blocks]
    for i, (own, block) in enumerate(zip(known, blocks, strict=True)):
        for feature in features(block) if i else ("root", *outline(page)):
            other, main = model.get(feature, (0.0, 0.0))
            own[0] += other
            own[1] += main
    # Upward: children stand after their parents, so going backwards completes a block before it reports.
    up = [(0.0, 0.0)] * len(blocks)
    for i in range(len(blocks) - 1, 0, -1):
        a, b = known[i]
        up[i] = (_log_sum(given[i][0][0] + a, given[i][0][1] + b), _log_sum(given[i][1][0] + a, given[i][1][1] + b))
        above = known[blocks[i].parent]
        above[0] += up[i][0]
        above[1] += up[i][1]
    # Downward: a child hears what its parent knows from everywhere else.
    total = _log_sum(*known[0])
    belief = [(known[0][0] - total, known[0][1] - total)]
    for i in range(1, len(blocks)):
        other, main = belief[blocks[i].parent]
        other, main = other - up[i][0], main - up[i][1]
        a = known[i][0] + _log_sum(other + given[i][0][0], main + given[i][1][0])
        b = known[i][1] + _log_sum(other + given[i][0][1], main + given[i][1][1])
        total = _log_sum(a, b)
        belief.append((a - total, b - total))
    return [math.exp(main) for _, main in belief]


def main_text(html: str, model: Model) -> str:
    """The page's main text: blocks in page order, joined by an empty line, white space within a block as one space."""
    page = read_page(html)
    chances = probabilities(page, model)
    parts: list[tuple[int, list[str]]] = []
    for block, text in page.text:
        if chances[block] > 0.5:
            if not parts or parts[-1][0] != block:
                parts.append((block, []))
            parts[-1][1].append(text)
    cleaned = (" ".join("".join(texts).split()) for _, texts in parts)
    return "\n\n".join(text for text in cleaned if text)


def extract(pages: DataFrame, model: Model, html: str = "html") -> DataFrame:
    """Add `text`, the main text, and `n_chars`, its length in code points. A null page has an empty text. Columns of these names are replaced."""

    @F.arrow_udf("string")
    def texts(documents: pa.Array) -> pa.Array:
        return pa.array([main_text(d.as_py(), model) if d.is_valid else "" for d in documents], pa.string())

    return pages.withColumn("text", texts(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))
