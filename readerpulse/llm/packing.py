"""Packing tokenised documents into training windows of several sizes.

Documents are routed by length to tiers of context sizes. A long document fills
windows of the longest size; what is left of it, or a shorter document, opens a
window of the smallest size that holds it. The gap behind it is filled from the
shorter tiers, and only the document that fills the last of a gap is cut. So long
texts stay whole, short ones share windows, and no window needs padding.

Each task packs the documents that it reads, so nothing is shuffled. Windows of one
size are dealt into step groups of equal token counts, for one training step each.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructType
from tokenizers import Tokenizer

#: Context sizes in tokens, each half the one before.
SIZES = (2048, 1024, 512, 256)
#: Tokens of a step group.
STEP_TOKENS = 16 * SIZES[0]
#: Bytes of stretches between spaces, and of their ids, that a worker keeps.
KEPT_BYTES = 48 << 20
#: Where signs follow a word.
SIGNED = r"([0-9A-Za-z])([.,;:!?#$%&*])"
#: Unknown words, and texts, encoded at once.
JOINED_WORDS, ENCODED_ROWS = 1000, 1000
PLACES = ("start", "length", "doc_tokens", "sequence_id", "offset", "window", "step_group")


def read_tokenizer(path: str) -> str:
    """The description of a tokenizer, to be passed to `pack`."""
    with open(os.path.expanduser(path), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(description: str) -> Callable[[list[str] | pa.Array], list[np.ndarray]]:
    """A worker's function from texts to ids, equal to the tokenizer's own, without special tokens.

    The tokenizer must drop white space and part words from the signs behind them,
    so that a text's ids are those of the stretches between its spaces in turn. Most
    of these come again and again, so each is looked up once for all texts of a call.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Each core has a task of its own.
    tokenizer = Tokenizer.from_str(description)
    # Known stretches, the ids of all of them in a row, and where those of each start.
    known, ids, starts = nothing = pa.array([], pa.string()), np.array([], dtype="<u4"), np.array([0])
    lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("AZ") == "az"
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    last = np.zeros(tokenizer.get_vocab_size(), dtype=bool)  # Ids that end a word.
    last[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def each(parts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def together(words: list[str]) -> list[bytes]:
        """Ids of words of plain letters, which are encoded as one text and told apart by their ends."""
        ids = np.array(tokenizer.encode(" ".join(words), add_special_tokens=False).ids, dtype="<u4")
        ends = (np.flatnonzero(last[ids]) + 1) * ids.itemsize
        if len(ends) != len(words):
            return each(words)
        joined = ids.tobytes()
        return [joined[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def learn(words: list[str]) -> list[bytes]:
        plain = [w for w in words if w.isascii() and w.isalpha()]
        others = [w for w in words if not (w.isascii() and w.isalpha())]
        found = dict(zip(others, each(others), strict=True))
        for at in range(0, len(plain), JOINED_WORDS):
            some = plain[at : at + JOINED_WORDS]
            found.update(zip(some, together(some), strict=True))
        return [found[w] for w in words]

    def encode(texts: list[str] | pa.Array) -> list[np.ndarray]:
        nonlocal known, ids, starts
        if known.nbytes + ids.nbytes > KEPT_BYTES:
            known, ids, starts = nothing
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts.cast(pa.string())
        if lowers:  # Special tokens are told apart by case.
            texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        # A word is mostly known without the signs behind it.
        texts = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), SIGNED, r"\1 \2")
        stretches = pc.split_pattern(texts, " ")
        coded = stretches.flatten().dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=known)
        new, places = coded.dictionary.filter(found.is_null()), found.fill_null(-1).to_numpy().copy()
        if len(new):
            places[places < 0] = np.arange(len(known), len(known) + len(new))
            learned = learn(new.to_pylist())
            known, ids = pa.concat_arrays([known, new]), np.concatenate([ids, np.frombuffer(b"".join(learned), dtype="<u4")])
            starts = np.concatenate([starts, starts[-1] + np.cumsum([len(i) // 4 for i in learned])])
        # Put the ids of all stretches in a row.
        places = places[coded.indices.to_numpy()]
        first, lengths = starts[places], starts[places + 1] - starts[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        row = ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
        return [row[start:end] for start, end in pairwise(ends[stretches.offsets.to_numpy()].tolist())]

    return encode


def pack(documents: DataFrame, tokenizer: str, end_id: int, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per piece of a document: the columns of `keep` and

    - `start`, `length`: the piece's tokens within its document of `doc_tokens`, which ends in `end_id`
    - `ids`: these tokens, as little-endian unsigned 32-bit integers
    - `sequence_id`, `offset`, `window`: the window that it lies in, where, and the window's size
    - `step_group`: windows of one size that make up a training step

    Every token lies in exactly one piece. All windows are full: the last tokens of
    a task go to windows of ever smaller powers of two. A null or empty text has its
    end token only, and repeated rows are packed each for itself.
    """
    kept = documents.select(*keep)
    schema = StructType(list(kept.schema.fields))
    for name in PLACES:
        schema = schema.add(name, LongType())
    schema = schema.add("ids", BinaryType())

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer), Packer(TaskContext.get().partitionId() << 40)
        end, arrow_types = np.array([end_id], dtype="<u4"), None
        for batch in batches:
            fields = batch.columns[:-1]
            arrow_types = [c.type for c in fields]
            for at in range(0, batch.num_rows, ENCODED_ROWS):
                texts = pc.fill_null(batch.columns[-1].slice(at, ENCODED_ROWS), "")
                for row, ids in enumerate(encode(texts), at):
                    packer.add([c[row] for c in fields], np.append(ids, end))
            packer.fill()
            yield from rows(packer.take(), arrow_types)
        packer.finish()
        yield from rows(packer.take(), arrow_types)

    def rows(pieces: list[tuple], arrow_types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(pieces), 5000):
            owners, places, ids = zip(*pieces[at : at + 5000], strict=True)
            columns = [pa.array([o[i].as_py() for o in owners], t) for i, t in enumerate(arrow_types)]
            columns += [pa.array(c) for c in np.array(places, dtype=np.int64).T]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=schema.fieldNames())

    return documents.select(*keep, text).mapInArrow(packed, schema)


class Packer:
    """Packs the documents of one task. `first_id` is the number of its first window."""

    def __init__(self, first_id: int):
        self.next_id = first_id
        self.first_id = first_id
        #: By tier, pieces that wait for a window: owner, start, ids, and the whole document's length.
        self.waiting: dict[int, deque[tuple]] = {size: deque() for size in SIZES}
        self.windows: defaultdict[int, int] = defaultdict(int)
        self.done: list[tuple] = []

    def add(self, owner: object, ids: np.ndarray) -> None:
        """Put a document's full windows down, and the rest into its tier."""
        whole = len(ids) // SIZES[0] * SIZES[0]
        for start in range(0, whole, SIZES[0]):
            self._close([(owner, start, ids[start : start + SIZES[0]], len(ids))])
        self._route((owner, whole, ids[whole:], len(ids)))

    def _route(self, piece: tuple) -> None:
        if len(piece[2]):
            self.waiting[min(s for s in SIZES if s >= len(piece[2]))].append(piece)

    def fill(self) -> None:
        """Pack what waits, from the longest tier down, until a gap can't be filled from the shorter ones."""
        for place, size in enumerate(SIZES):
            while self.waiting[size] and self._pack(size, SIZES[place:]):
                pass

    def _pack(self, size: int, tiers: tuple[int, ...]) -> bool:
        """Fill one window of `size`, or leave its pieces waiting and return False."""
        pieces, gap = [self.waiting[size].popleft()], 0
        while gap := size - sum(len(p[2]) for p in pieces):
            # The longest tier whose documents may fit the gap, else whatever waits below the window's own.
            below = [t for t in tiers[1:] or tiers if self.waiting[t]]
            if not below:
                self.waiting[size].extendleft(reversed(pieces))
                return False
            pieces.append(self._cut(max((t for t in below if t <= gap), default=min(below)), gap))
        self._close(pieces)
        return True

    def _cut(self, tier: int, gap: int) -> tuple:
        """The next piece of a tier, or as much of it as fits; the rest goes back."""
        owner, start, ids, total = self.waiting[tier].popleft()
        self._route((owner, start + gap, ids[gap:], total))
        return owner, start, ids[:gap], total

    def finish(self) -> None:
        """Pack the rest in the order of the tiers, cutting at every window's end."""
        left = sum(len(p[2]) for tier in self.waiting.values() for p in tier)
        while left:
            size = min(SIZES[0], 1 << left.bit_length() - 1)
            pieces, gap = [], size
            while gap:
                pieces.append(self._cut(next(s for s in SIZES if self.waiting[s]), gap))
                gap -= len(pieces[-1][2])
            self._close(pieces)
            left -= size

    def _close(self, pieces: list[tuple]) -> None:
        size = sum(len(p[2]) for p in pieces)
        # Groups of one size hold equal numbers of tokens, so a step's work is the same on every machine.
        group = self.first_id + (self.windows[size] // (STEP_TOKENS // size) << 12) + size
        self.windows[size] += 1
        offset = 0
        for owner, start, ids, total in pieces:
            self.done.append((owner, (start, len(ids), total, self.next_id, offset, size, group), ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def take(self) -> list[tuple]:
        """The pieces put down since the last call."""
        done, self.done = self.done, []
        return done
