"""Find passages of test items in training texts through a full-text index per shard.

A shard holds the words of many texts.  Its index is the list of the words that
precede the sorted suffixes of the shard, stored as a wavelet tree: a phrase is
searched from its last word to its first, and each word costs two rank queries per
level of the tree.  Where a phrase stands follows from every sixteenth position,
which is stored, by stepping back word by word to the nearest of them.

Indexes are a table of their own, so that later test items need no new indexing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playledger.session import materialise

#: Upper to lower case; everything else in ASCII that is no letter or digit separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Every so many positions of a shard are stored.
SAMPLED = 16

TEXTS = "array<struct<row_id:long,doc_id:{},n_words:long,first:long,place:long>>"
INDEX = "texts {}, size long, vocabulary binary, starts binary, levels binary, marked binary, samples binary"


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, in lower case as far as ASCII goes."""
    return (text or b"").translate(WORD_BYTES).split()


def pack_bits(bits: np.ndarray) -> bytes:
    """Bits as whole 64-bit words, with room for a rank query at the very end."""
    packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
    packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
    return packed.tobytes()


class Bits:
    """A row of bits that tells how many ones stand before a place."""

    def __init__(self, packed: bytes):
        self.blocks = np.frombuffer(packed, np.uint64)
        counts = np.bitwise_count(self.blocks).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.ones = int(counts.sum())

    def rank(self, places: np.ndarray) -> np.ndarray:
        block, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[block] + np.bitwise_count(self.blocks[block] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, places: np.ndarray) -> np.ndarray:
        return (self.blocks[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) == 1


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Positions of ``symbols`` by the text that starts there; the last symbol occurs once.

    Sorted first by as many symbols as fit one number, then by twice as many at a
    time, as long as any are equal; only those are sorted again.
    """
    size = len(symbols)
    bits = int(symbols.max()).bit_length() or 1
    reach = 62 // bits
    padded = np.append(symbols, np.zeros(reach, np.int64))
    keys = reduce(lambda key, ahead: (key << bits) | padded[ahead : ahead + size], range(1, reach), padded[:size])
    order = np.argsort(keys, kind="stable")
    slots, values = np.arange(size), keys[order]
    rank = np.empty(size + 1, np.int64)
    rank[size] = 0
    while True:
        opens = np.append(True, values[1:] != values[:-1])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(opens, np.arange(len(slots)), 0))]
        slots = slots[~(opens & np.append(opens[1:], True))]
        if not len(slots):
            return order
        tied = order[slots]
        values = rank[tied] * (size + 1) + rank[np.minimum(tied + reach, size)]
        by_value = np.argsort(values, kind="stable")
        order[slots], values = tied[by_value], values[by_value]
        reach *= 2


def index_words(pieces: list[list[bytes]]) -> dict:
    """The index of some lists of words, as columns of the index table."""
    numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(lengths + 1) - 1
    size = int(ends[-1]) + 1
    is_word = np.ones(size, bool)
    is_word[ends] = False
    symbols = np.zeros(size, np.int64)
    symbols[is_word] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(pieces)), np.int64, size - len(pieces))
    # The end of each piece is a symbol of its own, so that no order depends on the next piece.
    distinct = np.where(is_word, symbols + len(pieces) - 1, 0)
    distinct[ends] = np.arange(len(pieces))
    order = sort_suffixes(distinct)
    preceding = symbols[order - 1]
    marked = (order % SAMPLED == 0) | (preceding == 0)
    starts = np.cumsum(np.bincount(symbols, minlength=len(numbers) + 1))
    levels = []
    for level in reversed(range(len(numbers).bit_length())):
        bits = (preceding >> level) & 1 == 1
        levels.append(pack_bits(bits))
        preceding = np.concatenate([preceding[~bits], preceding[bits]])
    return {
        "size": size,
        "vocabulary": b" ".join(numbers),
        "starts": np.append(0, starts).astype(np.int32).tobytes(),
        "levels": b"".join(levels),
        "marked": pack_bits(marked),
        "samples": order[marked].astype(np.int32).tobytes(),
    }


class WordIndex:
    """The index of one shard, opened for searching."""

    def __init__(self, size: int, vocabulary: bytes, starts: bytes, levels: bytes, marked: bytes, samples: bytes):
        self.numbers = {word: number for number, word in enumerate(vocabulary.split(b" "), 1)} if vocabulary else {}
        self.starts = np.frombuffer(starts, np.int32).astype(np.int64)
        length = 8 * (size // 64 + 1)
        self.levels = [Bits(levels[at : at + length]) for at in range(0, len(levels), length)]
        self.zeros = [size - bits.ones for bits in self.levels]
        self.marked, self.samples = Bits(marked), np.frombuffer(samples, np.int32)

    def descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the rows before ``rows`` that hold the symbol end at the bottom of the tree."""
        for level, (bits, zeros) in enumerate(zip(self.levels, self.zeros), 1):
            ones = bits.rank(rows)
            rows = np.where((symbols >> (len(self.levels) - level)) & 1 == 1, zeros + ones, rows - ones)
        return rows

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row of each phrase and the row after its last one.

        A phrase is a row of word numbers from its last word to its first, then -1;
        one with an unknown word (0) has no rows.
        """
        low, high = self.starts[phrases[:, 0]], self.starts[phrases[:, 0] + 1]
        high = np.where((phrases == 0).any(axis=1), low, high)
        for column in phrases.T[1:]:
            on = np.flatnonzero((low < high) & (column > 0))
            if not len(on):
                break
            symbols = column[on]
            offset = self.starts[symbols] - self.descend(symbols, np.zeros_like(symbols))
            low[on], high[on] = offset + self.descend(symbols, low[on]), offset + self.descend(symbols, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the shard of the suffix of each row."""
        places, open_, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while True:
            stored = self.marked.get(rows)
            places[open_[stored]] = self.samples[self.marked.rank(rows[stored])] + steps
            open_, rows, steps = open_[~stored], rows[~stored], steps + 1
            if not len(open_):
                return places
            symbols = np.zeros_like(rows)
            for bits, zeros in zip(self.levels, self.zeros):
                one, ones = bits.get(rows), bits.rank(rows)
                symbols, rows = 2 * symbols + one, np.where(one, zeros + ones, rows - ones)
            rows = self.starts[symbols] + rows - self.descend(symbols, np.zeros_like(symbols))


def build_index(docs: DataFrame, longest_phrase: int = 10, shard_words: int = 400_000) -> DataFrame:
    """Index all words of ``docs`` (doc_id, text), one row per shard of about ``shard_words`` words.

    Texts longer than a shard are cut into pieces that overlap, so that every
    phrase of up to ``longest_phrase`` words lies whole in one of them.  The
    indexes are stored, since texts are numbered by task.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = INDEX.format(TEXTS.format(id_type.simpleString()))
    text_type = pa.list_(
        pa.struct([("row_id", pa.int64()), ("doc_id", to_arrow_type(id_type)), *((name, pa.int64()) for name in ("n_words", "first", "place"))])
    )
    step = shard_words - longest_phrase + 1

    def row(texts: list[dict], pieces: list[list[bytes]]) -> pa.RecordBatch:
        columns = index_words(pieces)
        arrays = [pa.array([texts], text_type), *(pa.array([value]) for value in columns.values())]
        return pa.RecordBatch.from_arrays(arrays, ["texts", *columns])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_ids = count(TaskContext.get().partitionId() << 33)
        texts, pieces, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words, row_id = words_of(text.as_py()), next(row_ids)
                for first in range(0, max(len(words) - longest_phrase + 1, 1), step):
                    texts.append({"row_id": row_id, "doc_id": doc_id, "n_words": len(words), "first": first, "place": held})
                    pieces.append(words[first : first + shard_words])
                    held += len(pieces[-1]) + 1
                    if held >= shard_words:
                        yield row(texts, pieces)
                        texts, pieces, held = [], [], 0
        if texts:
            yield row(texts, pieces)

    return materialise(docs.select("doc_id", "text").mapInArrow(indexed, schema), "word_index")


class Phrases(NamedTuple):
    """Some different phrases and the items that hold them."""

    words: list[bytes]
    #: Places in ``words``, from a phrase's last word to its first, then -1.
    rows: np.ndarray
    lengths: np.ndarray
    items: list[list]


def phrase_blocks(items: DataFrame, phrase_words: int, block_phrases: int) -> Iterator[Phrases]:
    """All runs of ``phrase_words`` words of the items, in blocks; a shorter item is one phrase."""
    holders: dict[tuple[bytes, ...], dict] = {}

    def block() -> Phrases:
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        rows = np.full((len(holders), phrase_words), -1)
        for row, phrase in zip(rows, holders):
            row[: len(phrase)] = [numbers[word] for word in reversed(phrase)]
        return Phrases(list(numbers), rows, (rows >= 0).sum(axis=1), [list(ids) for ids in holders.values()])

    for item_id, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        words = words_of(text and bytes(text))
        for start in range(max(len(words) - phrase_words + 1, min(len(words), 1))):
            holders.setdefault(tuple(words[start : start + phrase_words]), {})[item_id] = None
            if len(holders) == block_phrases:
                yield block()
                holders.clear()
    yield block()


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (start, end) in order, those that overlap or touch made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _search(indexes: DataFrame, phrases: Broadcast, item_type) -> DataFrame:
    """Spans and items found in each indexed piece of a text."""
    doc_type = indexes.schema["texts"].dataType.elementType["doc_id"].dataType
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    types = [pa.int64(), to_arrow_type(doc_type), pa.int64(), pa.list_(span), pa.list_(to_arrow_type(item_type))]
    names = ["row_id", "doc_id", "n_words", "spans", "items"]

    def search(index: WordIndex, places: np.ndarray) -> tuple[dict[int, list], dict[int, dict]]:
        sought = phrases.value
        numbers = np.array([*(index.numbers.get(word, 0) for word in sought.words), -1])
        low, high = index.find(numbers[sought.rows])
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        found = index.locate(np.arange(len(phrase)) + np.repeat(low - np.cumsum(counts) + counts, counts))
        text = np.searchsorted(places, found, "right") - 1
        spans, items = defaultdict(list), defaultdict(dict)
        for which, number, start, length in zip(text.tolist(), phrase.tolist(), (found - places[text]).tolist(), sought.lengths[phrase].tolist()):
            spans[which].append((start, start + length))
            items[which].update(dict.fromkeys(sought.items[number]))
        return spans, items

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                texts, *columns = (column[shard].as_py() for column in batch.columns)
                spans, items = {}, {}
                if len(phrases.value.rows):
                    spans, items = search(WordIndex(*columns), np.array([text["place"] for text in texts]))
                moved = [
                    [{"start": start + text["first"], "end": end + text["first"]} for start, end in merge_spans(spans.get(number, []))]
                    for number, text in enumerate(texts)
                ]
                values = [*([text[name] for text in texts] for name in names[:3]), moved, [list(items.get(n, [])) for n in range(len(texts))]]
                yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(values, types)], names)

    schema = f"row_id long, doc_id {doc_type.simpleString()}, n_words long, spans array<struct<start:long,end:long>>, items array<{item_type.simpleString()}>"
    return indexes.mapInArrow(searched, schema)


def find_passages(indexes: DataFrame, items: DataFrame, phrase_words: int = 10, block_phrases: int = 500_000) -> DataFrame:
    """Where do the indexed texts repeat ``phrase_words`` consecutive words of an item (item_id, text)?

    Returns one row per text: doc_id, n_words, spans (start and end in words, in
    order and apart from each other) to remove, and items, the different ids of
    the items found.  An item with fewer words is looked for as a whole; one
    without words is never found.  Null and empty texts have no words and no
    spans; repeated rows and ids keep a row each.

    The items are sent to all tasks in blocks of ``block_phrases`` different
    phrases, each searched on its own.  ``phrase_words`` may not exceed the
    ``longest_phrase`` of the indexes.
    """
    context, item_type = indexes.sparkSession.sparkContext, items.schema["item_id"].dataType
    blocks = [_search(indexes, context.broadcast(block), item_type) for block in phrase_blocks(items, phrase_words, block_phrases)]
    # Pieces of one text, and what the blocks found in it, come together.
    whole = reduce(DataFrame.unionAll, blocks).groupBy("row_id").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("spans")
            spans = [merge_spans([(span["start"], span["end"]) for span in row]) for row in batch.column(at).to_pylist()]
            rows = [[{"start": start, "end": end} for start, end in row] for row in spans]
            yield batch.set_column(at, batch.schema.field(at), pa.array(rows, batch.schema.field(at).type))

    whole = whole.drop("row_id")
    return whole.mapInArrow(merged, whole.schema)


def find_test_passages(docs: DataFrame, items: DataFrame, phrase_words: int = 10) -> DataFrame:
    """Index ``docs`` and look for the items in them; see ``find_passages``."""
    return find_passages(build_index(docs, phrase_words), items, phrase_words)
