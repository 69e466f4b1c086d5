"""Packing tokenised documents into training windows of several context sizes."""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

SPACES, LETTERS, NUMBERS = "\t-\r \x85\xa0", "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
#: The tokenizer's split pattern, written out for the characters of Latin-1.
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")


class WordIds(dict):
    """Position of each word's token ids in one flat list, filled on first use."""

    def __init__(self, tokenize, spelled: dict[int, str]):
        super().__init__()
        self.tokenize, self.spelled = tokenize, spelled
        self.ids, self.ends = array("I"), array("q", [0])

    def __missing__(self, word: str) -> int:
        self.ids.extend([token.id for token in self.tokenize(word if word.isascii() and word.isprintable() else word.translate(self.spelled))])
        self.ends.append(len(self.ids))
        self[word] = place = len(self.ends) - 2
        return place


class CachedTokenizer:
    """A word-end BPE tokenizer that computes each distinct word once.

    Its words never depend on their neighbours.  Texts with characters outside
    Latin-1, or that may hold a special token, go through the tokenizer whole.
    The cache starts afresh beyond ``most_words``, which changes no result.
    """

    def __init__(self, path: str, most_words: int = 500_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelled = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(256)}
        self.words = WordIds(self.tokenizer.model.tokenize, self.spelled)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, without special tokens."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._whole(text)
        if "<|" in text:
            return self._whole(text)
        if len(self.words) > self.most_words:
            self.words = WordIds(self.tokenizer.model.tokenize, self.spelled)
        pieces = PIECES.findall(text.lower())
        places = np.fromiter(map(self.words.__getitem__, pieces), np.int64, len(pieces))
        ends, ids = np.frombuffer(self.words.ends, np.int64), np.frombuffer(self.words.ids, np.uint32)
        starts = ends[places]
        lengths = ends[places + 1] - starts
        before = np.cumsum(lengths) - lengths
        return ids[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


#: A stretch of one document: (length, document, start).
Piece = tuple[int, int, int]


def fill_windows(pieces: list[Piece], tiers: tuple[int, ...]) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Pack pieces into full windows (size, pieces); also returns what is left for a later call.

    Pieces go to the smallest tier that holds them.  From the longest tier
    down, each piece opens a window whose gap is filled with the longest
    shorter pieces that fit; where none fits, one is cut.
    """
    longest, windows = max(tiers), []
    waiting: list[Piece] = []
    for length, doc, start in pieces:
        while length >= longest:
            windows.append((longest, [(longest, doc, start)]))
            length, start = length - longest, start + longest
        if length:
            waiting.append((length, doc, start))
    waiting.sort()
    left: list[Piece] = []
    sizes = sorted(tiers, reverse=True)
    for size, shorter in zip(sizes, [*sizes[1:], 0]):
        while waiting and waiting[-1][0] > shorter:
            window = [waiting.pop()]
            gap = size - window[0][0]
            while gap and waiting:
                at = bisect_right(waiting, (gap, float("inf"))) - 1
                if at >= 0:
                    piece = waiting.pop(at)
                else:
                    length, doc, start = waiting.pop()
                    piece = (gap, doc, start)
                    insort(waiting, (length - gap, doc, start + gap))
                window.append(piece)
                gap -= piece[0]
            if gap:
                left += window
            else:
                windows.append((size, window))
    return windows, left


def last_windows(pieces: list[Piece], longest: int) -> list[tuple[int, list[Piece]]]:
    """The pieces that no full window was found for, end to end; only the last window can be short."""
    windows, window, gap = [], [], longest
    for length, doc, start in pieces:
        while length:
            take = min(length, gap)
            window.append((take, doc, start))
            length, start, gap = length - take, start + take, gap - take
            if not gap:
                windows.append((longest, window))
                window, gap = [], longest
    return [*windows, *([(longest, window)] if window else [])]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    tiers: tuple[int, ...] = (256, 512, 1024, 2048),
    step_tokens: int = 16_384,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """Tokenise documents and pack them: one row per piece of a document.

    Columns: doc_id, start (the document's ids before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (within
    the sequence), window (its context size) and step_id.  Each document ends
    with ``end_id``.  Tiers are powers of two.

    Every sequence is full except the last of each input partition.  A step
    holds sequences of one context size with ``step_tokens`` tokens together,
    so steps cost the same.  Documents are packed where they are read, in
    blocks of ``block_tokens``, and nothing is shuffled.

    Null and empty texts consist of the end id alone.  Repeated rows and ids
    are packed as documents of their own.  Other columns are ignored.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachedTokenizer(tokenizer_path)
        base = TaskContext.get().partitionId() << 36
        end = np.array([end_id], np.uint32)
        names, tokens, left = {}, {}, []
        count, made = 0, Counter()

        def rows(windows: list[tuple[int, list[Piece]]]) -> Iterator[pa.RecordBatch]:
            out = {name: [] for name in schema.names}
            for size, window in windows:
                sequence = base + sum(made.values())
                step = base + (made[size] * size // step_tokens) * len(tiers) + tiers.index(size)
                made[size] += 1
                offset = 0
                for length, doc, start in window:
                    piece = (names[doc], start, length, tokens[doc][start : start + length].tobytes(), len(tokens[doc]), sequence, offset, size, step)
                    for column, value in zip(out.values(), piece):
                        column.append(value)
                    offset += length
            if windows:
                yield pa.RecordBatch.from_pydict(out, schema=schema)

        new, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.concatenate([tokenizer.encode(text or ""), end])
                names[count], tokens[count] = doc_id, ids
                new.append((len(ids), count, 0))
                count, held = count + 1, held + len(ids)
                if held >= block_tokens:
                    windows, left = fill_windows(left + new, tiers)
                    yield from rows(windows)
                    kept = {doc for _, doc, _ in left}
                    names, tokens = {k: names[k] for k in kept}, {k: tokens[k] for k in kept}
                    new, held = [], 0
        windows, left = fill_windows(left + new, tiers)
        yield from rows(windows + last_windows(left, max(tiers)))

    id_type = docs.schema["doc_id"].dataType
    schema = pa.schema(
        [("doc_id", to_arrow_type(id_type)), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
         ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()), ("step_id", pa.int64())]
    )
    columns = f"doc_id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_id long"
    return docs.select("doc_id", "text").mapInArrow(packed, columns)
