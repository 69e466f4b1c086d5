"""A Katz backoff language model over words, trained and evaluated as Spark jobs.

Counts of words and word pairs are kept in tables that are partitioned by word
and by context.  Documents are handled in batches.  A batch asks each partition
once for what it needs: it sends its distinct entries with their counts in the
training texts, the partition sums them over all batches and answers with the
corpus counts.  So every shuffle carries distinct entries per batch instead of
tokens, as packed arrays.

Probabilities.  For a word w after a context h, with corpus counts c:

* c(h w) > 0:  d(c(h w)) * c(h w) / (c(h) + 1)
* otherwise:   backoff(h) * P(w), or P(w) alone if h is unknown

d is the Good-Turing discount of pair counts.  backoff(h) is the mass that the
seen words leave, divided by P of all words not seen after h, which normalises
exactly.  P(w) has the same form over single words, and what they leave is the
probability of the one event "unknown word".  The one in the denominators
leaves some mass after contexts whose counts are all too high for a discount.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playledger.session import materialise

#: Counts above this are reliable and not discounted.
RELIABLE = 5
#: A context with more than this share of all tokens is split over partitions by its next words.
HOT_SHARE = 1 / 2048
DOCUMENTS, WORDS, PAIRS, SPLIT_CONTEXTS, COUNT_TABLE = range(5)
MESSAGE = "batch long, kind int, part int, data array<binary>, stats array<double>"
SCHEMA = pa.schema([("batch", pa.int64()), ("kind", pa.int32()), ("part", pa.int32()), ("data", pa.list_(pa.binary())), ("stats", pa.list_(pa.float64()))])


def pack(values: np.ndarray) -> bytes:
    """Non-negative whole numbers, byte plane by byte plane, compressed."""
    wide = np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8)
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(wide[:, :width].T).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, : data[0]] = planes.T
    return wide.view(np.uint64).ravel()


def messages(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, SCHEMA.types)], schema=SCHEMA)


def discounts(of_counts: list[float]) -> np.ndarray:
    """Good-Turing discount by count, 0 to RELIABLE; ``of_counts[r]`` is the number of entries seen r times.

    Small or odd corpora can give a value outside (0, 1); half a count is taken off there.
    """
    n, k = np.array(of_counts, np.float64), RELIABLE
    out = np.ones(k + 1)
    for r in range(1, k + 1):
        value = np.nan
        if n[r] and n[1] and n[1] != (k + 1) * n[k + 1]:
            common = (k + 1) * n[k + 1] / n[1]
            value = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
        out[r] = value if 0 < value < 1 else 1 - 0.5 / r
    return out


def discounted(counts: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= RELIABLE, discount[np.minimum(counts, RELIABLE).astype(np.int64)], 1.0)


class Words:
    """Probabilities of single words from their corpus counts."""

    def __init__(self, of_counts: list[float], tokens: int):
        self.discount, self.tokens = discounts(of_counts), tokens
        kept = sum((1 - self.discount[r]) * r * of_counts[r] for r in range(1, RELIABLE + 1))
        self.unknown = (kept + 1) / (tokens + 1)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.discount) / (self.tokens + 1), self.unknown)


def split_documents(docs: DataFrame, learn: Column, batch_tokens: int) -> DataFrame:
    """Batches of documents as word positions in a vocabulary of the batch's own, with the ids beside them."""
    id_type = docs.schema["doc_id"].dataType

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def fresh():
            vocabulary: defaultdict[bytes, int] = defaultdict()
            vocabulary.default_factory = vocabulary.__len__
            vocabulary[b""]  # the end of a text, which no word equals
            return vocabulary, [], [], []

        def row(vocabulary, tokens, ids, learned):
            lengths, all_tokens = np.array([len(t) for t in tokens]), np.concatenate(tokens)
            counts = np.bincount(all_tokens[np.repeat(np.array(learned, bool), lengths)], minlength=len(vocabulary))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary))
            high, low = hashes >> np.uint64(40), hashes & np.uint64((1 << 40) - 1)
            data = [pack(lengths), pack(np.array(learned, np.uint64)), pack(all_tokens), pack(high), pack(low), pack(counts)]
            return pa.RecordBatch.from_pydict({"batch": [number], "data": [data], "ids": [ids]}, schema=schema)

        vocabulary, tokens, ids, learned = fresh()
        held = 0
        for batch in batches:
            for doc_id, text, learns in zip(*(column.to_pylist() for column in batch.columns)):
                words = (text or "").encode("utf-8", "surrogatepass").lower().split()
                words.append(b"")
                tokens.append(np.fromiter(map(vocabulary.__getitem__, words), np.uint32, len(words)))
                ids.append(doc_id)
                learned.append(learns)
                held += len(words)
                if held >= batch_tokens:
                    yield row(vocabulary, tokens, ids, learned)
                    (vocabulary, tokens, ids, learned), held, number = fresh(), 0, number + 1
        if ids:
            yield row(vocabulary, tokens, ids, learned)

    schema = pa.schema([("batch", pa.int64()), ("data", pa.list_(pa.binary())), ("ids", pa.list_(to_arrow_type(id_type)))])
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInArrow(split, f"batch long, data array<binary>, ids array<{id_type.simpleString()}>")


def by_part(parts: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple]:
    """Split arrays by part number, keeping their order; yields (part, positions, *arrays)."""
    order = np.argsort(parts, kind="stable")
    cuts = np.flatnonzero(np.diff(parts[order])) + 1
    for at in np.split(order, cuts) if len(order) else []:
        yield int(parts[at[0]]), at, *(a[at] for a in arrays)


def count_words(parts: int) -> Callable[[pa.Table], pa.Table]:
    """One partition of the word table: corpus count and number of each word that a batch asks for."""

    def answer(group: pa.Table) -> pa.Table:
        asked = sorted(group.to_pylist(), key=lambda row: row["batch"])
        hashes = [np.frombuffer(row["data"][0], np.uint64) for row in asked]
        words, where = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.bincount(where, np.concatenate([unpack(row["data"][1]) for row in asked]), len(words)).astype(np.int64)
        rank = np.empty(len(words), np.int64)
        rank[np.lexsort((words, -counts))] = np.arange(len(words))
        part, rows, start = asked[0]["part"], [], 0
        for row, own in zip(asked, hashes):
            at = where[start : start + len(own)]
            start += len(own)
            # Frequent words get small numbers, which pack well; zero stays free.
            rows.append((row["batch"], WORDS, part, [pack(counts[at]), pack(1 + rank[at] * parts + part)], None))
        seen = np.bincount(np.minimum(counts, RELIABLE + 2), minlength=RELIABLE + 3)[: RELIABLE + 2]
        rows.append((-1, COUNT_TABLE, part, None, [*map(float, seen), float(counts.sum()), float((counts > 0).sum())]))
        return pa.Table.from_batches([messages(rows)])

    return answer


class Batch:
    """A batch of documents with the corpus counts of its words."""

    def __init__(self, documents: dict, answers: list[dict], parts: int, hot_count: float):
        data = documents["data"]
        self.number = documents["batch"]
        self.lengths, self.learned, self.tokens = unpack(data[0]).astype(np.int64), unpack(data[1]) > 0, unpack(data[2]).astype(np.int64)
        by_number = {row["part"]: row for row in answers if row["kind"] == WORDS}
        word_parts = unpack(data[3]).astype(np.int64) % parts
        size = len(word_parts)
        self.counts, numbers = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for part, at in by_part(word_parts):
            self.counts[at], numbers[at] = (unpack(x) for x in by_number[part]["data"])
        # Distinct pairs of neighbours; a text's first context is one beyond the vocabulary.
        contexts = np.empty_like(self.tokens)
        contexts[1:] = self.tokens[:-1]
        contexts[np.cumsum(self.lengths) - self.lengths] = size
        self.pairs, self.pair_of = np.unique(contexts * size + self.tokens, return_inverse=True)
        self.context, self.word = self.pairs // size, self.pairs % size
        self.context_counts = np.append(self.counts, self.counts[0])[self.context]
        context_numbers = np.append(numbers, 0)[self.context]
        word_numbers = np.where(self.counts[self.word] > 0, numbers[self.word], 0)
        splits = np.ceil(self.context_counts / hot_count).astype(np.int64)
        self.split = splits > 1
        self.context_number, self.word_number = context_numbers, word_numbers
        salt = word_numbers % np.maximum(splits, 1)
        self.part = (((context_numbers * 0x9E3779B1 + salt * 0x85EBCA77) & 0x7FFFFFFFFFFF) >> 7) % parts
        # Nothing is known of an unknown context, so nobody is asked.
        self.asked = np.flatnonzero(self.context_counts > 0)

    def questions(self) -> list[tuple]:
        learned = np.repeat(self.learned, self.lengths)
        counts = np.bincount(self.pair_of[learned], minlength=len(self.pairs))
        rows = []
        for part, at in by_part(self.part[self.asked]):
            at = self.asked[at]
            starts = np.flatnonzero(np.append(True, np.diff(self.context_number[at]) != 0))
            runs = np.diff(np.append(starts, len(at)))
            data = [self.context_number[at][starts], self.split[at][starts], runs, self.word_number[at], counts[at], self.counts[self.word[at]]]
            rows.append((self.number, PAIRS, part, [pack(x) for x in data], None))
        return rows

    def log_probabilities(self, answers: list[dict], words: Words, discount: np.ndarray, split: dict[int, list[float]]) -> np.ndarray:
        """log10 probability of each token."""
        by_number = {row["part"]: row["data"] for row in answers if row["kind"] == PAIRS}
        counts, back = np.zeros(len(self.pairs), np.int64), np.ones(len(self.pairs))
        for part, at in by_part(self.part[self.asked]):
            at = self.asked[at]
            counts[at] = unpack(by_number[part][0])
            unseen = at[counts[at] == 0]
            if not len(unseen):
                continue
            stats = np.frombuffer(by_number[part][1], np.float64).reshape(-1, RELIABLE + 1)
            own = stats[np.cumsum(np.append(True, np.diff(self.context_number[unseen]) != 0)) - 1].copy()
            for i in np.flatnonzero(self.split[unseen]):
                own[i] = split[int(self.context_number[unseen[i]])]
            kept = own[:, :RELIABLE] @ ((1 - discount[1:]) * np.arange(1, RELIABLE + 1))
            back[unseen] = (kept + 1) / (self.context_counts[unseen] + 1) / np.maximum(1 - own[:, RELIABLE], 1e-12)
        lower = words.probability(self.counts[self.word])
        seen = discounted(counts, discount) / (self.context_counts + 1)
        return np.log10(np.where(counts > 0, seen, back * lower))[self.pair_of]


def count_pairs(words: Words) -> Callable[[pa.Table], pa.Table]:
    """One partition of the pair table.

    Answers each batch with corpus counts and, for contexts after which it has
    unseen words, how many words followed once, twice and so on, and the sum of
    their single-word probabilities.
    """

    def answer(group: pa.Table) -> pa.Table:
        asked = sorted(group.to_pylist(), key=lambda row: row["batch"])
        data = [[unpack(x) for x in row["data"]] for row in asked]
        runs = [x[2].astype(np.int64) for x in data]
        numbers, context = np.unique(np.concatenate([np.repeat(x[0], r) for x, r in zip(data, runs)]), return_inverse=True)
        word_numbers, word = np.unique(np.concatenate([x[3] for x in data]), return_inverse=True)
        pairs, first, where = np.unique(context * len(word_numbers) + word, return_index=True, return_inverse=True)
        counts = np.bincount(where, np.concatenate([x[4] for x in data]), len(pairs)).astype(np.int64)
        seen = counts > 0
        of = pairs[seen] // len(word_numbers)
        single = np.concatenate([x[5] for x in data])[first][seen].astype(np.int64)
        stats = np.zeros((len(numbers), RELIABLE + 1))
        for r in range(1, RELIABLE + 1):
            stats[:, r - 1] = np.bincount(of, counts[seen] == r, len(numbers))
        stats[:, RELIABLE] = np.bincount(of, words.probability(single), len(numbers))
        part, rows, start = asked[0]["part"], [], 0
        for row, x in zip(asked, data):
            at = slice(start, start := start + len(x[3]))
            own = counts[where[at]]
            unseen = context[at][own == 0]
            unseen = unseen[np.append(True, np.diff(unseen) != 0)[: len(unseen)]]
            rows.append((row["batch"], PAIRS, part, [pack(own), stats[unseen].tobytes()], None))
        is_split = np.unique(np.concatenate([x[0][x[1] > 0] for x in data]))
        for number, values in zip(is_split, stats[np.searchsorted(numbers, is_split)]):
            rows.append((int(number), SPLIT_CONTEXTS, part, None, values.tolist()))
        table = np.bincount(np.minimum(counts, RELIABLE + 2), minlength=RELIABLE + 3)[: RELIABLE + 2]
        rows.append((-1, COUNT_TABLE, part, None, [float(x) for x in table]))
        return pa.Table.from_batches([messages(rows)])

    return answer


def summed(answers: DataFrame, kind: int) -> dict[int, list[float]]:
    """Sums of the statistics by key; there are at most 1 / HOT_SHARE keys of contexts, as each has that share of all tokens."""
    values = answers.where(F.col("kind") == kind).select("batch", F.posexplode("stats").alias("i", "value"))
    rows = values.groupBy("batch", "i").agg(F.sum("value").alias("value")).groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("i", "value"))).alias("s"))
    return {row["batch"]: [x["value"] for x in row["s"]] for row in rows.collect()}


def score_documents(docs: DataFrame, learn: Column, batch_tokens: int = 1_500_000, part_tokens: int = 1_500_000) -> DataFrame:
    """Score every whole text: doc_id, learned, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows where ``learn`` is true (null counts as
    false).  Words are runs of non-white-space, A-Z lower-cased; each text ends
    with one end token.  n_known counts tokens that the training texts have.
    base_score is the add-one estimate of single words, score that of the
    model, both as log10 of the text's probability.

    Null and empty texts are an end token alone.  Repeated rows count and are
    scored each.  Without training texts every token is an unknown word, of
    probability one.  ``batch_tokens`` and ``part_tokens`` size the units of
    work and change no result.
    """
    batches = materialise(split_documents(docs, learn, batch_tokens), "token_batches")
    parts = max(1, round(batches.count() * batch_tokens / part_tokens))

    def ask_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                high, low, counts = (unpack(x) for x in row["data"][3:])
                split = by_part(high.astype(np.int64) % parts, high << np.uint64(40) | low, counts)
                yield messages([(row["batch"], WORDS, part, [h.tobytes(), pack(c)], None) for part, _, h, c in split])

    asked = batches.select("batch", "data").mapInArrow(ask_words, MESSAGE)
    word_answers = materialise(asked.groupBy("part").applyInArrow(count_words(parts), MESSAGE), "word_counts")
    table = summed(word_answers, COUNT_TABLE).get(-1, [0.0] * (RELIABLE + 4))
    total, vocabulary = int(table[-2]), int(table[-1])
    words, hot = Words(table[:-2], total), max(1.0, total * HOT_SHARE)

    documents = batches.select("batch", F.lit(DOCUMENTS).alias("kind"), F.lit(0).alias("part"), F.slice("data", 1, 4).alias("data"), "ids")
    no_ids = F.lit(None).cast(batches.schema["ids"].dataType).alias("ids")
    with_words = documents.union(word_answers.where(F.col("kind") == WORDS).select("batch", "kind", "part", "data", no_ids))

    def opened(group: pa.Table) -> tuple[dict, list[dict], Batch]:
        rows = group.to_pylist()
        own = next(row for row in rows if row["kind"] == DOCUMENTS)
        return own, rows, Batch(own, rows, parts, hot)

    def ask_pairs(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([messages(opened(group)[2].questions())])

    pairs = with_words.groupBy("batch").applyInArrow(ask_pairs, MESSAGE)
    pair_answers = materialise(pairs.groupBy("part").applyInArrow(count_pairs(words), MESSAGE), "pair_counts")
    discount = discounts(summed(pair_answers, COUNT_TABLE).get(-1, [0.0] * (RELIABLE + 2)))
    split = summed(pair_answers, SPLIT_CONTEXTS)

    def score(group: pa.Table) -> pa.Table:
        own, rows, batch = opened(group)
        starts = np.cumsum(batch.lengths) - batch.lengths
        counts = batch.counts[batch.tokens]
        base = np.log10((counts + 1) / (total + vocabulary + 1))
        model = batch.log_probabilities(rows, words, discount, split)
        columns = [
            pa.array(own["ids"], scores.types[0]), batch.learned, batch.lengths, np.add.reduceat((counts > 0).astype(np.int64), starts),
            np.full(len(starts), total), np.add.reduceat(base, starts), np.add.reduceat(model, starts),
        ]
        return pa.table([pa.array(c) for c in columns], schema=scores)

    id_type = docs.schema["doc_id"].dataType
    scores = pa.schema([("doc_id", to_arrow_type(id_type)), ("learned", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    everything = with_words.union(pair_answers.where(F.col("kind") == PAIRS).select("batch", "kind", "part", "data", no_ids))
    return everything.groupBy("batch").applyInArrow(
        score, f"doc_id {id_type.simpleString()}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
