"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has two 32-bit segments.  If two fingerprints differ in at most
two bits, their first segments differ in at most one, or their second segments
are equal.  So each fingerprint looks up, in the table of first segments, the
ball of radius one around its own, and equal values in the table of second
segments; complete distances then decide.

A segment value shared by very many fingerprints would give a number of pairs
that grows with the square of the group.  Fingerprints that meet such a value
are compared by whole balls instead: two 64-bit values differ in at most two
bits exactly if the balls of radius one around them share a value, and at most
65 fingerprints lie around any value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.components import connected_components
from playledger.llm.rows import remove_rows, row_hash
from playledger.session import materialise

#: The largest distance at which the two lookups above are complete.
MAX_BITS = 2
#: Fingerprints per segment value up to which pairs are compared one by one.
PAIRED_GROUP = 32


def fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """SimHash of a text: bit i is 1 if set in over half of the shingles' hashes (repeats included)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), []
    at = -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *[end + 1 for end in ends[:-1]]]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1 :])] or [digest(joined, seed)])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    # Blocks keep the expanded bits of a very long text small.
    ones = sum(np.unpackbits(rows[i : i + 65536], axis=1).sum(0, dtype=np.int64) for i in range(0, len(rows), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """doc_id, row_hash and fingerprint (as a signed 64-bit number) of every document row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle, seed) for text in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), batch.column("row_hash"), pa.array(prints, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row_hash", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_hash().alias("row_hash"), "text").mapInArrow(
        hashed, f"doc_id {id_type}, row_hash long, fingerprint long"
    )


def _flipped(column: str, bits: range) -> list[Column]:
    return [F.col(column).bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long")) for b in bits]


def near_pairs(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at most two bits apart."""
    high = F.shiftrightunsigned("fingerprint", 32)
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    table = prints.select("fingerprint", F.posexplode(F.array(high, low)).alias("segment", "value"))
    table = materialise(table, "segment_table")
    crowded = materialise(table.groupBy("segment", "value").count().where(F.col("count") > PAIRED_GROUP).select("segment", "value"), "crowded_segments")

    # One side of a pair sets the bit that the other has, so only balls of added bits are needed.
    first = table.where("segment = 0")
    added = F.filter(F.array(F.col("value"), *[F.col("value").bitwiseOR(F.lit(1 << b).cast("long")) for b in range(32)]), lambda v: v != F.col("value"))
    probes = first.select("fingerprint", "segment", F.explode(F.concat(F.array("value"), added)).alias("value"))
    probes = probes.union(table.where("segment = 1"))

    marked = crowded.withColumn("crowded", F.lit(True))
    in_crowd = materialise(probes.join(marked, ["segment", "value"], "left"), "segment_probes")
    calm = in_crowd.where("crowded is null").select("segment", "value", F.col("fingerprint").alias("a"))
    other = table.select("segment", "value", F.col("fingerprint").alias("b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = calm.join(other, ["segment", "value"]).where((F.col("a") != F.col("b")) & (distance <= MAX_BITS)).select("a", "b")

    crowd = in_crowd.where("crowded").select("fingerprint").union(table.join(crowded, ["segment", "value"], "left_semi").select("fingerprint"))
    ball = F.array(F.col("fingerprint"), *_flipped("fingerprint", range(64)))
    around = crowd.distinct().select("fingerprint", F.explode(ball).alias("centre"))
    least = around.groupBy("centre").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("c")).where("b != c")
    linked = around.join(least, "centre").select(F.col("fingerprint").alias("a"), "b").where("a != b")
    return pairs.union(linked)


def near_duplicates(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """One row per document row: doc_id, row_hash, fingerprint (16 hex digits), component and component_id.

    Words are runs of non-white-space, A-Z lower-cased.  A text with fewer
    words than a shingle is hashed whole; null and empty texts have fingerprint
    zero and are linked like any other.  component identifies a group of
    documents linked by at most two differing bits.  component_id is the
    smallest doc_id in it; null ids are never chosen unless a group has no
    other, and groups that share an id may share it.  Repeated rows keep a row
    each.
    """
    prints = materialise(add_fingerprints(docs, shingle, seed), "fingerprints")
    groups = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct_fingerprints")
    found = connected_components(near_pairs(groups.select("fingerprint")))
    tied = groups.join(found, groups["fingerprint"] == found["node"], "left")
    tied = materialise(tied.select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")), "fingerprint_groups")
    ids = tied.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = materialise(tied.join(ids, "component").select("fingerprint", "component", "component_id"), "fingerprint_components")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, "fingerprint").select("doc_id", "row_hash", digits.alias("fingerprint"), "component", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows that repeat an id are told apart by their text; of full copies one stays.
    """
    members = materialise(near_duplicates(docs, shingle, seed).select("doc_id", "row_hash", "component"), "duplicate_groups")
    copies = members.groupBy("component", "doc_id", "row_hash").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash", "n"))
    rows = materialise(copies.groupBy("component").agg(first.alias("first")).select("first.*"), "chosen_documents")
    once = rows.where("n = 1").select("doc_id", "row_hash")
    gone = members.join(once, members["doc_id"].eqNullSafe(once["doc_id"]) & (members["row_hash"] == once["row_hash"]), "left_anti")
    kept = remove_rows(docs, gone.distinct())
    repeated = materialise(rows.where("n > 1").select(F.col("doc_id").alias("__id"), F.col("row_hash").alias("__hash")), "repeated_documents")
    keyed = docs.withColumn("__row", row_hash())
    same = (F.col("__row") == F.col("__hash")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    again = keyed.join(repeated, same, "left_semi").dropDuplicates(["__row"]).drop("__row")
    return kept.unionByName(again)
