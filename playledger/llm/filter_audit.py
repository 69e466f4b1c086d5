"""How filters of documents overlap, kept current while files of documents arrive.

The last filter removes copies: a text fails it if a smaller id has the same text,
anywhere in the table.  So a later file can change the verdict on an earlier
document.  Files are processed as a stream; a table keyed by text holds the smallest
id seen so far, and when a smaller one arrives, the earlier document is taken back
from the counters and counted as a copy.  No text is read twice.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playledger.session import materialise, scratch_path

UPPER = string.ascii_uppercase.encode()
#: Bytes that go on with a character begun before them.
CONTINUATION = bytes(range(0x80, 0xC0))


def count_bytes(text: bytes, wanted: bytes) -> int:
    return len(text) - len(text.translate(None, wanted))


#: When does a text, with its words, fail?
TEXT_FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "A": lambda text, words: len(words) < 200,
    "B": lambda text, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words: 100 * count_bytes(text, UPPER) > 3 * (len(text) - count_bytes(text, CONTINUATION)),
    "D": lambda text, words: count_bytes(text, b"#$%&*|") > 0,
}
#: Fails texts that a smaller id has as well.
COPIES = "E"

#: What documents are counted by.
KIND = ["part", "fails", "good", "toxic"]


def measure(docs: DataFrame) -> DataFrame:
    """Each document's id, part, digest of the text and the letters of the text filters that it fails."""
    id_type = docs.schema["doc_id"].dataType
    types = [to_arrow_type(id_type), pa.string(), pa.binary(), pa.string()]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, fails = [], []
            for value in batch.column("text").cast(pa.binary()):
                text = value.as_py() or b""
                words = text.split()
                digests.append(hashlib.blake2b(text, digest_size=16).digest())
                fails.append("".join(letter for letter, failing in TEXT_FILTERS.items() if failing(text, words)))
            columns = [batch.column("doc_id"), batch.column("part"), digests, fails]
            yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(columns, types)], ["doc_id", "part", "digest", "fails"])

    chosen = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    return chosen.mapInArrow(measured, f"doc_id {id_type.simpleString()}, part string, digest binary, fails string")


def add_batch(docs: DataFrame, batch: int, labels: DataFrame, output_dir: str) -> None:
    """Count the documents of one batch and correct what earlier batches counted.

    ``labels`` has one row per doc_id, with good and toxic.  The batch replaces
    its own output, so it can be stopped anywhere and run again.
    """
    joined = measure(docs).join(labels.hint("merge"), "doc_id", "left").fillna(False, ["good", "toxic"])
    measured = materialise(joined, "measured")
    # Missing ids come last.
    seen = measured.select("digest", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *KIND).alias("first"), F.lit(None).cast("int").alias("batch"))
    if batch:
        earlier = docs.sparkSession.read.parquet(f"{output_dir}/firsts").where(F.col("batch") < batch)
        seen = seen.unionByName(earlier.select("digest", "first", "batch"))
    before = F.min(F.when(F.col("batch").isNotNull(), F.col("first")))
    firsts = seen.groupBy("digest").agg(F.min("first").alias("first"), before.alias("replaced"))
    folder = f"{output_dir}/firsts/batch={batch}"
    firsts.where("replaced is null or first < replaced").write.mode("overwrite").parquet(folder)

    changes = docs.sparkSession.read.parquet(folder)
    added = changes.select("first.*", F.lit(1).alias("firsts"))
    retracted = changes.where("replaced is not null").select("replaced.*", F.lit(-1).alias("firsts"))
    counted = measured.select(*KIND, F.lit(1).alias("rows"), F.lit(0).alias("firsts"))
    for change in (added, retracted):
        counted = counted.unionByName(change.select(*KIND, F.lit(0).alias("rows"), "firsts"))
    counters = counted.groupBy(*KIND).agg(F.sum("rows").alias("rows"), F.sum("firsts").alias("firsts"))
    counters.write.mode("overwrite").parquet(f"{output_dir}/counters/batch={batch}")


def process_waiting_files(spark: SparkSession, docs_path: str, labels: DataFrame, output_dir: str, batches: int = 4) -> None:
    """Count all files under ``docs_path`` that earlier calls with this ``output_dir`` have not counted.

    The files of the folder are dealt to about ``batches`` steps.  Each step reads
    the smallest ids of all earlier ones, so few large steps are cheaper than many.
    """
    known = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(F.col(of) == 1), F.lit(False)).alias(name) for name, of in (("good", "quality"), ("toxic", "toxic"))))
    known = materialise(known, "labels")
    table = spark.read.parquet(docs_path)
    files = max(1, -(-len(table.inputFiles()) // batches))
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(docs_path)
    writer = stream.writeStream.foreachBatch(lambda docs, batch: add_batch(docs, batch, known, output_dir))
    writer.option("checkpointLocation", f"{output_dir}/_progress").trigger(availableNow=True).start().awaitTermination()


def report(spark: SparkSession, output_dir: str) -> DataFrame:
    """What each filter removes at each place of each order of the filters, by part; see ``audit_filters``."""
    counters = spark.read.parquet(f"{output_dir}/counters").groupBy(*KIND).agg(F.sum("rows").alias("rows"), F.sum("firsts").alias("firsts"))
    verdicts = F.array(
        F.struct(F.col("fails"), F.col("firsts").alias("rows")),
        F.struct(F.concat("fails", F.lit(COPIES)).alias("fails"), (F.col("rows") - F.col("firsts")).alias("rows")),
    )
    orders = F.lit(["".join(order) for order in permutations([*TEXT_FILTERS, COPIES])])
    kinds = counters.select("part", "good", "toxic", F.inline(verdicts)).withColumn("filter_order", F.explode(orders))
    steps = kinds.select("*", F.posexplode(F.split("filter_order", "")).alias("place", "filter"))
    earlier = F.slice(F.split("filter_order", ""), F.lit(1), F.col("place"))
    failing = F.contains(F.col("fails"), F.col("filter"))
    removed_before = F.arrays_overlap(earlier, F.split("fails", ""))

    def rows(condition):
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    removed = failing & ~removed_before
    counts = steps.groupBy("part", "filter_order", (F.col("place") + 1).alias("step"), "filter").agg(
        rows(~failing & ~removed_before).alias("kept"),
        rows(removed).alias("removed"),
        rows(failing & removed_before).alias("redundant"),
        rows(F.col("fails") == F.col("filter")).alias("unique_fails"),
        rows(removed & F.col("good")).alias("good_lost"),
        rows(removed & F.col("toxic")).alias("toxic_lost"),
    )
    every_order = counts.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return counts.join(every_order, ["part", "filter"]).select("part", "filter_order", "step", *counts.columns[4:], "shapley", "filter")


def audit_filters(spark: SparkSession, docs_path: str, labels: DataFrame, output_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Apply the filters to all documents (doc_id, text, lang) under ``docs_path``, in every order.

    Returns one row per part (lang; missing: empty), filter_order and step, with
    numbers of documents: kept after the step, removed by it, redundant (failing
    its filter, but removed before), unique_fails (failing no other filter),
    good_lost and toxic_lost (removed here, and labelled so), and shapley, what
    the filter removes in all orders together.

    Null texts count as empty ones.  Of rows that repeat an id and its text, one
    counts as the original.  Documents without an id come after all others.
    Repeated labels count if any of them is 1.  No documents give no rows.

    A call with the ``output_dir`` of an earlier one reads only files added since.
    """
    output_dir = output_dir or scratch_path(spark, "filter_audit")
    process_waiting_files(spark, docs_path, labels, output_dir, batches)
    return report(spark, output_dir)
