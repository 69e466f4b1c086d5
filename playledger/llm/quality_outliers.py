"""Document quality: base rules on repetition, then robust multivariate outliers.

Per language and source, the minimum covariance determinant estimate finds the
centre and spread of the most compact part of the documents' transformed
statistics.  Documents far from it, by Mahalanobis distance, are rejected.
Everything runs in built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.rows import WORD
from playledger.session import materialise

#: Words in a window that counts as repeated when it is found again in the text.
WINDOW = 8
#: Transformed statistics, with the least spread that a group is given: no group is so uniform that less would mean anything.
VECTOR = {
    "word_length": ("ln(word_chars / n_words)", 0.12),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 0.05),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.12),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.07),
    "shouts": ("sqrt(n_shouts / n_words)", 0.07),
}


def add_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules and the vector need, with the whole row as ``document``."""
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1))
    rows = docs.select("doc_id", "lang", "source", F.struct(*docs.columns).alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", words).withColumn("n_words", F.size("words").cast("long"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    rows = rows.select(
        "doc_id", "lang", "source", "document", "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[!?]")).cast("long").alias("n_shouts"),
        lines.alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(1), (F.col("n_words") - WINDOW + 1).cast("int")))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))
    rows = rows.withColumn("windows", windows)
    # Only texts that repeat a window are looked at more closely.
    found = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    rows = rows.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(found)))
    hash_at = lambda i: F.get("sorted", i)["hash"]
    repeated = F.transform("sorted", lambda x, i: F.when((x["hash"] == hash_at(i - 1)) | (x["hash"] == hash_at(i + 1)), x["at"]))
    rows = rows.withColumn("repeats", F.sort_array(F.filter(repeated, lambda at: at.isNotNull())))
    new_words = F.transform("repeats", lambda at, i: F.coalesce(F.least(F.get("repeats", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows.select(
        "doc_id", "lang", "source", "document", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(new_words, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_capitals", "n_shouts",
    )


def _quantile(rows: DataFrame, keys: list[str], value: str, share: float, width: float) -> DataFrame:
    """Per group, the value up to which more than ``share`` of the rows lie, to the nearest ``width``.

    Rows are counted per step of ``width`` first, so a group of any size is a
    short histogram, and reruns give the same value.
    """
    bins = rows.groupBy(*keys, F.floor(F.col(value) / width).alias("bin")).count()
    group = Window.partitionBy(*keys)
    bins = bins.withColumn("of", F.sum("count").over(group)).withColumn("until", F.sum("count").over(group.orderBy("bin")))
    return bins.where(F.col("until") > share * F.col("of")).groupBy(*keys).agg(((F.min("bin") + 0.5) * width).alias(value))


def _with_factor(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor l_i_j of each group's covariance c_i_j."""
    low = lambda i, j: F.col(f"l_{i}_{j}")
    for j in range(len(VECTOR)):
        for i in range(j, len(VECTOR)):
            rest = F.col(f"c_{i}_{j}") - sum((low(i, k) * low(j, k) for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / low(j, j))
    return groups


def _squared_distance() -> Column:
    """Squared Mahalanobis distance of v_i from the group's m_i, by forward substitution."""
    solved: list[Column] = []
    for i in range(len(VECTOR)):
        rest = F.col(f"v_{i}") - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * s for k, s in enumerate(solved)), F.lit(0.0))
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((s * s for s in solved), F.lit(0.0))


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Means m_i and covariances c_i_j of each group, with the least spread added to the variances."""
    size, floors = len(VECTOR), [floor for _, floor in VECTOR.values()]
    means = [F.avg(f"v_{i}").alias(f"m_{i}") for i in range(size)]
    spread = [
        (F.covar_pop(f"v_{i}", f"v_{j}") + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
        for i in range(size) for j in range(i + 1)
    ]
    return rows.groupBy(*keys).agg(*means, *spread)


def _beside(rows: DataFrame, groups: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Join small per-group values to rows; null keys match each other."""
    stored = materialise(groups.withColumnsRenamed({key: f"{key}_of" for key in keys}), name)
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"{key}_of"))
    return rows.join(stored, same, "left").drop(*[f"{key}_of" for key in keys])


def judge_quality(
    docs: DataFrame, compact_share: float = 0.5, rounds: int = 3, cutoff: float = 40.0, with_documents: bool = False
) -> DataFrame:
    """One row per document row with its statistics, distance and verdict.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance (squared, null when base_failed) and
    kept; with ``with_documents`` also the row itself as the struct document,
    stored beside its statistics so that texts never move.  Documents that fail the base rules are left out of the estimates.

    The search for the most compact ``compact_share`` of a group starts from
    its medians and takes ``rounds`` concentration steps: estimate, keep the
    nearest documents, estimate again.  At one half, the estimate holds as long
    as outliers are the minority of a group.  ``cutoff`` is on the scale of a
    chi-squared variable with one degree of freedom per statistic.

    Null and empty texts have no words and fail the base rules.  Null languages
    and sources form groups of their own.  A document alone in its group is
    kept.  Repeated rows are judged alike, each once.
    """
    keys, size = ["lang", "source"], len(VECTOR)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = add_statistics(docs).withColumn("base_failed", failed)
    stats = materialise(stats if with_documents else stats.drop("document"), "document_statistics")
    vectors = [F.expr(value).alias(f"v_{i}") for i, (value, _) in enumerate(VECTOR.values())]
    rows = stats.where("not base_failed").select("*", *vectors)

    long = rows.select(*keys, F.posexplode(F.array(*[f"v_{i}" for i in range(size)])).alias("part", "value"))
    medians = _quantile(long, [*keys, "part"], "value", 0.5, 0.002)
    pivot = [F.max(F.when(F.col("part") == i, F.col("value"))).alias(f"m_{i}") for i in range(size)]
    flat = [F.lit(floor**2 if i == j else 0.0).alias(f"c_{i}_{j}") for i, (_, floor) in enumerate(VECTOR.values()) for j in range(i + 1)]
    groups = medians.groupBy(*keys).agg(*pivot).select("*", *flat)

    estimated = [f"{kind}_{i}" for kind in ("m",) for i in range(size)] + [f"l_{i}_{j}" for i in range(size) for j in range(i + 1)]
    for step in range(rounds + 1):
        factored = _with_factor(groups).select(*keys, *estimated)
        measured = _beside(rows, factored, keys, f"estimates_{step}").withColumn("distance", _squared_distance()).drop(*estimated)
        measured = measured.withColumn("log_distance", F.log(F.col("distance") + 1e-3))
        if step < rounds:
            nearest = _quantile(measured, keys, "log_distance", compact_share, 0.02).withColumnRenamed("log_distance", "limit")
            compact = _beside(measured, nearest, keys, f"nearest_{step}").where("log_distance <= limit + 0.01")
            groups = _moments(compact, keys)
    # The compact part understates the spread: scale so that the median is that of a chi-squared variable.
    centre = _quantile(measured, keys, "log_distance", 0.5, 0.02).withColumnRenamed("log_distance", "middle")
    expected = size * (1 - 2 / (9 * size)) ** 3
    scale = F.greatest(F.lit(1.0), F.exp("middle") / expected)
    judged = _beside(measured, centre, keys, "middles").withColumn("distance", F.col("distance") / scale)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", *["document"] * with_documents]
    good = judged.select(*columns, "distance", (F.col("distance") <= cutoff).alias("kept"))
    bad = stats.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return good.unionByName(bad)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` rejects."""
    return judge_quality(docs, with_documents=True).where("kept").select("document.*")
