"""Mixing sources by temperature.

Raising the sources' token shares to a power below one gives small sources more room.
The power is found by bisection, either for a wanted entropy of the mixture or as the
lowest one that repeats no source more often than allowed. Each source then gets its
part of the token budget: whole passes over its documents, and a last one that ends when the
budget is spent. Every pass goes through the source's blocks, and through the documents
of each block, in a new order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.components import saved
from fleetscope.llm.tables import read_documents, text_id

BLOCKS = 4096  # blocks of a source; only a block is ever sorted as a whole


def entropy(shares: list[tuple[float, int]], power: float) -> float:
    """Entropy, in nats, of the mixture of sources given as (log of tokens, number of such sources)."""
    top = max(log for log, _ in shares)
    weights = [(math.exp(power * (log - top)), n) for log, n in shares]
    total = sum(w * n for w, n in weights)
    return -sum(n * w / total * math.log(w / total) for w, n in weights)


def repetition(shares: list[tuple[float, int]], power: float) -> float:
    """How often the smallest source is used for each time that the largest is used."""
    return math.exp((1 - power) * (max(log for log, _ in shares) - min(log for log, _ in shares)))


def mixing_power(shares: list[tuple[float, int]], target_entropy: float | None = None, max_repeats: float = 4.0) -> float:
    """The power between 0 (equal parts) and 1 (as they come) that meets the target.

    Both measures fall as the power rises. A target out of reach gives the nearest end.
    """
    if target_entropy is None:
        too_flat = lambda power: repetition(shares, power) > max_repeats
    else:
        too_flat = lambda power: entropy(shares, power) > target_entropy
    if not too_flat(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def count_tokens(docs: DataFrame) -> DataFrame:
    """``id``, ``source`` (missing: empty) and the number of words as ``tokens``."""
    return docs.select(F.col("doc_id").alias("id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                       F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"))


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_repeats: float = 4.0, budget: int | None = None, seed: int = 0) -> DataFrame:
    """Draw a mixture of the sources of ``docs``.

    Without a ``budget`` of tokens, the mixture is the smallest one that uses every document;
    a smaller budget leaves out documents of the sources that are given less than they have.

    Returns a row for each use of a document: ``doc_id``, ``source``, ``tokens``, ``pass``
    (from 0) and ``position``, by which the sources interleave evenly when sorted (from 0 to 1).
    Documents without a source form a source of their own, named ''; texts without words
    (null, empty) have no tokens and are used in whole passes. Repeated rows are
    used like different documents. Other columns are ignored.
    """
    rows = saved(count_tokens(docs)).withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(BLOCKS)))
    blocks = saved(rows.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens")))
    sources = blocks.groupBy("source").agg(F.greatest(F.sum("block_tokens"), F.lit(1)).alias("have"))
    log = F.log("have")
    alike = sources.groupBy(F.round(log, 3)).agg(F.avg(log).alias("log"), F.count("*").alias("n"), F.max(log).alias("most")).collect()
    shares = [(r.log, r.n) for r in alike]
    power = mixing_power(shares, target_entropy, max_repeats) if shares else 1.0
    top = max((r.most for r in alike), default=0.0)
    lift = F.exp((power - 1) * (F.log("have") - top))  # uses of a source, the largest one being used once
    if budget is not None:
        planned = sum(n * math.exp(log + (power - 1) * (log - top)) for log, n in shares)
        lift = lift * (budget / max(planned, 1))
    uses = saved(sources.withColumn("uses", F.round(lift, 9)))

    passes = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("uses") - 1, F.lit(0)).cast("int")))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("source", "block", "pass", F.lit(seed)), "block").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (blocks.join(uses, "source").withColumn("pass", passes)
             .withColumn("ahead", F.coalesce(F.sum("block_tokens").over(order), F.lit(0))).drop("block_tokens"))
    inner = Window.partitionBy("source", "pass", "block").orderBy(F.xxhash64("id", "pass", F.lit(seed)), "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(ahead, ["source", "block"]).withColumn("before", F.col("ahead") + F.coalesce(F.sum("tokens").over(inner), F.lit(0)))
    done = F.col("pass") + F.col("before") / F.col("have")
    return (placed.where((F.col("pass") + 1 <= F.col("uses")) | (done < F.col("uses")))
            .select(F.col("id").alias("doc_id"), "source", "tokens", "pass", F.least(done / F.col("uses"), F.lit(1.0)).alias("position")))


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mixture uses it; the columns stay."""
    rows = F.greatest(F.count_if(F.col("pass") == 0), F.lit(1))  # above 1 where a row is repeated
    uses = saved(mix_sources(docs.withColumn("doc_id", text_id(docs)), **options).groupBy(F.col("doc_id").alias("mixed_id"), F.col("source").alias("mixed_source"))
                 .agg(F.ceil(F.count("*") / rows).cast("int").alias("mixed_uses")))
    each = uses.select("mixed_id", "mixed_source", F.explode(F.sequence(F.lit(1), "mixed_uses")))
    source = F.coalesce(docs["source"].cast("string"), F.lit(""))
    return docs.alias("docs").join(each, (text_id(docs) == each["mixed_id"]) & (source == each["mixed_source"])).select("docs.*")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mixture of all documents' sources in which no source is repeated more than four times."""
    return mix_sources(read_documents(spark, tables_dir))
