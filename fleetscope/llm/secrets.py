"""Secret scan with corpus-wide ownership frequency.

Fixed patterns find assigned passwords and tokens, cloud access keys and long hex
strings. Beyond those, any long random-looking run of letters and digits is a candidate. A
credential of one owner is found under that owner only, whereas a sample key from
some documentation is copied by many; so for each candidate value the distinct
repositories and owners that hold it are counted over the whole corpus. Mixed runs
become findings only where few owners hold them, and every finding is counted as
owner-specific or widely copied.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.components import saved
from fleetscope.llm.tables import read_documents, text_id

# Kinds of finding in the order in which they are listed; the last one is subject to ownership.
KINDS = ("assign", "access", "hex", "mixed")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIXED = re.compile(r"[A-Za-z0-9+/_-]{20,}")
SEPARATORS = re.compile(r"[+/_-]+")
PART = re.compile(r"[0-9]+|[A-Z]?[a-z]+|[A-Z]+")

# A text without any of these has no match of the patterns above. Scanned by Arrow, far faster than by re.
HINT = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=])|AKIA|[0-9a-f]{24}|[A-Za-z0-9+/_-]{20}"""

SPANS = "array<struct<start: int, end: int, kind: int, value: long>>"


def _entropy(value: str) -> float:
    counts = Counter(value).values()
    return -sum(c / len(value) * math.log2(c / len(value)) for c in counts)


def _reads_like_text(segment: str) -> bool:
    """Whether a segment is a number or words (also joined like ThisOne) with at most one number among them."""
    parts = PART.findall(segment)
    words = [p for p in parts if not p.isdigit()]
    return len(parts) - len(words) <= 1 and (len(words) <= 1 or sum(map(len, words)) >= 3 * len(words))


def _looks_random(value: str) -> bool:
    """Tell random runs from paths, dated links and hyphenated titles.

    Segments that do not read like text have to make up 16 characters or a third of the run. They
    count together, because random values can hold separators themselves.
    """
    digits = sum(c.isdigit() for c in value)
    if digits < 3 or len(value) - digits < 3 or _entropy(value) < 3.5:
        return False
    segments = SEPARATORS.split(value)
    odd = sum(len(s) for s in segments if not _reads_like_text(s))
    return odd >= 16 or 3 * odd >= sum(map(len, segments))


def candidates(text: str) -> list[dict]:
    """All candidate spans of a text in code points, ends exclusive, sorted by start and kind."""
    found = [(m.start(), m.end(), 0, m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1, m[0]) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    fixed = sorted(x[:2] for x in found)
    starts, furthest = [start for start, _ in fixed], [0, *accumulate((end for _, end in fixed), max)]
    found += [(m.start(), m.end(), 3, m[0]) for m in MIXED.finditer(text)
              if _looks_random(m[0]) and furthest[bisect_left(starts, m.end())] <= m.start()]
    return [{"start": start, "end": end, "kind": kind, "value": int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), signed=True)}
            for start, end, kind, value in sorted(found)]


def scan(docs: DataFrame) -> DataFrame:
    """``id``, ``repository`` (the source), ``text_key`` (tells texts under one id apart) and candidate ``spans``."""
    rows = docs.select(F.col("doc_id").alias("id"), F.col("source").cast("string").alias("repository"), F.xxhash64("text").alias("text_key"), "text")
    item = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            hinted = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
            spans = [candidates(texts[i].as_py()) if hint else [] for i, hint in enumerate(hinted)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "repository", "text_key")), pa.array(spans, pa.list_(item))],
                                             names=["id", "repository", "text_key", "spans"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(find, f"{fields}, spans {SPANS}")


def ownership(spans: DataFrame) -> DataFrame:
    """Per candidate value, how many distinct repositories and owners hold it.

    The owner of ``owner/name`` is ``owner``; a repository without a slash is its own owner.
    Values in rows without a repository count as held by one unnamed owner.
    """
    repository = F.coalesce("repository", F.lit(""))
    return (spans.select("value", repository.alias("repository")).distinct()
            .groupBy("value", F.substring_index("repository", "/", 1).alias("owner")).agg(F.count("*").alias("n"))
            .groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners")))


def find_secrets(docs: DataFrame, max_owners: int = 2) -> DataFrame:
    """Secrets of every whole text, one row per input row (a null text has none).

    Returns ``doc_id``; the counts ``n_assign``, ``n_access`` and ``n_hex``; ``base_sha256``, a
    digest of these spans; ``spans``, all findings as ``kind:start:end`` joined by commas;
    and how many findings are ``n_mixed`` runs, ``n_owner_specific`` (values held by at most
    ``max_owners`` owners) and ``n_widely_copied``. Rows repeated in full get equal results.
    Columns of ``docs`` other than ``doc_id``, ``text`` and ``source`` are ignored.
    """
    scanned = saved(scan(docs))
    single = (scanned.where(F.size("spans") > 0).dropDuplicates(["id", "text_key", "repository"])
              .select("id", "text_key", "repository", F.explode("spans").alias("span")).select("*", F.col("span.value").alias("value")))
    owners = saved(ownership(single)).select(F.col("value").alias("held"), "owners")
    judged = (single.join(owners, F.col("value") == F.col("held")).withColumn("own", F.col("owners") <= max_owners)
              .where((F.col("span.kind") < 3) | F.col("own"))
              .groupBy(F.col("id").alias("found_id"), F.col("text_key").alias("found_key"), F.coalesce("repository", F.lit("")).alias("found_in"))
              .agg(F.array_sort(F.collect_list(F.struct("span.start", "span.kind", "span.end"))).alias("found"), F.count_if("own").alias("own")))
    rows = scanned.join(judged, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
                        & (F.coalesce("repository", F.lit("")) == F.col("found_in")), "left")
    names = "array({})".format(", ".join(f"'{k}'" for k in KINDS))
    listed = "array_join(transform({}, s -> concat_ws(':', {}[s.kind], s.start, s.end)), ',')".format
    total = F.expr("coalesce(size(found), 0)").cast("long")
    own = F.coalesce("own", F.lit(0)).cast("long")
    return rows.withColumn("found", F.coalesce("found", F.expr("array()").cast("array<struct<start: int, kind: int, end: int>>"))).select(
        F.col("id").alias("doc_id"),
        *(F.expr(f"size(filter(found, s -> s.kind = {k}))").cast("long").alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(F.expr(listed("filter(found, s -> s.kind < 3)", names)), 256).alias("base_sha256"),
        F.expr(listed("found", names)).alias("spans"),
        F.expr("size(filter(found, s -> s.kind = 3))").cast("long").alias("n_mixed"), own.alias("n_owner_specific"), (total - own).alias("n_widely_copied"))


def masked(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with asterisks over ``spans``, which may overlap."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            parts += [text[at:max(at, start)], "*" * (end - max(at, start))]
            at = end
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every found secret overwritten by asterisks; columns, rows and text lengths stay.

    Widely copied examples are masked too: they show the same pattern.
    """
    spans = F.expr("transform(split(spans, ','), s -> struct(cast(split(s, ':')[1] as int) as at, cast(split(s, ':')[2] as int) as until))")
    found = saved(find_secrets(docs.withColumn("doc_id", text_id(docs))).where("spans != ''").groupBy(F.col("doc_id").alias("masked_id")).agg(F.flatten(F.collect_set(spans)).alias("masked_spans")))
    names, place = docs.columns, docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found_spans = batch.column(place), batch.column(batch.num_columns - 1)
            hit = found_spans.is_valid()
            new = [masked(text.as_py(), [(s["at"], s["until"]) for s in some.as_py()]) for text, some in zip(texts.filter(hit), found_spans.filter(hit))]
            columns = batch.columns[:-1]
            columns[place] = pc.replace_with_mask(texts, hit, pa.array(new, texts.type))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return (docs.join(found, text_id(docs) == found["masked_id"], "left").select(*(docs[c] for c in docs.columns), found["masked_spans"]).mapInArrow(mask, docs.schema))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_documents(spark, tables_dir))
