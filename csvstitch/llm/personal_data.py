"""Personal data in texts, and the words that give it away.

Patterns find addresses and numbers. Words can disclose them too: if a word
hardly ever occurs without one entity, near it or in the same text, it tells a
reader as much as the entity itself. The corpus shows how much: the pointwise
mutual information of word and entity, as a share of the information in the
entity. Above one threshold a word is generalised, above a higher one it is
removed, unless the two may have met by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from csvstitch.llm.storage import Scratch, prepare

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")
KINDS = ("email", "ip", "card", "phone", "term")
SPANS = "array<struct<kind: string, start: int, end: int, action: string>>"

# Words on either side of an entity that count as near it.
NEAR = 16
# Chance that any of the links found in a corpus is a coincidence.
RISK = 0.05
# Copies of a text are told by the smallest of its word runs under so many hash functions.
RUN_WORDS, SIGNATURES = 5, 8
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95
# Words that one search holds at a time.
BLOCK_TERMS = 500_000


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of emails, IP addresses, card and phone numbers, by kind and place."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            out.append(("email", start, done := domain.end()))
        at = text.find("@", max(at + 1, done))
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("new", T.StringType())])))
def entity_spans(texts: pa.Array) -> pa.Array:
    """Edits that mask the entities of a text; of overlapping ones the first stays."""
    out = []
    for text in texts.to_pylist():
        edits, done = [], 0
        for kind, start, end in sorted(find_entities(text or ""), key=lambda s: (s[1], -s[2])):
            if start >= done:
                edits.append({"start": start, "end": end, "new": f"[{kind.upper()}]"})
                done = end
        out.append(edits)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("new", pa.string())])))


def disclosing_terms(docs: DataFrame, scratch: Scratch, text_col: str = "text") -> DataFrame:
    """Words that disclose an entity: ``term`` and ``disclosure``, from 0 to 1.

    Word and entity are counted twice: near each other, and in the same text. A
    word qualifies if either count links them and is too high for a coincidence,
    given how often both occur and how many pairs could have met. Copies of a
    text count once as evidence, even if they differ in places.
    """
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    found = scratch.keep(texts.mapInArrow(_entity_texts, "doc bigint, entity bigint, term string, place bigint, n int"))
    holders = found.where("entity is not null and term is null").groupBy("entity", "doc").agg(F.count("*").alias("copies"), F.sum("n").alias("n"))
    # What occurs once has met everything around it by chance.
    entities = scratch.keep(holders.groupBy("entity").agg(F.count("*").alias("sources"), F.sum("copies").alias("entity_docs"), F.sum("n").alias("entity_count")).where("entity_count > 1"))
    n_entities, most = entities.agg(F.count("*"), F.max("entity_docs")).first()
    if not n_entities:
        return entities.select(F.lit("").alias("term"), F.lit(0.0).alias("disclosure"))
    words = scratch.keep(texts.mapInArrow(_word_counts, "term string, n bigint, docs bigint").groupBy("term").agg(F.sum("n").alias("term_count"), F.sum("docs").alias("term_docs")).where("term_count > 1 or term is null"))
    total_words, total = words.where("term is null").select("term_count", "term_docs").first() or (1, 1)
    total = float(max(total, 2))
    words = words.where("term is not null")
    coincidence = math.log(RISK / (n_entities * max(words.count(), 1)))

    # A word in more texts than this cannot reach the threshold, even if it is in all texts of the entity.
    limit = lambda entity_docs: 1.001 * entity_docs * (total / entity_docs) ** (1 - GENERALISE_FROM)
    own = found.where("entity is null and term is not null").select("doc", "term").distinct().join(words.where(F.col("term_docs") <= limit(most)), "term")
    shared = own.join(holders.select("entity", "doc", "copies").join(entities, "entity"), "doc").where(F.col("term_docs") <= limit(F.col("entity_docs")))
    near = found.where("entity is not null and term is not null").join(entities, "entity").join(words, "term")
    level = lambda rows, name, **columns: rows.select(F.lit(name).alias("level"), "entity", "term", "doc", *[F.expr(x).alias(c) for c, x in columns.items()])
    met = level(shared, "text", n="0", place="doc", copies="copies", tries="sources", entity_n="entity_docs", term_n="term_docs", rate=f"term_docs / {total}D")
    met = met.unionByName(level(near, "near", n="n", place="place", copies="1L", tries="entity_count", entity_n="entity_count", term_n="term_count", rate=f"{2 * NEAR} * term_count / {float(total_words)}D"))
    met = scratch.keep(met)

    pair = ["level", "entity", "term"]
    rarity = F.greatest(-F.log(F.col("entity_n") / total), F.lit(1e-9))
    gain = F.log(F.least(F.lit(1.0), F.col("together") / F.col("term_n")) * total / F.col("entity_n"))
    counted = met.groupBy(*pair, "tries", "entity_n", "term_n", "rate").agg(F.sum("copies").alias("together"), F.count_distinct("place").alias("places"))
    linked = counted.withColumn("disclosure", gain / rarity).where((F.col("disclosure") >= GENERALISE_FROM) & (_log_chance("places") <= coincidence))
    linked = scratch.keep(linked.select(*pair, "tries", "rate", "places", "disclosure"))
    signatures = found.where("entity is null and term is null").select("doc", F.col("n").alias("function"), F.col("place").alias("least")).distinct()
    evidence = met.select(*pair, "doc", "n").distinct().join(linked.select(*pair), pair).join(signatures, "doc")
    sources = evidence.select(*pair, "function", "least", "n").distinct().groupBy(*pair, "function").count().groupBy(*pair).agg(F.min("count").alias("independent"))
    sure = linked.join(sources, pair).withColumn("hits", F.least("places", "independent")).where(_log_chance("hits") <= coincidence)
    return sure.groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def _log_chance(hits: str) -> Column:
    """Upper bound (Chernoff's) of the log of the chance for so many hits in ``tries``, each with a chance of ``rate``."""
    tries, rate = F.col("tries").cast("double"), F.least(F.col("rate"), F.lit(1 - 1e-9))
    share = F.least(F.col(hits) / tries, F.lit(1.0))
    misses = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    return F.when(share > rate, -tries * (share * F.log(share / rate) + misses)).otherwise(0.0)


def _entity_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text with entities: the entities and their number, words near them and their surroundings, all words, and signatures."""
    functions = np.random.default_rng(7).integers(0, 2**62, SIGNATURES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            entities = find_entities(text)
            if not entities:
                continue
            doc, taken = _code(text), _covered(entities)
            seen = Counter()
            for _, start, end in entities:
                entity = _code(text[start:end])
                before = [m for m in WORD.finditer(text, max(0, start - 200), start) if not taken(m)][-NEAR:]
                after = [m for m in WORD.finditer(text, end, end + 200) if not taken(m)][:NEAR]
                for m in before + after:
                    rows.append((doc, entity, m[0].lower(), _code(text[max(0, m.start() - 20) : m.end() + 20]), seen[entity]))
                seen[entity] += 1
            rows += [(doc, entity, None, None, n) for entity, n in seen.items()]
            rows += [(doc, None, word, None, None) for word in {m[0].lower() for m in WORD.finditer(text) if not taken(m)}]
            words = WORD.findall(text)
            runs = np.array([_code(" ".join(words[k : k + RUN_WORDS])) for k in range(max(len(words) - RUN_WORDS, 0) + 1)]).view(np.uint64)
            rows += [(doc, None, None, int((runs * f).min().view(np.int64)), k) for k, f in enumerate(functions)]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc", "entity", "term", "place", "n"])


def _code(text: str) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(text)).view(np.int64))


def _covered(entities: list[tuple[str, int, int]]):
    """A test whether a match overlaps any of the spans."""
    spans = sorted((start, end) for _, start, end in entities)
    starts = [s for s, _ in spans]
    furthest = np.maximum.accumulate([e for _, e in spans]) if spans else []

    def taken(m: re.Match) -> bool:
        k = int(np.searchsorted(starts, m.end(), "left"))
        return k > 0 and furthest[k - 1] > m.start()

    return taken


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, how often they occur and in how many texts, added up as far as memory allows; null stands for all words."""

    def flush() -> pa.RecordBatch:
        rows = [pa.array([*counts, None], pa.string()), pa.array([*counts.values(), counts.total()], pa.int64()), pa.array([*map(docs.get, counts), texts], pa.int64())]
        return pa.RecordBatch.from_arrays(rows, ["term", "n", "docs"])

    counts, docs, texts = Counter(), Counter(), 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            words = list(map(str.lower, WORD.findall(text)))
            counts.update(words)
            docs.update(set(words))
        texts += len(batch)
        if len(counts) > BLOCK_TERMS:
            yield flush()
            counts, docs, texts = Counter(), Counter(), 0
    yield flush()


def sanitiser(docs: DataFrame, text_col: str = "text"):
    """Learn the disclosing words of ``docs``; returns a function from a text column to its spans.

    Spans are an array of ``kind``, ``start``, ``end`` (in characters, end exclusive) and
    ``action``, in order of kind and start. Entities are always masked. Null and
    empty texts have no spans. Words that overlap an entity give no span of their own.
    """
    spark = docs.sparkSession
    prepare(spark)
    scratch = Scratch(spark, "personal-data")
    terms = scratch.keep(disclosing_terms(docs, scratch, text_col))
    blocks = terms.count() // BLOCK_TERMS + 1
    finders = [_finder({}, True, spark)] if blocks == 1 and terms.isEmpty() else []
    for k in range(0 if finders else blocks):
        part = terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == k)
        finders.append(_finder({r["term"]: r["disclosure"] for r in part.toLocalIterator()}, k == 0, spark))
    return lambda text: F.flatten(F.array(*[f(text) for f in finders]))


def _finder(terms: dict[str, float], with_entities: bool, spark):
    shared = spark.sparkContext.broadcast(terms)

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        disclosure, out = shared.value, []
        for text in texts.to_pylist():
            entities = find_entities(text) if text else []
            spans = [{"kind": kind, "start": start, "end": end, "action": "mask"} for kind, start, end in entities if with_entities]
            if text and not disclosure.keys().isdisjoint(map(str.lower, WORD.findall(text))):
                taken = _covered(entities)
                for m in WORD.finditer(text):
                    found = disclosure.get(m[0].lower())
                    if found is not None and not taken(m):
                        spans.append({"kind": "term", "start": m.start(), "end": m.end(), "action": "remove" if found >= REMOVE_FROM else "generalise"})
            out.append(spans)
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("action", pa.string())])))

    return find


def sanitised(text: Column | str, spans: Column | str) -> Column:
    """The text with its spans masked as ``[EMAIL]`` and the like, generalised to ``[TERM]``, or removed."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            done, parts = 0, []
            for s in sorted(own or (), key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= done:
                    parts += [text[done : s["start"]], "" if s["action"] == "remove" else f"[{s['kind'].upper()}]"]
                done = max(done, s["end"])
            out.append(text if text is None else "".join(parts) + text[done:])
        return pa.array(out, pa.string())

    return clean(text, spans)
