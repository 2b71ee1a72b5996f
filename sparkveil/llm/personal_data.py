"""Personal data in texts, and the words around it that give it away.

Addresses, card and phone numbers are found by their form.  Each distinct one is a protected
entity.  A word that stands near an entity, and hardly anywhere else, discloses it even after the entity is
gone.  How much is measured from corpus co-occurrence: the pointwise mutual information of word and entity, as a
share of the entity's own information content.  The word is counted with one more text without the entity than
it has, so that few texts prove less than many, and prove more in a large corpus.  Words above a threshold are generalised to their kind (``[WORD]`` or ``[NUMBER]``), entities to theirs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice
from zlib import crc32

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkveil.llm.groups import bit_set, ready, stored

#: Kinds of spans, in the order in which they are listed; the last one is found by co-occurrence.
KINDS = ("email", "ip", "card", "phone", "term")
Span = tuple[int, int, int]

#: Words at either side of an entity that count as near.
NEAR_WORDS = 8
#: Bits of the sets that tell which words to look up: 16 MB each.  A fuller set lets more words through to the exact joins.
SLOTS = 2**27
WORD = re.compile(r"\w+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[Span]:
    # From each @ outwards, so that long runs without one cost nothing.
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield 0, start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _ips(text: str) -> Iterator[Span]:
    # A run of dotted numbers holds one address per four numbers.
    for run in _DOTTED.finditer(text):
        numbers, start = run[0].split("."), run.start()
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(n.lstrip("0")) <= 3 and int(n.lstrip("0") or 0) <= 255 for n in four):
                yield 1, start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _count_digits(text: str) -> int:
    return sum(c in "0123456789" for c in text)


def find_entities(text: str) -> list[Span]:
    """Spans (kind, start, end) of all personal data by form, sorted; of each kind, leftmost matches that do not overlap."""
    spans = [*_emails(text), *_ips(text)]
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *match.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= _count_digits(m[0]) <= 15]
    return spans


def _mentions(text: str, spans: list[Span]) -> Iterator[tuple[str, str]]:
    """(entity, word) for the words near each entity."""
    for kind, start, end in spans:
        entity = f"{KINDS[kind]}:{text[start:end].lower() if kind < 2 else re.sub('[^0-9]', '', text[start:end])}"
        after = [m[0] for m in islice(WORD.finditer(text, end), NEAR_WORDS)]
        size = 30 * NEAR_WORDS
        # The first word that is read may be cut, so one more is looked for.
        while len(before := WORD.findall(text, max(0, start - size), start)) <= NEAR_WORDS and size < start:
            size *= 4
        before = before[-NEAR_WORDS:]
        for word in {w.lower() for w in before + after}:
            yield entity, word


def _known(bits: Broadcast) -> dict[str, bool]:
    """Tells for each word whether its slot is set, worked out once per word."""

    class Known(dict):
        def __missing__(self, word: str) -> bool:
            slot = crc32(word.encode()) % SLOTS
            value = self[word] = bool(bits.value[slot >> 3] >> (slot & 7) & 1)
            return value

    return Known()


def _word_slots(terms: DataFrame) -> DataFrame:
    return terms.select(F.pmod(F.crc32(F.encode("term", "utf-8")), F.lit(SLOTS)))


def _count_texts(words: Broadcast, repeated: Broadcast):
    """In how many texts each looked-up word stands; texts that may have copies are listed, so that copies count once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known(words)
        for batch in batches:
            counts: Counter[tuple[str, int | None]] = Counter()
            for text_id, text in zip(batch["text_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                slot = (text_id % 2**64) >> 37
                own = text_id if repeated.value[slot >> 3] >> (slot & 7) & 1 else None
                counts.update((word, own) for word in {w.lower() for w in WORD.findall(text)} if known[word])
            yield pa.record_batch({
                "term": pa.array([t for t, _ in counts], pa.string()), "text_id": pa.array([i for _, i in counts], pa.int64()), "texts": pa.array(list(counts.values()), pa.int64()),
            })

    return run


def _find_places(words: Broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known(words)
        for batch in batches:
            ids, terms, spans = [], [], []
            for text_id, text in zip(batch["text_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                places: dict[str, list[dict]] = {}
                for match in WORD.finditer(text):
                    if known[word := match[0].lower()]:
                        places.setdefault(word, []).append({"start": match.start(), "end": match.end()})
                ids += [text_id] * len(places)
                terms += places
                spans += places.values()
            yield pa.record_batch({"text_id": pa.array(ids, pa.int64()), "term": pa.array(terms, pa.string()), "places": pa.array(spans, PLACES)})

    return run


def disclosing_words(docs: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """``(text_id, term, places)``: words that disclose an entity, with each text that holds them and where.

    Copies of a text count once.  ``found`` holds what :func:`find_personal_data` saw near entities.
    """
    near = stored(found.select("text_id", F.explode("near").alias("n")).select("text_id", "n.entity", "n.term").distinct(), "near_entities")
    entities = near.select("entity", "text_id").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    beside = near.select("term", "text_id").distinct().groupBy("term").agg(F.count("*").alias("beside"))
    pairs = near.groupBy("entity", "term").agg(F.count("*").alias("both"))
    total = F.lit(float(max(2, found.select("text_id").distinct().count())))
    # The mutual information log(total * both / (with_entity * (texts + 1))) reaches its share of log(total / with_entity)
    # if the word is in at most so many texts.
    most = F.col("both") * F.pow(total / F.col("with_entity"), F.lit(1 - threshold)) - 1 + 1e-9
    # A word occurs at least where it stands near any entity, which already rules out common words.
    pairs = pairs.join(entities, "entity").where(F.col("with_entity") < total).join(beside, "term").withColumn("most", most)
    limits = stored(pairs.where("beside <= most").groupBy("term").agg(F.max("most").alias("most")), "disclosing_limits")

    # Texts are counted first, and places fetched only for the few words that pass.
    share = lambda slots: docs.sparkSession.sparkContext.broadcast(bit_set(slots, SLOTS))
    copies = found.groupBy("text_id").count().where("count > 1").select(F.shiftrightunsigned("text_id", 37))
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text")
    uses = texts.mapInArrow(_count_texts(share(_word_slots(limits)), share(copies)), "term string, text_id long, texts long")
    once = uses.groupBy("term", "text_id").agg(F.when(F.col("text_id").isNull(), F.sum("texts")).otherwise(1).alias("texts"))
    counted = once.groupBy("term").agg(F.sum("texts").alias("texts"))
    strong = stored(counted.join(limits, "term").where("texts <= most").select("term"), "disclosing_terms")
    places = texts.mapInArrow(_find_places(share(_word_slots(strong))), "text_id long, term string, places array<struct<start:int,end:int>>")
    return places.join(strong, "term").dropDuplicates(["term", "text_id"]).select("text_id", "term", "places")


def _all_spans(docs: DataFrame, threshold: float) -> DataFrame:
    """``doc_id, text_id, spans`` of each row of ``docs``, which has ``doc_id`` and ``text`` without nulls."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, near = [], []
            for text in batch.column("text").to_pylist():
                found = find_entities(text)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
                near.append([{"entity": e, "term": t} for e, t in set(_mentions(text, found))])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(spans, SPANS), pa.array(near, NEAR)], ["doc_id", "text_id", "spans", "near"])

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    kinds = "array<struct<kind:int,start:int,end:int>>"
    found = stored(keyed.mapInArrow(scan, f"doc_id long, text_id long, spans {kinds}, near array<struct<entity:string,term:string>>"), "personal_data")
    places = disclosing_words(docs, found, threshold).select("text_id", F.explode("places").alias("p"))
    term = F.struct(F.lit(KINDS.index("term")).alias("kind"), "p.start", "p.end")
    terms = stored(places.groupBy("text_id").agg(F.sort_array(F.collect_list(term)).alias("terms")), "disclosing_words")
    apart = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s.start < t.end) & (t.start < s.end)))
    return found.join(terms, "text_id", "left").select("doc_id", "text_id", F.concat("spans", F.coalesce(apart, F.array().cast(kinds))).alias("spans"))


def find_personal_data(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row ``doc_id, spans`` per row of ``docs``; spans are sorted ``struct<kind, start, end>`` in code points, end exclusive.

    ``kind`` is a place in ``KINDS``.  ``threshold`` is the share of an entity's information that a word may not reach.
    A null text counts as empty.  Repeated rows come out repeated.
    """
    ready(docs)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return _all_spans(docs, threshold).select("doc_id", "spans")


def generalise_personal_data(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``docs`` with each span of :func:`find_personal_data` replaced by its kind in the text; all rows stay.

    Entities become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``, disclosing words ``[NUMBER]`` or ``[WORD]``.  Overlapping
    spans become one mark.  If there is a column ``n_chars``, it follows the new text.
    """
    ready(docs)
    text = F.col("text")
    marks = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS[:-1]])

    def step(state: Column, span: Column) -> Column:
        word = F.substring(text, span.start + 1, span.end - span.start)
        mark = F.coalesce(F.get(marks, span.kind), F.when(word.rlike(r"^\p{Nd}+$"), "[NUMBER]").otherwise("[WORD]"))
        kept = F.substring(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        out = F.when(span.start >= state.at, F.concat(state.out, kept, mark)).otherwise(state.out)
        return F.struct(F.greatest(state.at, span.end).alias("at"), out.alias("out"))

    spans = _all_spans(docs.select(F.lit(0).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")), threshold)
    by_text = stored(spans.where(F.size("spans") > 0).dropDuplicates(["text_id"]).select("text_id", F.col("spans").alias("_spans")), "text_spans")
    ordered = F.array_sort(F.transform("_spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(ordered, start, step, lambda state: F.concat(state.out, F.substring(text, state.at + 1, F.length(text))))
    found = docs.withColumn("_text_id", F.xxhash64("text")).join(by_text, F.col("_text_id") == F.col("text_id"), "left")
    found = found.withColumn("text", F.when(F.col("_spans").isNotNull(), clean).otherwise(text))
    if "n_chars" in docs.columns:
        chars = F.when(F.col("_spans").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", chars.cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
NEAR = pa.list_(pa.struct([("entity", pa.string()), ("term", pa.string())]))
PLACES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
