"""Secrets in texts: known forms, and tokens that pass for random by a battery of tests.

Known forms are assignments to names such as ``password``, access keys, and long hexadecimal runs.
Every other long token with letters and digits is tested for randomness in the encoding that its
characters suggest: chi-squared for even use of the alphabet, a runs test around the alphabet's
middle, and lag-one serial correlation.  A token is cleared, as an identifier or a word, only if
the tests reject randomness under a false-discovery limit, set for each band of lengths, since short
tokens prove less.  So at most that share of the cleared tokens is expected to be random.

All work is DataFrame expressions: one pass counts the test results of distinct tokens, one finds the spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in their order among spans that start together, with the pattern of each.
PATTERNS = {
    "assign": r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{24,}+",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
}
BASE_KINDS = ("assign", "access", "hex")
LEAST_VALUE, LEAST_ACCESS = 6, 20
#: The alphabets of encodings, each tried where its pattern fits the whole token, else the last one.
ENCODINGS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: Lower ends of the length bands, and the width of a step of the p-values' decimal logarithm.
BANDS = (20, 28, 40, 64, 128)
LOG_STEP, LOG_STEPS = 0.1, 200


def _spans(text: Column, kind: str) -> Column:
    """``array<struct<start, kind, end, token>>`` of one kind, from what the pattern cuts out and leaves."""
    hits = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    rests = F.split(text, PATTERNS[kind], -1)
    place = list(PATTERNS).index(kind)

    def step(state: Column, pair: Column) -> Column:
        start = state.end + F.length(pair.rest)
        end = start + F.length(pair.hit)
        span = F.struct(start.alias("start"), F.lit(place).alias("kind"), end.alias("end"), pair.hit.alias("token"))
        return F.struct(end.alias("end"), F.concat(state.spans, F.array(span)).alias("spans"))

    empty = F.array().cast("array<struct<start:int,kind:int,end:int,token:string>>")
    pairs = F.slice(F.arrays_zip(hits.alias("hit"), rests.alias("rest")), 1, F.size(hits))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("end"), empty.alias("spans")), step, lambda state: state.spans)
    return F.when(text.rlike(PATTERNS[kind]), found).otherwise(empty)


def _tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, by a logistic curve."""
    z = F.least(z, F.lit(12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _random_chance(token: Column) -> Column:
    """A p-value for the token being random, from the three tests; small values speak against it."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    body = F.translate(F.rtrim(F.translate(token, "=", " ")), "-_", "+/")
    begin = F.struct(body.alias("body"), alphabet.alias("alphabet"))

    # Each letter is cut out once, so that a token of any length takes time in proportion.
    def tests(given: Column) -> Column:
        codes = F.transform(F.regexp_extract_all(given.body, F.lit("."), F.lit(0)), lambda c: F.position(c, given.alphabet) - 1)
        return F.struct(given.body.alias("body"), given.alphabet.alias("alphabet"), codes.alias("codes"), F.length(given.alphabet).cast("double").alias("size"))

    return F.get(F.transform(F.transform(F.array(begin), tests), _combined), 0)


def _combined(t: Column) -> Column:
    n, size = F.size(t.codes).cast("double"), t.size
    uses = lambda c: F.length(t.body) - F.length(F.replace(t.body, c, F.lit("")))
    repeats = F.aggregate(F.regexp_extract_all(t.alphabet, F.lit("."), F.lit(0)), F.lit(0.0), lambda s, c: s + F.pow(uses(c), F.lit(2.0)))
    even = (size / n * repeats - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    steps = F.sequence(F.lit(1), F.size(t.codes) - 1)
    high = F.size(F.filter(t.codes, lambda x: x >= size / 2)).cast("double")
    low = n - high
    changes = F.size(F.filter(steps, lambda i: (F.get(t.codes, i) >= size / 2) != (F.get(t.codes, i - 1) >= size / 2)))
    expected = 2 * high * low / n
    runs = F.when((high < 2) | (low < 2), 12.0).otherwise(
        F.abs(changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
    )
    middle = (size - 1) / 2
    serial = F.abs(
        F.aggregate(steps, F.lit(0.0), lambda s, i: s + (F.get(t.codes, i) - middle) * (F.get(t.codes, i - 1) - middle))
    ) / ((size * size - 1) / 12 * F.sqrt(n - 1))
    return F.least(F.lit(1.0), 3 * F.least(_tail(even), 2 * _tail(runs), 2 * _tail(serial)))


def _tested(text: Column) -> Column:
    """Long mixed tokens as ``array<struct<start, kind, end, band, level, id>>``; level grows as the p-value shrinks, ``id`` is the token's."""
    mixed = F.filter(_spans(text, "random"), lambda s: s.token.rlike("[0-9]") & s.token.rlike("[A-Za-z]"))
    return F.transform(
        mixed,
        lambda s: F.struct(
            s.start.alias("start"),
            s.kind.alias("kind"),
            s.end.alias("end"),
            sum((F.length(s.token) >= b).cast("int") for b in BANDS).alias("band"),
            F.least(F.lit(LOG_STEPS), F.floor(-F.log10(_random_chance(s.token)) / LOG_STEP)).cast("int").alias("level"),
            F.xxhash64(s.token).alias("id"),
        ),
    )


def clearing_levels(counts: dict[tuple[int, int], int], share: float) -> dict[int, int]:
    """For each length band, the least level at which tokens are cleared (Benjamini-Hochberg)."""
    levels = {}
    for band in {b for b, _ in counts}:
        total = sum(n for (b, _), n in counts.items() if b == band)
        levels[band], below = LOG_STEPS + 1, 0
        for level in range(LOG_STEPS, -1, -1):
            below += counts.get((band, level), 0)
            if below and math.pow(10, -level * LOG_STEP) * total <= share * below:
                levels[band] = level
    return levels


def with_secrets(docs: DataFrame, share: float = 0.05, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with a column ``secrets``: ``array<struct<start, kind, end>>`` sorted, in code points, end exclusive.

    ``kind`` is a place in ``PATTERNS``.  Spans of the last kind, random tokens, appear only outside the
    others.  ``share`` is the false-discovery limit for clearing tokens.  A null text counts as empty and
    has no spans.  Rows, repeated ones included, and other columns stay as they are; a column that
    has the new one's name is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A token counts as one test however many texts hold it.
    seen = docs.select(F.explode(_tested(text)).alias("t")).select("t.band", "t.level", "t.id").distinct().groupBy("band", "level").count().collect()
    value = lambda s: F.length(F.regexp_extract(s.token, PATTERNS["assign"], 2))
    base = F.concat(
        F.filter(_spans(text, "assign"), lambda s: value(s) >= LEAST_VALUE),
        F.filter(_spans(text, "access"), lambda s: s.end - s.start >= LEAST_ACCESS),
        _spans(text, "hex"),
    )
    plain = lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))
    levels = clearing_levels({(r["band"], r["level"]): r["count"] for r in seen}, share)

    def suspect(t: Column) -> Column:
        limit = F.lit(LOG_STEPS + 1)
        for band, level in levels.items():
            limit = F.when(t.band == band, level).otherwise(limit)
        return t.level < limit

    found = docs.withColumn("_base", F.transform(base, plain)).withColumn("_more", F.transform(F.filter(_tested(text), suspect), plain))
    outside = F.filter("_more", lambda t: ~F.exists("_base", lambda b: (b.start < t.end) & (t.start < b.end)))
    return found.withColumn(name, F.array_sort(F.concat("_base", outside))).drop("_base", "_more")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; all rows stay.

    Overlapping spans become one mark.  If there is a column ``n_chars``, it follows the new text.
    """
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        fresh = span.start >= state.at
        kept = F.substring(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        out = F.when(fresh, F.concat(state.out, kept, F.lit(mark))).otherwise(state.out)
        return F.struct(F.greatest(state.at, span.end).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    finish = lambda state: F.concat(state.out, F.substring(text, state.at + 1, F.length(text)))
    clean = F.when(F.size("_secrets") > 0, F.aggregate("_secrets", start, step, finish)).otherwise(text)
    found = with_secrets(docs, text_col=text_col, name="_secrets").withColumn(text_col, clean)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length(text_col)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)
