"""Document quality by co-training two classifiers that see different sides of a document.

The text view knows a document's words and word endings; the page view knows what can be said
without reading it: source, language, length, lines, and shares of capitals, symbols and repeated
words.  Both start from labelled documents.  In each round, each view labels all unlabelled
documents that it is sure of for the other one.  Spark counts how often each feature occurs under
these labels in the whole corpus.  The features that tell most become evidence, which the other view
weighs against the labelled documents when it is fitted again.  Labelled documents kept apart
then calibrate the two views into one probability, with which all documents are scored.

Only the labelled documents are a bounded sample: about ``labelled_rows`` of them, taken by a hash of
their ids.  Pseudo-labels and scores cover every document, whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkveil.llm.groups import pieces, ready, stored

#: Feature selection: fewest documents, most features of a view, and the least score of the two-proportion test.
FEWEST, MOST_FEATURES, LEAST_SCORE = 5, 400, 4.5
#: Edges that turn a share into one of a few levels.
SHARE_LEVELS = np.array([0.0005, 0.002, 0.005, 0.01, 0.02, 0.04, 0.08, 0.15, 0.3, 0.5, 0.7, 0.9])
LETTERS = np.array([chr(b).isalnum() or b >= 128 or chr(b) in " \n\t.,;:'\"-()" for b in range(256)])
CAPITALS = np.array([65 <= b <= 90 for b in range(256)])


def _codes(kind: str, values: Iterable[object]) -> np.ndarray:
    """A 32-bit code for each value of a kind of feature."""
    start = zlib.crc32(kind.encode())
    return np.fromiter((zlib.crc32(str(v).encode(), start) for v in values), np.uint32)


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def features(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For both views, the features of a batch as (rows, codes) without repeats."""
    texts = pc.fill_null(texts, "")
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    count, sizes = len(texts), pc.binary_length(texts).to_numpy()
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    begins = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + count + 1]
    words = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets.to_numpy())
    coded = words.flatten().dictionary_encode()
    names, place = coded.dictionary, coded.indices.to_numpy()
    row = np.repeat(np.arange(count), lengths)
    ends = pc.utf8_slice_codeunits(names, -3).dictionary_encode()
    word_codes = _codes("word", names.to_pylist())
    end_codes = _codes("end", ends.dictionary.to_pylist())[ends.indices.to_numpy()]
    pairs = np.unique(row * max(1, len(names)) + place)
    distinct_row, distinct = pairs // max(1, len(names)), pairs % max(1, len(names))
    text = np.unique(
        (np.concatenate([distinct_row, distinct_row]).astype(np.uint64) << np.uint64(32))
        | np.concatenate([word_codes[distinct], end_codes[distinct]]).astype(np.uint64)
    )
    least = np.maximum(sizes, 1)
    levels = {
        "capitals": np.searchsorted(SHARE_LEVELS, _per_text(CAPITALS[data], begins) / least),
        "symbols": np.searchsorted(SHARE_LEVELS, _per_text(~LETTERS[data], begins) / least),
        "distinct": np.searchsorted(SHARE_LEVELS, np.bincount(distinct_row, minlength=count) / np.maximum(lengths, 1)),
        "lines": np.log2(1 + _per_text(data == 10, begins)).astype(int),
        "length": np.log2(1 + sizes).astype(int),
    }
    page = [_codes(kind, range(64))[level] for kind, level in levels.items()]
    page += [_codes("source", sources.to_pylist()), _codes("lang", langs.to_pylist())]
    rows = np.tile(np.arange(count), len(page))
    return {
        "text": ((text >> np.uint64(32)).astype(np.int64), (text & np.uint64(0xFFFFFFFF)).astype(np.uint32)),
        "page": (rows, np.concatenate(page)),
    }


@dataclass
class Weights:
    """A number for each of some features, whose codes are sorted."""

    codes: np.ndarray
    values: np.ndarray

    def sums(self, rows: np.ndarray, codes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``count`` documents, the sum over its known features, and how many it has."""
        if not len(self.codes):
            return np.zeros(count), np.zeros(count)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return np.bincount(rows[known], self.values[at[known]], count), np.bincount(rows[known], minlength=count)

    def means(self, rows: np.ndarray, codes: np.ndarray, count: int) -> np.ndarray:
        """For each document, the mean over its known features, or 0 if it has none."""
        total, known = self.sums(rows, codes, count)
        return total / np.maximum(known, 1)


NOTHING = Weights(np.zeros(0, np.uint32), np.zeros(0))


@dataclass
class View:
    """A logistic model over the presence of selected features and the evidence that the other view lends.

    ``lent`` holds log odds under the other view's pseudo-labels.  ``trust`` is the weight of their mean.
    """

    own: Weights
    bias: float
    lent: Weights = field(default_factory=lambda: NOTHING)
    trust: float = 0.0

    def logits(self, rows: np.ndarray, codes: np.ndarray, count: int) -> np.ndarray:
        return self.bias + self.own.sums(rows, codes, count)[0] + self.trust * self.lent.means(rows, codes, count)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton steps; the last one is the bias, which has no penalty."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-6)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None].astype(x.dtype)).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step * min(1, 3 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass
class Seen:
    """One view of the sampled documents: the codes seen in them, and which document has which."""

    codes: np.ndarray
    rows: np.ndarray
    places: np.ndarray


def see(lists: pa.ChunkedArray) -> Seen:
    """The sampled documents' codes, built piece by piece to stay small."""
    codes = np.unique(np.concatenate([np.zeros(0, np.int32), *(c.flatten().to_numpy() for c in lists.chunks)]).view(np.uint32))
    rows, places, first = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], 0
    for chunk in lists.chunks:
        for at in range(0, len(chunk), 1000):
            part = chunk.slice(at, 1000)
            places.append(np.searchsorted(codes, part.flatten().to_numpy().view(np.uint32)).astype(np.int32))
            rows.append(np.repeat(np.arange(first, first + len(part), dtype=np.int32), pc.list_value_length(part).to_numpy()))
            first += len(part)
    return Seen(codes, np.concatenate(rows), np.concatenate(places))


def fit_view(seen: Seen, labels: np.ndarray, lent: Weights = NOTHING, ridge: float = 1.0) -> View:
    """Fit a view on documents labelled 0 or 1, or nan where they are not to be used.

    The mean of a document's ``lent`` evidence is one more feature, whose weight shows how far it agrees with the labels.
    """
    use = ~np.isnan(labels)
    total, positive = use.sum(), np.nansum(labels)
    rate = (positive + 0.5) / (total + 1)
    if positive < FEWEST or total - positive < FEWEST:
        return View(NOTHING, float(np.log(rate / (1 - rate))))
    with_code = np.bincount(seen.places, use[seen.rows], len(seen.codes))
    hits = np.bincount(seen.places, np.nan_to_num(labels)[seen.rows], len(seen.codes))
    score = np.abs(hits - with_code * rate) / np.sqrt(np.maximum(with_code * rate * (1 - rate) * (1 - with_code / total), 1e-9) + 0.5)
    score[with_code < FEWEST] = 0
    best = np.sort(np.argsort(-score, kind="stable")[: min(MOST_FEATURES, int((score >= LEAST_SCORE).sum()))])
    column = np.full(len(seen.codes), -1)
    column[best] = np.arange(len(best))
    line = np.cumsum(use) - 1
    kept = (column[seen.places] >= 0) & use[seen.rows]
    x = np.zeros((total, len(best) + 1), np.float32)
    x[line[seen.rows[kept]], column[seen.places[kept]]] = 1
    x[:, -1] = lent.means(seen.rows, seen.codes[seen.places], len(labels))[use]
    w = _logistic(x, labels[use], ridge)
    return View(Weights(seen.codes[best], w[:-2]), float(w[-1]), lent, float(w[-2]))


def count_labelled(batches: Iterable[pa.RecordBatch], fitted: list[dict[str, View]], sure: float) -> Iterator[pa.RecordBatch]:
    """Label documents where one view is sure, and count the other view's features: ``part, code, positive, negative``.

    ``part`` numbers the targets' views in order.  Code -1 counts the documents themselves.
    """
    least = np.log(sure / (1 - sure))
    for batch in pieces(batches, "text"):
        found = features(*(batch.column(c) for c in ("text", "source", "lang")))
        for view, (name, other) in enumerate(zip(found, reversed(list(found)))):
            rows, codes = found[name]
            distinct, place = np.unique(codes, return_inverse=True)
            for target, views in enumerate(fitted):
                logits = views[other].logits(*found[other], batch.num_rows)
                counts = []
                for labelled in (logits >= least, logits <= -least):
                    with_code = np.bincount(place[labelled[rows]], minlength=len(distinct))
                    counts.append(np.append(with_code, labelled.sum()).astype(np.int64))
                some = counts[0] + counts[1] > 0
                code = np.append(distinct.astype(np.int64), -1)[some]
                part = np.full(len(code), target * len(found) + view, np.int32)
                yield pa.record_batch([pa.array(c) for c in (part, code, counts[0][some], counts[1][some])], ["part", "code", "positive", "negative"])


def lent_evidence(docs: DataFrame, fitted: list[dict[str, View]], sure: float) -> list[dict[str, Weights]]:
    """For each target and view, the features that tell most under the labels that the other view gives to ``docs``."""
    counted = docs.mapInArrow(lambda batches: count_labelled(batches, fitted, sure), "part int, code long, positive long, negative long")
    counts = stored(counted.groupBy("part", "code").agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative")), "feature_counts")
    # One row for each target and view.
    totals = {r.part: (r.positive, r.negative) for r in counts.where("code = -1").collect()}

    def strongest(part: int) -> Weights:
        positive, negative = totals.get(part, (0, 0))
        if min(positive, negative) < FEWEST:
            return NOTHING
        with_code, rate = F.col("positive") + F.col("negative"), positive / (positive + negative)
        spread = with_code * rate * (1 - rate) * (1 - with_code / (positive + negative))
        score = F.abs(F.col("positive") - with_code * rate) / F.sqrt(spread + 0.5)
        odds = F.log((F.col("positive") + 0.5) / (positive + 1)) - F.log((F.col("negative") + 0.5) / (negative + 1))
        best = counts.where((F.col("part") == part) & (F.col("code") >= 0) & (with_code >= FEWEST) & (score >= LEAST_SCORE))
        rows = sorted(best.orderBy(score.desc(), "code").limit(MOST_FEATURES).select("code", odds).collect())
        return Weights(np.array([r[0] for r in rows], np.uint32), np.array([r[1] for r in rows], float))

    names = list(fitted[0])
    return [{name: strongest(target * len(names) + view) for view, name in enumerate(names)} for target in range(len(fitted))]


def combine(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights that turn both views' logits into one, fitted on documents that neither view was fitted on."""
    if len(labels) and 0 < labels.sum() < len(labels):
        return _logistic(np.clip(logits, -12, 12), labels, 0.1)
    return np.array([0.5, 0.5, 0.0])


def co_train(views: dict[str, Seen], known: list[np.ndarray], unlabelled: DataFrame, rounds: int, sure: float) -> list[tuple[dict[str, View], np.ndarray]]:
    """For each target, both views fitted with exchanged pseudo-labels, and the weights that combine their logits.

    ``known`` has each target's labels, nan where one is missing.  Every fifth labelled document only calibrates.
    """
    apart = []
    for labels in known:
        rows = np.flatnonzero(~np.isnan(labels))
        apart.append(rows[::5] if len(rows) >= 50 else rows[:0])
    base = [labels.copy() for labels in known]
    for labels, rows in zip(base, apart):
        labels[rows] = np.nan
    lent = [{name: NOTHING for name in views} for _ in known]
    for turn in range(rounds + 1):
        fitted = [{name: fit_view(views[name], labels, own[name]) for name in views} for labels, own in zip(base, lent)]
        if turn < rounds and any(len(view.own.codes) for target in fitted for view in target.values()):
            lent = lent_evidence(unlabelled, fitted, sure)
    out = []
    for labels, rows, target in zip(known, apart, fitted):
        logits = [view.logits(views[name].rows, views[name].codes[views[name].places], len(labels)) for name, view in target.items()]
        out.append((target, combine(np.column_stack(logits)[rows], labels[rows])))
    return out


def _sampled(id_col: str, rows: int, total: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) < int(1_000_000 * min(1.0, rows / max(1, total)))


def quality_scores(
    docs: DataFrame, labels: DataFrame, labelled_rows: int = 16_000, rounds: int = 2, sure: float = 0.97, reject: float = 0.6
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, low_quality, toxic`` (probabilities), ``quality`` and ``keep``.

    ``labels`` has ``doc_id``, ``quality`` (0 or 1) and ``toxic`` (0 or 1), each possibly null.
    ``quality`` is the probability that a document is neither poor nor toxic; ``keep`` is false if
    either fault has a chance of at least ``reject``, so doubtful documents stay.  Null columns count as values of their own, and a null or
    empty text has no words.  Without enough labels of both kinds all documents get the same
    probability.  Conflicting labels of one document count as its average, rounded.
    """
    labels = labels.where("doc_id is not null").select(F.col("doc_id").cast("long"), "quality", "toxic")
    sample = labels.where(_sampled("doc_id", labelled_rows, labels.count())).groupBy("doc_id").agg(
        (1 - F.round(F.avg("quality"))).alias("low_quality"), F.round(F.avg("toxic")).alias("toxic")
    )
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string"), F.col("lang").cast("string"))
    # The sample holds at most about ``labelled_rows`` rows of three numbers.
    drawn = docs.join(F.broadcast(sample), "doc_id")
    unlabelled = docs.join(F.broadcast(sample), "doc_id", "left_anti").select("text", "source", "lang")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = features(*(batch.column(c) for c in ("text", "source", "lang")))
            lists = []
            for rows, codes in found.values():
                order = np.argsort(rows, kind="stable")
                offsets = np.searchsorted(rows[order], np.arange(batch.num_rows + 1)).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(offsets, codes[order].view(np.int32)))
            yield pa.record_batch([batch.column(c) for c in ("doc_id", "low_quality", "toxic")] + lists, ["doc_id", "low_quality", "toxic", *found])

    ready(docs)
    rows = drawn.mapInArrow(extract, "doc_id long, low_quality double, toxic double, text array<int>, page array<int>").toArrow()
    views = {name: see(rows[name]) for name in ("text", "page")}
    known = [rows[name].to_numpy().astype(float) for name in ("low_quality", "toxic")]
    del rows
    targets = co_train(views, known, unlabelled, rounds, sure)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = features(*(batch.column(c) for c in ("text", "source", "lang")))
            chances = []
            for fitted, mix in targets:
                logits = np.column_stack([fitted[n].logits(*found[n], batch.num_rows) for n in found])
                chances.append(1 / (1 + np.exp(-np.clip(np.clip(logits, -12, 12) @ mix[:-1] + mix[-1], -30, 30))))
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, chances)], ["doc_id", "low_quality", "toxic"])

    scored = docs.mapInArrow(score, "doc_id long, low_quality double, toxic double")
    return scored.withColumn("quality", (1 - F.col("low_quality")) * (1 - F.col("toxic"))).withColumn(
        "keep", (F.col("low_quality") < reject) & (F.col("toxic") < reject)
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects; rows without a ``doc_id`` stay."""
    rejected = quality_scores(docs, labels).where("not keep").select("doc_id").distinct()
    return docs.join(stored(rejected, "rejected"), "doc_id", "left_anti").select(docs.columns)
