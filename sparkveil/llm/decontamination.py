"""Documents that hold benchmark passages, found by latent semantic retrieval.

1. One pass over all documents gathers a random sketch of the passage-term matrix and how many
   passages hold each term.  A randomised singular value decomposition of the TF-IDF passages
   follows from these sums: one latent vector per term.
2. A second pass slides windows over each document and compares their latent vectors with those
   of the benchmark items by cosine.
3. Each candidate window is checked against the item's words by their longest common
   subsequence, and against the item's answer, so paraphrases count and shared wording does not.

Nothing but per-term sums and the items themselves reaches the driver.  Items are taken in
blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkveil.llm.groups import pieces, ready, stored

#: Words of a passage in the matrix that is decomposed, and between the starts of two windows.
PASSAGE_WORDS, STEP_WORDS = 32, 4
#: Latent dimensions, and rows of the random sketch that they are taken from.
RANK, SKETCH_ROWS = 64, 128
#: Benchmark items compared in one pass over the documents.
ITEMS_AT_ONCE = 5_000
#: Marks and symbols that may stand at either end of a word.
PUNCTUATION = "".join(c for c in map(chr, [*range(0xD800), *range(0xE000, 0x10000)]) if category(c)[0] in "PS")


@dataclass
class Rules:
    """When a window counts as holding an item.

    ``covered``: least share of a candidate's words that occur in the benchmark at all.
    ``cosine``: least latent similarity of a candidate; less by half a step's share of short items,
    whose windows miss some words at one end.  ``common``: least share of the item's
    words, in order, in the passage.  ``paraphrase``: the lower share that is enough if the passage
    also holds the item's whole answer, of at least ``answer_words`` words.
    """

    covered: float = 0.6
    cosine: float = 0.84
    common: float = 0.75
    paraphrase: float = 0.6
    answer_words: int = 3


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text in lower case, cut at white space, without punctuation at their ends; null texts have none.

    Words of nothing but punctuation stay as they are.
    """
    words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    flat = words.flatten()
    bare = pc.utf8_trim(flat, characters=PUNCTUATION)
    offsets = pc.subtract(words.offsets, words.offsets[0])
    return pa.ListArray.from_arrays(offsets, pc.if_else(pc.equal(bare, ""), flat, bare))


def _word_ids(texts: pa.Array, terms: pa.Array, multiple: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in ``terms``, from 1 on (0: not there), and the offsets of the texts.

    Each text is filled up with zeros to a multiple of ``multiple`` ids.
    """
    words = split_words(texts)
    flat = words.flatten()
    found = pc.fill_null(pc.index_in(flat, value_set=terms), -1).to_numpy(zero_copy_only=False) + 1
    # Splitting an empty text, or white space at either end of one, leaves empty words.
    full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    lengths = np.add.reduceat(np.append(full, False), words.offsets.to_numpy()[:-1] - words.offsets[0].as_py(), dtype=np.int64)
    lengths[np.diff(words.offsets.to_numpy()) == 0] = 0
    found = found[full]
    offsets = np.concatenate([[0], np.cumsum(-(-lengths // multiple) * multiple)])
    ids = np.zeros(offsets[-1], np.int32)
    ids[np.arange(len(found)) + np.repeat(offsets[:-1] - (np.cumsum(lengths) - lengths), lengths)] = found
    return ids, offsets


def common_length(places: dict[int, int], length: int, passage: Iterable[int]) -> int:
    """Length of the longest common subsequence; ``places`` maps each word of the item to the bits of its positions."""
    row = full = (1 << length) - 1
    for word in passage:
        at = row & places.get(word, 0)
        if at:
            row = ((row + at) | (row - at)) & full
    return length - row.bit_count()


def _places(words: Iterable[int]) -> dict[int, int]:
    bits: dict[int, int] = {}
    for i, word in enumerate(words):
        if word:
            bits[word] = bits.get(word, 0) | 1 << i
    return bits


def latent_terms(docs: DataFrame, terms: pa.Array, text_col: str = "text", seed: int = 7) -> np.ndarray:
    """IDF-weighted latent vector of each term, from a randomised SVD over all passages of ``docs``.

    Row 0 stands for all other words and is zero.  Each passage is added, with a random sign, to a
    random row of a small sketch.  Sketches of tasks add up, and the right singular vectors of
    their sum are those of the passages.  Dimensions are scaled to the same spread, so
    that frequent words do not decide every comparison.
    """
    size = len(terms) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        sketch, holding = np.zeros(SKETCH_ROWS * size), np.zeros(size)
        for batch in pieces(batches, text_col):
            ids, _ = _word_ids(batch.column(0), terms, PASSAGE_WORDS)
            passages = len(ids) // PASSAGE_WORDS
            row, sign = rng.integers(0, SKETCH_ROWS, passages), rng.choice([-1.0, 1.0], passages)
            at = np.flatnonzero(ids)
            term, passage = ids[at], at // PASSAGE_WORDS
            sketch += np.bincount(row[passage] * size + term, sign[passage], SKETCH_ROWS * size)
            ordered = np.sort(ids.reshape(-1, PASSAGE_WORDS), axis=1)
            again = np.append(np.zeros((passages, 1), bool), ordered[:, 1:] == ordered[:, :-1], axis=1)
            holding += np.bincount(ordered[~again], minlength=size)
            holding[0] -= np.count_nonzero(ordered[:, 0] == 0)
            holding[0] += passages
        used = np.flatnonzero(holding)
        table = np.column_stack([holding, sketch.reshape(SKETCH_ROWS, size).T])[used].astype(np.float32)
        sums = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * (SKETCH_ROWS + 1), table.ravel())
        yield pa.record_batch([pa.array(used), sums], ["term", "sums"])

    ready(docs)
    parts = docs.select(text_col).mapInArrow(run, "term long, sums array<float>")
    total = np.zeros((size, SKETCH_ROWS + 1))
    for row in parts.groupBy("term").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(SKETCH_ROWS + 1)])).collect():
        total[row[0]] = row[1]
    idf = np.log((1 + total[0, 0]) / (1 + total[:, 0]))
    idf[0] = 0
    _, strength, basis = np.linalg.svd((total[:, 1:] * idf[:, None]).T, full_matrices=False)
    keep = np.flatnonzero(strength[:RANK] > 1e-6 * max(strength[0], 1e-12))
    return (idf[:, None] * basis[keep].T / np.maximum(strength[keep], 1e-12) * strength[:1]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _windows(ids: np.ndarray, spans: Iterable[int], vectors: np.ndarray, covered: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each span, in steps: the first steps of its covered windows, and their latent unit vectors."""
    steps = ids.reshape(-1, STEP_WORDS)
    known = np.concatenate([[0], np.cumsum(np.count_nonzero(steps, axis=1))])
    begins, needed = {}, np.zeros(len(steps) + 1, np.int64)
    for span in spans:
        width = min(span, len(steps))
        begin = np.flatnonzero(known[width:] - known[:-width] >= covered * width * STEP_WORDS) if width else np.zeros(0, int)
        begins[span] = begin, width
        needed += np.bincount(begin, minlength=len(needed)) - np.bincount(begin + width, minlength=len(needed))
    used = np.cumsum(needed[:-1]) > 0
    place = np.concatenate([[0], np.cumsum(used)])
    sums = np.zeros((place[-1] + 1, vectors.shape[1]))
    np.cumsum(vectors[steps[used]].sum(axis=1), axis=0, dtype=np.float64, out=sums[1:])
    for span, (begin, width) in begins.items():
        yield span, begin, _unit(sums[place[begin + width]] - sums[place[begin]]).astype(np.float32)


def _search(docs: DataFrame, items: list[tuple[int, str, str]], rules: Rules, id_col: str, text_col: str) -> DataFrame:
    """Matches of one block of items, given as (id, text, answer), in all documents."""
    texts = pa.array([text for _, text, _ in items])
    answer_texts = pa.array([answer for _, _, answer in items], pa.string())
    terms = pc.unique(pa.concat_arrays([split_words(texts).flatten(), split_words(answer_texts).flatten()]))
    terms = terms.filter(pc.not_equal(terms, ""))
    vectors = latent_terms(docs, terms, text_col)

    def id_lists(values: pa.Array) -> list[list[int]]:
        ids, offsets = _word_ids(values, terms, 1)
        return [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]

    words, answers = id_lists(texts), id_lists(answer_texts)
    # Items are compared with windows of about their own length.
    spans = np.array([max(1, round(len(w) / STEP_WORDS)) for w in words])
    least = rules.cosine * (1 - STEP_WORDS / 2 / np.maximum([len(w) for w in words], STEP_WORDS))
    latent = _unit(np.array([vectors[w].sum(axis=0) for w in words])).astype(np.float32)
    places, answer_places = [_places(w) for w in words], [_places(w) for w in answers]
    by_span = {int(s): np.flatnonzero(spans == s) for s in np.unique(spans)}

    def share(passage: list[int], k: int) -> float:
        """The share of item ``k``'s words found in order in the passage; 0 if that is too little."""
        found = common_length(places[k], len(words[k]), passage) / len(words[k])
        if found >= rules.common:
            return found
        answer = answers[k]
        if found < rules.paraphrase or len(answer) < rules.answer_words:
            return 0.0
        return found if common_length(answer_places[k], len(answer), passage) == len(answer) else 0.0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            best: dict[tuple[int, int], tuple[int, int, float]] = {}
            ids, offsets = _word_ids(batch.column(1), terms, STEP_WORDS)
            for span, begin, windows in _windows(ids, by_span, vectors, rules.covered):
                near = windows @ latent[by_span[span]].T >= least[by_span[span]]
                window, item = np.nonzero(near)
                first = begin[window] * STEP_WORDS
                doc = np.searchsorted(offsets, first, side="right") - 1
                for d, f, k in zip(doc.tolist(), first.tolist(), by_span[span][item].tolist()):
                    a = max(int(offsets[d]), f - STEP_WORDS)
                    b = min(int(offsets[d + 1]), f + len(words[k]) + STEP_WORDS)
                    found = share(ids[a:b].tolist(), k)
                    if found > best.get((d, k), (0, 0, 0.0))[2]:
                        best[d, k] = a - int(offsets[d]), b - a, found
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array([d for d, _ in best], pa.int64())),
                    pa.array([items[k][0] for _, k in best], pa.int64()),
                    *(pa.array([v[i] for v in best.values()], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))),
                ],
                ["doc_id", "item_id", "first_word", "n_words", "common_share"],
            )

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "doc_id long, item_id long, first_word long, n_words long, common_share double"
    )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: Rules | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document row and benchmark item found in it: ``doc_id, item_id, first_word, n_words, common_share``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; without one, an item's last
    sentence stands for its answer.  Items with null or empty text match nothing, as do documents
    without text.  Repeated rows come out repeated; an item that appears twice is searched once.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.regexp_extract("text", r"([^.!?\n]+)[.!?\s]*$", 1)
    rows = benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer")).distinct()
    blocks = -(-rows.count() // ITEMS_AT_ONCE)
    found = None
    for block in range(max(1, blocks)):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks))) == block).collect()
        items = [(r.item_id, r.text, r.answer) for r in part if r.text and r.text.split()]
        if items:
            matches = _search(docs, items, rules or Rules(), id_col, text_col)
            found = matches if found is None else found.union(matches)
    if found is None:
        schema = "doc_id long, item_id long, first_word long, n_words long, common_share double"
        return docs.sparkSession.createDataFrame([], schema)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, rules: Rules | None = None) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaked = benchmark_matches(docs, benchmark, rules).select("doc_id").distinct()
    return docs.join(stored(leaked, "leaked"), "doc_id", "left_anti").select(docs.columns)
