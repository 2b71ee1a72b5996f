"""Periodic runs, phrases and repeated passages, each against a plain version over small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from sparkveil.llm.collocations import _numbered, collocations
from sparkveil.llm.jobs import periodic_run_report
from sparkveil.llm.periodic_runs import collapse_runs
from sparkveil.llm.repeated_passages import without_repeats


def made_up_texts(seed: int, count: int, words: int) -> list[str | None]:
    """Texts of few different words with copied stretches, and odd ones."""
    rng = random.Random(seed)
    vocabulary = ["für", "a", "bb", "Ccc", "d.", "e,f", "ģ", "h-i", "jot", "K"]
    texts = [None, "", " ", "a", "a " * 50, "x" * 3000]
    stretch = [" ".join(rng.choices(vocabulary, k=words)) for _ in range(4)]
    for _ in range(count):
        parts = [rng.choice(stretch)[rng.randrange(20) :] if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(4)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts + [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 6)))] * rng.choice([0, 3, 5, 9])))
    return texts + texts[8:12]


def rows_of(spark, texts, langs=("en",)):
    """Numbered rows, the last one repeated, with columns whose names clash with those the operators add."""
    rows = [(i, t, langs[i % len(langs)], i, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, lang string, runs int, kept string").repartition(5)


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs(spark):
    for row in collapse_runs(rows_of(spark, made_up_texts(1, 60, 12))).collect():
        words = (row.text or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.kept == "kept"


def test_run_report(spark):
    text = "x y x y x y x y z"  # x y four times, and then a word of its own
    got = {r.doc_id: r for r in periodic_run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (1, 0, 8, 2, 4000)
    assert got[1].runs_sha256 == hashlib.sha256(b"0,8,2\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"x y z").hexdigest()
    assert (got[2].n_runs, got[2].start, got[2].runs_sha256) == (0, None, hashlib.sha256(b"").hexdigest())


def test_runs_in_a_very_long_text(spark):
    text = "a " * 5 + "b c d " * 70_000 + "e"
    (row,) = collapse_runs(spark.createDataFrame([(text,)], "text string")).collect()
    assert [tuple(r) for r in row.runs] == [(5, 210_000, 3)]
    assert row.collapsed == "a a a a a b c d e"


@pytest.mark.parametrize("length", [64, 90])
def test_repeated_passages(spark, length):
    rows = without_repeats(rows_of(spark, made_up_texts(2, 50, 60)), length).collect()
    texts = [(r.text or "").encode() for r in rows]
    places = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for row, text in zip(rows, texts, strict=True):
        gone = {j for i in range(len(text) - length + 1) if places[text[i : i + length]] > 1 for j in range(i, i + length)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert sum(s.end - s.start for s in row.repeats) == len(gone)
        assert all(a.end < b.start for a, b in zip(row.repeats, row.repeats[1:]))


def plain_collocations(rows, support, top):
    counts, words_of = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for row in rows:
        lang = row.lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (row.text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            words_of[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= support}
        covered = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i : i + k]] = max(covered[p[i : i + k]], a)
        ranked = []
        for p, a in phrases.items():
            if 100 * covered[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, r[2].decode(), -r[1], r[3], r[4], words_of[lang], -r[0]) for i, r in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("support", "top"), [(30, 2000), (9, 25)])
def test_collocations(spark, support, top):
    docs = rows_of(spark, made_up_texts(3, 150, 12), langs=("en", "de", None))
    got = sorted(tuple(r) for r in collocations(docs, support=support, top=top).collect())
    assert got == plain_collocations(docs.collect(), support, top)
    assert got


def test_words_have_one_number_in_a_lot_and_one_hash_in_all_lots():
    words = [b"\xff", b"a", "für".encode(), b"a", b"a\0", b"\xff"]
    numbers, hashes = (found.tolist() for found in _numbered(words))
    assert [numbers.index(n) for n in numbers] == [words.index(w) for w in words]
    assert [hashes.index(h) for h in hashes] == [words.index(w) for w in words]
    assert _numbered(words[:1:-1])[1].tolist() == hashes[:1:-1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert not collapse_runs(docs).collect() and not without_repeats(docs).collect() and not collocations(docs).collect()
