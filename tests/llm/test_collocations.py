"""Close phrases against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from clickwise.llm import collocations


def plain_collocations(rows, least, most):
    total, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates, found = {p for p, a in f.items() if len(p) > 1 and a >= least}, []
        covered = defaultdict(int)
        for p in candidates:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        covered[p[i:j]] = max(covered[p[i:j]], f[p])
        for p in candidates:
            if 100 * covered[p] < 80 * f[p]:
                score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize("shards,size,most", [(3, 1 << 16, 15), (2, 64, 500), (1, 1 << 16, 500)])
def test_collocations_match_plain_count(spark, shards, size, most):
    # Made-up texts of a few syllables, so that phrases repeat; a table of 64 entries makes most phrases share one.
    rng = random.Random(shards)
    vocabulary = ["Ab", "ab", "é", "cd", "e", "fg", "über", "h\xa0i", "j"]
    rows = [(rng.choice(["en", "de", None]), "".join(
        rng.choice(vocabulary[:rng.choice([3, 9])]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.choice([1, 5, 60])))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("fr", "..."), ("en", "one two three four " * 9)] * 4
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = collocations.collocations(docs, least=8, most=most, shards=shards, size=size).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, 8, most)


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BATCH_BYTES", 50)
    import pyarrow as pa
    text = "one two, three four five. " * 20
    cut = list(collocations._short_rows([pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})]))
    assert len(cut) > 5 and b"".join(t[0].as_py() for _, t in cut).decode() == text
    assert all(t[0].as_py()[:1] in (b"o", b",", b".") for _, t in cut)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
