"""Toxicity scores from a gap-tolerant string kernel.

The kernel compares two words by the three-character subsequences they share;
each character skipped in between halves a subsequence's weight, so an insult
still matches with letters inserted, left out or an ending of its own. A
support vector machine is trained on words of labelled sentences, mapped to
Nystroem features of a few hundred landmark words. A document is known to be
toxic but not which of its words are; words count as examples when a piece of
them is much more frequent in toxic documents than in clean ones.

Clean documents have such words too, by chance or in a harmless sense. A
document therefore scores by how far its number of telling words exceeds what
is usual in a clean document of its length. Labelled documents that the machine
was not trained on give the usual numbers and the border.

Being linear in the subsequences, the trained machine is one table of weights
per subsequence. Tasks need only this table.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.words import pieces
from clickwise.session import ship_package

CODES = 48
SPAN = 6
DECAY = 0.5
SHARPNESS = 4.0
RIDGE = 1e-5
LONGEST = 24
REMEMBERED = 1_000_000
TURNS = 4
EXAMPLES = 150
#: A fragment is telling when it is so many times as frequent in toxic documents as in clean ones.
LIFT = 8.0
#: With fewer toxic examples none are kept back: training needs them all, and the border is set on the same documents.
FEW = 100
#: Words are counted from these parts of a typical toxic word's distance from the border.
LEVELS = np.linspace(0, 2, 11)
#: Characters often written in place of a letter, and the letter.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def plain(token: str) -> str:
    """A token's letters, with look-alike characters read as letters inside a word."""
    if not token.isalpha() and any(c.isalpha() for c in token):
        inner = token.strip("!?.,;:()[]\"'")
        token = inner.translate(LOOKALIKES)
    return _NOT_LETTERS.sub("", token)


def tokens(text: str) -> set[str]:
    """Lower-case tokens of a text; letters spelled one by one are joined as well."""
    found = text.lower().split()
    out = set(found)
    if sum(len(t) == 1 for t in found) > 3:
        for single, run in groupby(found, lambda t: len(t) == 1):
            if single and len(own := "".join(run)) > 2:
                out.update(own[i:i + LONGEST] for i in range(0, len(own), LONGEST // 2))
    return out


def codes(words: list[str]) -> np.ndarray:
    """One row of character codes a word, 0 behind its end."""
    width = max(map(len, words), default=0)
    raw = np.array(words, f"<U{max(width, 1)}").view(np.uint32).reshape(len(words), -1).astype(np.int64)
    return np.where(raw == 0, 0, np.where((raw >= 97) & (raw <= 122), raw - 96, 27 + raw % (CODES - 27)))


def subsequences(coded: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each choice of three places up to SPAN apart: every word's subsequence there, and its weight."""
    n = coded.shape[1]
    for i in range(n):
        for k in range(i + 2, min(i + SPAN, n)):
            for j in range(i + 1, k):
                a, b, c = coded[:, i], coded[:, j], coded[:, k]
                yield np.where(c > 0, (a * CODES + b) * CODES + c, 0), DECAY ** (k - i - 2)


def lengths(coded: np.ndarray) -> np.ndarray:
    """Norm of each word's subsequence weights if none occurs twice; a quick lower limit for all words."""
    n = np.arange(coded.shape[1] + 1)
    total = sum(np.maximum(n - s, 0) * (s - 1) * DECAY ** (2 * (s - 2)) for s in range(2, SPAN))
    return np.sqrt(np.maximum(total, 1e-9))[(coded > 0).sum(axis=1)]


def true_lengths(coded: np.ndarray) -> np.ndarray:
    """Norm of each word's subsequence weights; "haha" and the like have one subsequence in several places."""
    found = list(subsequences(coded))
    if not found:
        return lengths(coded)
    which = np.column_stack([w for w, _ in found])
    order = np.argsort(which, axis=1, kind="stable")
    which = np.take_along_axis(which, order, axis=1)
    weight = np.where(which > 0, np.array([w for _, w in found])[order], 0)
    new = np.ones(which.shape, bool)
    new[:, 1:] = which[:, 1:] != which[:, :-1]
    sums = np.add.reduceat(weight.ravel(), np.flatnonzero(new))
    return np.sqrt(np.maximum(np.bincount(np.nonzero(new)[0], sums ** 2, len(coded)), 1e-9))


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Kernel features of some words, one row a subsequence, and each subsequence's row (0 if no word has it)."""
    coded = codes(words)
    used = np.unique(np.concatenate([np.zeros(1, np.int64), *(np.unique(which) for which, _ in subsequences(coded))]))
    place = np.zeros(CODES ** 3, np.int64)
    place[used] = np.arange(len(used))
    out = np.zeros((len(used), len(words)), np.float32)
    at = np.arange(len(words))
    for which, weight in subsequences(coded):
        out[place[which], at] += weight
    out[0] = 0
    return out / true_lengths(coded).astype(np.float32), place


def weigh(words: list[str], table: np.ndarray, place: np.ndarray | None = None) -> np.ndarray:
    """Dot product of each word's features with a table of subsequence weights.

    ``place`` gives the table's row for each subsequence; without it the table has all.
    A table of one column is a sieve, for which quick lengths suffice: they let more words pass.
    """
    out = np.zeros(len(words) if table.ndim == 1 else (len(words), table.shape[1]), table.dtype)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for _, same in groupby(order, key=lambda i: len(words[i])):
        same = list(same)
        for part in (same[i:i + 20_000] for i in range(0, len(same), 20_000)):
            coded = codes([words[i] for i in part])
            total = np.zeros(out[part].shape, table.dtype)
            for which, weight in subsequences(coded):
                total += table[which if place is None else place[which]] * weight
            out[part] = total / (lengths(coded) if table.ndim == 1 else true_lengths(coded)[:, None])
    return out


@dataclass
class ToxicityModel:
    """Landmark kernel machine behind a linear one that passes on only words worth a closer look."""

    sieve: np.ndarray        # weight of each subsequence
    passing: float           # words that weigh less are harmless
    place: np.ndarray        # row of each subsequence in landmarks
    landmarks: np.ndarray    # subsequence weights, one column a landmark
    weights: np.ndarray      # one a landmark, and the bias
    levels: np.ndarray       # distances from which on words are counted
    usual: np.ndarray        # share of a clean document's words at each level
    border: float = np.inf   # documents with more surprising counts are toxic

    def surprise(self, sizes: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """How unlikely a clean document of each size has so many words at some level, as a log likelihood ratio."""
        expected = np.maximum(sizes, 1)[:, None] * self.usual
        more = np.maximum(hits, expected)
        return (more * np.log(more / expected) - more + expected).max(axis=1, initial=0.0)

    def closeness(self, words: list[str]) -> np.ndarray:
        """Gaussian kernel of each word with each landmark."""
        return np.exp(SHARPNESS * (weigh(words, self.landmarks, self.place) - 1))

    def decide(self, words: list[str]) -> np.ndarray:
        out = np.full(len(words), -1.0)
        if len(near := np.flatnonzero(weigh(words, self.sieve) > self.passing)):
            out[near] = self.closeness([words[i] for i in near]) @ self.weights[:-1] + self.weights[-1]
        return out

    def margins(self, raw: list[str]) -> np.ndarray:
        """Signed distance of each token from the border; long tokens count by their worst part."""
        parts, owner = [], []
        for i, token in enumerate(raw):
            word = plain(token)
            for at in range(0, max(len(word) - LONGEST // 2, 1), LONGEST // 2):
                parts.append(word[at:at + LONGEST])
                owner.append(i)
        out = np.full(len(raw), -1.0)
        if parts:
            out[:] = -np.inf
            np.maximum.at(out, owner, self.decide(parts))
        return out


def support_vectors(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Linear machine with squared hinge loss, both classes weighing the same."""
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    x, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)

    def loss(w: np.ndarray) -> float:
        return float(weight @ np.maximum(1 - y * (x @ w), 0) ** 2 + ridge * w @ w)

    best = loss(w)
    for _ in range(50):
        inside = y * (x @ w) < 1
        part = x[inside] * weight[inside, None]
        step, size = np.linalg.solve(part.T @ x[inside] + ridge * np.eye(x.shape[1]), part.T @ y[inside]) - w, 1.0
        while size > 1e-3 and loss(w + size * step) >= best:
            size /= 2
        if size <= 1e-3:
            break
        w = w + size * step
        best = loss(w)
    return w


def without_copies(documents: list[set[str]]) -> list[int]:
    """Places of the documents that do not share half of a small word sketch with an earlier one."""
    seen, kept = defaultdict(list), []
    for place, words in enumerate(documents):
        sketch = sorted(words, key=lambda w: crc32(w.encode()))[:8]
        near = Counter(i for w in sketch for i in seen[w])
        if not near or max(near.values()) * 2 < len(sketch):
            for w in sketch:
                seen[w].append(place)
            kept.append(place)
    return kept


def fragments(word: str) -> set[str]:
    """A short word itself; the four- and five-letter pieces of a longer one."""
    return {word[i:i + n] for n in (4, 5) for i in range(max(len(word) - n + 1, 1))} if len(word) > 4 else {word}


def witnesses(toxic: list[set[str]], clean: dict[str, int], share: float) -> list[str]:
    """Words of toxic documents that stand for the label.

    ``clean`` has the number of clean documents with each word; ``share`` is
    the share of toxic documents. A telling fragment is LIFT times as frequent
    in toxic documents, and in so many of them that chance does not explain
    it. The words take turns by fragment, the most telling fragment first.
    """
    # Common words would make all documents look like copies, so only the others are sketched.
    rare = [{w for w in words if len(w) > 2 and w not in clean} for words in toxic]
    left = [toxic[i] for i in without_copies(rare)]
    spread, often, usual = Counter(), Counter(), Counter()
    for words in left:
        own = Counter(f for w in words for f in fragments(w))
        spread.update(own.keys())
        often.update(own)
    for word, n in clean.items():
        for f in fragments(word):
            if f in spread:
                usual[f] += n
    ratio = sum(clean.values()) / max(sum(map(len, left)), 1)
    asked = [f for f, n in spread.items() if n >= 3]
    enough = math.log(100 * max(len(asked), 1)) / -math.log(min(max(share, 0.01), 0.5))
    telling = {f: lift for f in asked if spread[f] >= enough and (lift := often[f] * ratio / (usual[f] + 1)) >= LIFT}
    families = defaultdict(list)
    for word in sorted(set().union(*toxic)):
        if own := [f for f in fragments(word) if f in telling]:
            families[max(own, key=lambda f: (telling[f], f))].append(word)
    turns = [(i, -telling[f], w) for f, words in families.items() for i, w in enumerate(words)]
    return [w for _, _, w in sorted(turns)]


def with_insertions(words: list[str], random: np.random.Generator) -> list[str]:
    """The words, and each longer one with a letter inserted at every inner place."""
    letters = [chr(c) for c in random.integers(97, 123, sum(map(len, words)) + 1)]
    return list(dict.fromkeys([*words, *(w[:i] + letters.pop() + w[i:] for w in words if len(w) > 4 for i in range(1, len(w)))]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", sample_rows: int = 5000, landmarks: int = 200) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled documents, drawn by a hash of the id.

    Rows with a null label or id are not used. Without examples of both kinds
    the model finds nothing toxic.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.select(F.col(id_column).alias("labelled"), (F.col(label_column) == 1).alias("toxic")).dropna().distinct()
              .orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(sample_rows))
    checking = F.xxhash64("labelled", F.lit("check")) % 4 == 0 if chosen.filter("toxic").count() >= FEW else F.lit(False)
    rows = docs.select(F.col(id_column).alias("labelled"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), "labelled").select("text", "toxic", checking.alias("checking"))

    def sentence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = [sorted({w for t in tokens(x or "") if (w := plain(t)[:LONGEST])}) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], ["toxic", "words"])

    found = rows.filter("not checking").mapInArrow(sentence_words, "toxic boolean, words array<string>")
    # Arrow columns take a fraction of the memory that rows would on the driver.
    toxic = [set(x) for x in found.filter("toxic").select("words").toArrow().column(0).to_pylist()]
    counts = found.filter("not toxic").select(F.explode("words").alias("word")).groupBy("word").count().toArrow()
    clean = dict(sorted(zip(counts.column(0).to_pylist(), counts.column(1).to_pylist(), strict=True)))
    share = rows.filter("not checking").agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    model = train(toxic, clean, share, landmarks)
    if len(model.levels):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, sizes, hits in counted(batches, shared.value, "text"):
                columns = [batch.column("toxic"), batch.column("checking"), pa.array(sizes), pa.array(hits.tolist(), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["toxic", "checking", "size", "hits"])

        seen = rows.mapInArrow(count, "toxic boolean, checking boolean, size long, hits array<long>").toArrow()
        label, checking, sizes = (seen.column(i).to_numpy() for i in range(3))
        calibrate(model, label.astype(bool), checking.astype(bool), sizes, np.array(seen.column(3).to_pylist()).reshape(len(sizes), -1))
    return model


def calibrate(model: ToxicityModel, toxic: np.ndarray, checking: np.ndarray, sizes: np.ndarray, hits: np.ndarray) -> None:
    """Set the usual counts and the border with the fewest errors on rows kept for checking."""
    if not (toxic & checking).any() or not (~toxic & checking).any():
        checking = np.ones(len(toxic), bool)
    toxic, sizes, hits = toxic[checking], sizes[checking], hits[checking]
    model.usual = (hits[~toxic].sum(axis=0) + 1) / (sizes[~toxic].sum() + 1)
    score = model.surprise(sizes, hits)
    order = np.argsort(score, kind="stable")
    score, toxic = score[order], toxic[order]
    errors = np.cumsum(toxic)[:-1] + (~toxic).sum() - np.cumsum(~toxic)[:-1]
    gaps = np.diff(score)
    if (gaps > 0).any():
        # Of the borders with the fewest errors, the one in the widest gap.
        best = np.lexsort((-gaps, np.where(gaps > 0, errors, len(score) + 1)))[0]
        model.border = float(score[best] + score[best + 1]) / 2


def train(toxic: list[set[str]], counts: dict[str, int], share: float, landmarks: int = 200) -> ToxicityModel:
    """Train on the words of toxic documents and all words of clean ones; the border is still open."""
    positive = witnesses(toxic, counts, share)
    # Clean words with a telling fragment are examples too: they bring insults with a harmless use nearer to the border than others.
    clean = list(counts)
    if not positive or not clean:
        empty = np.zeros(CODES ** 3, np.float32)
        return ToxicityModel(empty, np.inf, empty.astype(np.int64), np.zeros((1, 1), np.float32), np.array([0.0, -1.0]),
                             np.zeros(0), np.zeros(0))
    random = np.random.default_rng(0)
    negative = [clean[i] for i in random.permutation(len(clean))[:3000]]
    # The most telling words, and some of all the others.
    examples = positive[:EXAMPLES] + positive[EXAMPLES::max(1, len(positive) // EXAMPLES)]
    known = with_insertions(examples, random)
    for _ in range(TURNS):
        # The landmarks are known toxic words and the clean words hardest to tell from them.
        chosen = [positive[i] for i in np.linspace(0, len(positive) - 1, min(len(positive), landmarks * 2 // 3)).astype(int)]
        chosen += negative[-(landmarks - len(chosen)):]
        columns, place = features(chosen)
        labels = np.r_[np.ones(len(known)), -np.ones(len(negative))]
        words = known + negative
        # Linear machine on the landmarks' span: cheap, and loose enough to pass every known word.
        linear = support_vectors(weigh(words, columns, place).astype(np.float64), labels)
        sieve = (columns @ linear[:-1]).astype(np.float32)[place]
        passing = float(np.quantile(weigh(known, sieve), 0.002)) - 0.1
        model = ToxicityModel(sieve, passing, place, columns, np.zeros(len(chosen) + 1), LEVELS, LEVELS)
        values, vectors = np.linalg.eigh(model.closeness(chosen).astype(np.float64))
        good = values > 1e-5 * values[-1]
        project = vectors[:, good] / np.sqrt(values[good])
        w = support_vectors(model.closeness(words) @ project, labels, RIDGE)
        model.weights = np.r_[project @ w[:-1], w[-1]]
        score = model.decide(clean)
        negative = list(dict.fromkeys(negative + [clean[i] for i in np.argsort(score)[-1500:] if score[i] > -0.9]))
    model.levels = LEVELS * max(float(np.median(model.decide(positive))), 0.1)
    return model


def counted(batches: Iterator[pa.RecordBatch], model: ToxicityModel, text_column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with each text's number of different words, and of those at each level."""
    known = {}
    for batch in pieces(batches, text_column):
        own = [tokens(x or "") for x in batch.column(text_column).to_pylist()]
        if new := list(set().union(*own).difference(known)):
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set().union(*own))
            known.update(zip(new, model.margins(new).tolist(), strict=True))
        sizes = np.array([len(x) for x in own], np.int64)
        hits = np.zeros((len(own), len(model.levels)), np.int64)
        for i, x in enumerate(own):
            margins = np.fromiter(map(known.__getitem__, x), float, len(x))
            hits[i] = (margins[:, None] > model.levels).sum(axis=0)
        yield batch, sizes, hits


def score_documents(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text",
                    keep: bool = False) -> DataFrame:
    """Add score, from 0 to 1; 0.5 and more is toxic.

    Returns doc_id and score, or with ``keep`` the columns of ``docs`` without
    the rejected rows. Null and empty texts score as harmless. Repeated rows
    score alike. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # a few MB, whatever the input

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, sizes, hits in counted(batches, model, text_column):
            score = 1 / (1 + np.exp(-np.clip(model.surprise(sizes, hits) - model.border, -30, 30)))
            if keep:
                yield batch.filter(pa.array(score < 0.5))
            else:
                yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(score)], ["doc_id", "score"])

    if keep:
        return docs.mapInArrow(run, docs.schema)
    return docs.select(F.col(id_column).cast("long").alias(id_column), text_column).mapInArrow(run, "doc_id long, score double")
