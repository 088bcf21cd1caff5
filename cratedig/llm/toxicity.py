"""Toxicity scores by a convolutional classifier over hashed word embeddings.

A word's vector is the sum of two rows of a table, found by hashes of the word and of its first
letters, so forms of a word share what is learned. Filters over one, two and three words in a row
are max-pooled over the text: one insult counts in a text of any length. A logistic output gives
the score. A word starts from how much more often toxic documents have it than others, so that few
examples are enough where a language has few. The network is trained here with numpy, on at most ``SAMPLE`` labelled documents of at
most ``LONGEST`` words; scoring reads every text as a whole.

Languages differ in how clear their insults are, so each has a threshold of its own, chosen on
documents left out of the training. The language is told by the letters of the text. Scores are
shifted so that the threshold is ``CUT`` for all of them.

A null or empty text has the score of a text without known words. Labels that are null are not used.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE, LONGEST, CUT = 10_000, 2_000, 0.3
SIZE, FILTERS, WIDTHS, STEM, SEEN_IN = 8, 4, (1, 2, 3), 4, 3
DOUBT, LEAN = 30, 0.3  # documents of the usual share of toxic ones added to a word's own, and the weight of its log odds
REMEMBERED = 400_000
WORDS = re.compile(r"\w+")
#: Unknown words between two texts, so that no filter sees both.
GAP = np.zeros((WIDTHS[-1], 2), np.int32)
#: Letters that tell German, French and Spanish; texts with none of them count as English.
LETTERS = ("äöüß", "éèêàçù", "ñóáí")


def language(text: str) -> int:
    """1, 2 or 3 for the group of ``LETTERS`` that a text has most of, 0 if it has none."""
    counts = [0, *(sum(map(text.count, letters + letters.upper())) for letters in LETTERS)]
    return counts.index(max(counts))


def stem(word: str) -> str:
    return f"{word[:STEM]}*"


class Network:
    """Embedding table, filters and output weights. Row 0 of the table stands for unknown words."""

    def __init__(self, known: np.ndarray, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.rows = {h: i + 1 for i, h in enumerate(known.tolist())}
        self.table = draw.normal(0, 0.1, (len(known) + 1, SIZE)).astype(np.float32)
        self.table[0] = 0
        self.filters = [draw.normal(0, 0.4, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.out = draw.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        self.base = np.float32(-2)
        self.shifts = np.zeros(len(LETTERS) + 1)
        self.responses, self.known = None, {}
        self.stems = np.zeros(len(self.table), np.int64)  # the row of each known word's stem

    def fit(self, docs: list[np.ndarray], toxic: np.ndarray, updates: int = 500, batch: int = 64, rate: float = 0.05) -> None:
        """Train on documents given as rows (word, stem) by AdaGrad on the log loss.

        Only the places that win the max-pooling have a gradient, so an update touches few words.
        """
        draw, squares = np.random.default_rng(5), {}

        def step(name: str, value: np.ndarray, slope: np.ndarray, at=...) -> None:
            seen = squares.setdefault(name, np.full(value.shape, 1e-3, np.float32))
            seen[at] += slope**2
            value[at] -= rate * slope / np.sqrt(seen[at])

        for pair in docs:
            self.stems[pair[:, 0]] = pair[:, 1]
        self.stems[0] = 0
        self.table[:, 0] = LEAN * self.log_odds(docs, toxic)
        for _ in range(-(-updates * batch // max(1, len(docs)))):
            for ids in np.array_split(draw.permutation(len(docs)), -(-len(docs) // batch)):
                rows = np.concatenate([x for i in ids for x in (docs[i], GAP)])
                ends = np.cumsum([len(docs[i]) + len(GAP) for i in ids])
                words = self.table[rows[:, 0]] + self.table[rows[:, 1]]
                found = self.found(words @ self.by_place())
                wins = np.stack([start + found[start:end].argmax(axis=0) for start, end in zip(np.r_[0, ends[:-1]], ends, strict=True)])
                pooled = np.maximum(np.take_along_axis(found, wins, axis=0) + self.bias, 0)
                error = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.base, -30, 30))) - toxic[ids]
                back = error[:, None] * self.out * (pooled > 0) / len(ids)
                slopes, touched, pushes = [np.zeros_like(f) for f in self.filters], [], []
                for k, width in enumerate(WIDTHS):
                    own = slice(k * FILTERS, (k + 1) * FILTERS)
                    for j in range(width):
                        at, part = np.minimum(wins[:, own] + j, len(rows) - 1), slice(j * SIZE, (j + 1) * SIZE)
                        slopes[k][part] = np.einsum("bf,bfs->sf", back[:, own], words[at])
                        push = (back[:, own, None] * self.filters[k][part].T).reshape(-1, SIZE)
                        touched += [rows[at, 0].ravel(), rows[at, 1].ravel()]
                        pushes += [push, push]
                at, place = np.unique(np.concatenate(touched), return_inverse=True)
                total = np.zeros((len(at), SIZE), np.float32)
                np.add.at(total, place, np.concatenate(pushes))
                step("table", self.table, total[at > 0], at[at > 0])
                for k, slope in enumerate(slopes):
                    step(f"filters{k}", self.filters[k], slope)
                step("bias", self.bias, back.sum(axis=0))
                step("out", self.out, error @ pooled / len(ids))
                self.base -= np.float32(rate * error.mean())

    def log_odds(self, docs: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
        """How far the odds of a toxic document rise with each row of the table, as logarithms; 0 for unknown words."""
        if not 0 < toxic.sum() < len(docs):  # one kind only tells nothing
            return np.zeros(len(self.table))
        usual = toxic.mean(dtype=np.float64)
        clean, hits = (np.full(len(self.table), DOUBT * share) for share in (1 - usual, usual))
        for pair, label in zip(docs, toxic, strict=True):
            (hits if label else clean)[np.unique(pair)] += 1
        odds = np.log(hits / clean) - np.log(usual / (1 - usual))
        odds[0] = 0
        return odds

    def by_place(self) -> np.ndarray:
        """The filters side by side, one block for each place in a filter's window."""
        return np.concatenate([f[j * SIZE : (j + 1) * SIZE] for f, w in zip(self.filters, WIDTHS, strict=True) for j in range(w)], axis=1)

    @staticmethod
    def found(each: np.ndarray) -> np.ndarray:
        """Responses of all filters at each word, from those of their places."""
        found, at = np.zeros((len(each), FILTERS * len(WIDTHS)), np.float32), 0
        for k, width in enumerate(WIDTHS):
            for j in range(width):
                found[: len(each) - j, k * FILTERS : (k + 1) * FILTERS] += each[j:, at : at + FILTERS]
                at += FILTERS
        return found

    def logits(self, docs: list[np.ndarray], stretch: int = 50_000) -> np.ndarray:
        """Raw outputs of documents given as one row for each word: its own, or its stem's if it is unknown.

        A filter's response is a sum over its words, so the table is multiplied with the filters
        once. Long documents are taken in overlapping stretches.
        """
        if self.responses is None:
            self.responses = (self.table + self.table[self.stems]) @ self.by_place()
        pooled, held, owners, size = np.zeros((len(docs), len(self.bias)), np.float32), [], [], 0

        def pool() -> None:
            rows = np.concatenate(held)
            found = self.found(self.responses[rows])
            starts = np.r_[0, np.cumsum([len(x) for x in held])[1:-1:2]]
            np.maximum.at(pooled, owners, np.maximum(np.maximum.reduceat(found, starts) + self.bias, 0))

        for i, rows in enumerate(docs):
            for start in range(0, max(1, len(rows)), stretch):
                held += [rows[start : start + stretch + WIDTHS[-1] - 1], GAP[:, 0]]
                owners.append(i)
                size += len(held[-2]) + len(GAP)
                if size >= stretch:
                    pool()
                    held, owners, size = [], [], 0
        if held:
            pool()
        return pooled @ self.out + self.base

    def calibrate(self, logits: np.ndarray, toxic: np.ndarray, languages: np.ndarray) -> None:
        """Choose for each language the threshold of highest F1, where it has enough of both kinds."""

        def threshold(x: np.ndarray, y: np.ndarray) -> float:
            order = np.argsort(-x)
            x, hits = x[order], np.cumsum(y[order])
            f1 = 2 * hits / (np.arange(1, len(x) + 1) + y.sum())
            best = int(f1.argmax())
            return float((x[best] + x[min(best + 1, len(x) - 1)]) / 2)

        enough = lambda y: min(y.sum(), len(y) - y.sum()) >= 15
        common = threshold(logits, toxic) if enough(toxic) else float(np.log(CUT / (1 - CUT)))
        for k in range(len(self.shifts)):
            own = languages == k
            self.shifts[k] = threshold(logits[own], toxic[own]) if enough(toxic[own]) else common

    def scores(self, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1 of whole texts."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        docs = []
        for text in texts:
            words = WORDS.findall(text.lower())
            for word in [w for w in words if w not in known]:
                known[word] = self.rows.get(xxhash.xxh3_64_intdigest(word)) or self.rows.get(xxhash.xxh3_64_intdigest(stem(word)), 0)
            docs.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        margin = self.logits(docs) - self.shifts[[language(t) for t in texts]] + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def held_out(doc_id):
    """Whether a document's labels are kept for measuring: crc32 of its id as text, modulo 4, is 2."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit a network to a bounded sample of the labelled documents that aren't held out."""

    def hashed(batches):
        for batch in batches:
            rows = {"toxic": [], "language": [], "words": [], "stems": []}
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = WORDS.findall(text.lower())
                if len(words) <= LONGEST:
                    values = toxic, language(text), [*map(xxhash.xxh3_64_intdigest, words)], [xxhash.xxh3_64_intdigest(stem(w)) for w in words]
                    for column, value in zip(rows.values(), values, strict=True):
                        column.append(value)
            for name in ("words", "stems"):
                rows[name] = pa.array([np.array(x, np.uint64).tobytes() for x in rows[name]], pa.binary())
            yield pa.RecordBatch.from_pydict(rows | {k: pa.array(rows[k], pa.int32()) for k in ("toxic", "language")})

    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE)
    texts = docs.select("doc_id", "text").where("text is not null")
    sample = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text")  # at most SAMPLE rows
    rows = sample.mapInArrow(hashed, "toxic int, language int, words binary, stems binary").toArrow()
    rows = rows.sort_by([("words", "ascending")])
    pairs = [np.stack([np.frombuffer(x.as_buffer(), np.uint64) for x in both], axis=1) for both in zip(rows["words"], rows["stems"], strict=True)]
    toxic, languages = rows["toxic"].to_numpy().astype(np.float32), rows["language"].to_numpy()
    seen, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *(np.unique(x) for x in pairs)]), return_counts=True)
    network = Network(seen[counts >= SEEN_IN])
    known = seen[counts >= SEEN_IN]

    def found(x: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, x), len(known) - 1)
        return np.where(known[at] == x, at + 1, 0)

    if len(known):
        pairs = [found(x) for x in pairs]
        aside = np.arange(len(pairs)) % 5 == 4
        network.fit([x for x, a in zip(pairs, aside, strict=True) if not a], toxic[~aside])
        network.calibrate(network.logits([np.where(x[:, 0] > 0, x[:, 0], x[:, 1]) for x, a in zip(pairs, aside, strict=True) if a]), toxic[aside], languages[aside])
    return network


def score_documents(docs: DataFrame, labels: DataFrame, at_once: int = 128) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of ``CUT`` on) of each document."""
    network = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def scored(batches):
        for batch in batches:
            texts = batch.column(1)
            parts = [network.value.scores(texts.slice(i, at_once).to_pylist()) for i in range(0, len(texts), at_once)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*parts, []]), pa.float64())], names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    scores = texts.mapInArrow(scored, "doc_id long, score double")
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted to be toxic."""
    network = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    @F.pandas_udf("double")
    def score(texts):
        parts = [network.value.scores([*texts.iloc[i : i + 128]]) for i in range(0, len(texts), 128)]
        return texts.iloc[:0].astype(float) if not parts else type(texts)(np.concatenate(parts))

    return docs.where(score(F.coalesce("text", F.lit(""))) < CUT)
