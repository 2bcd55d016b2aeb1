"""Score documents by the masked pseudo-likelihood of a small two-sided window network."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.llm.storage import map_texts, stored
from flowforge.session import ship_package

CLASSES = 32  # the vocabulary has CLASSES * CLASSES entries
RARE = 64  # of them shared by all rarer words, by hash
SIDE = 2  # words seen on either side
WIDTH = 16
BATCH = 8192  # words per update
COUNTED_WORDS = 400_000
HELD = 1e-6  # words at least this frequent are looked up in memory, rarer ones by a join
LARGEST = np.float32(60)  # its exponential is still finite
ONES = np.ones((CLASSES, 1), np.float32)
OFFSETS = [o for o in range(-SIDE, SIDE + 1) if o]
EDGE = CLASSES * CLASSES  # stands beyond both ends of a text
SHAPES = {"context": (len(OFFSETS), EDGE + 1, WIDTH), "bias": (WIDTH,), "class": (WIDTH, CLASSES),
          "class_bias": (CLASSES,), "word": (CLASSES, WIDTH, CLASSES), "word_bias": (CLASSES, CLASSES)}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    flush = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())],
                                               ["word", "n"])
    for batch in batches:
        for text in batch.column(0):
            counts.update((text.as_py() or b"").lower().split())
            if len(counts) >= COUNTED_WORDS:
                yield flush()
                counts.clear()
    yield flush()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each word occurs in all texts."""
    counts = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(_count_words, "word binary, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


class WordTable(dict):
    """Places of words in ``ids`` and ``logs``, the log of a word's share of its id's occurrences.

    A word that isn't held gets the place of its shared id, which has the log without
    the word's own count, and is listed in ``missed``.
    """

    def __init__(self, vocabulary: list[bytes], others: dict[bytes, int], shared: dict[int, int]):
        """``others``: counts of further words to hold. ``shared``: occurrences of all words outside the vocabulary by shared id."""
        super().__init__((word, i) for i, word in enumerate([*vocabulary, *others]))
        slots = np.array([crc32(word) % RARE for word in others], np.int64)
        totals = np.log([max(1, shared.get(slot, 0)) for slot in range(RARE)])
        self.ids = np.concatenate([np.arange(len(vocabulary)), EDGE - 1 - slots, np.arange(EDGE - RARE, EDGE)]).astype(np.int16)
        self.logs = np.concatenate([np.zeros(len(vocabulary)), np.log(np.array(list(others.values()), float)) - totals[slots],
                                    -totals[::-1]])
        self.missed: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.missed.append(word)
        return -1 - crc32(word) % RARE


def word_table(counts: DataFrame, held: float) -> tuple[WordTable, DataFrame]:
    """The vocabulary, which is the most frequent words, with all words that make up ``held`` of the
    occurrences or more; and ``word, log_count`` of the others. Words that occur once have a log of 0 and are left out."""
    top = {bytes(r.word): r.n for r in counts.orderBy(F.desc("n"), "word").limit(EDGE - RARE).collect()}
    shared = {r.slot: r.n for r in counts.groupBy((F.crc32("word") % RARE).alias("slot")).agg(F.sum("n").alias("n")).collect()}
    least = max(1, held * sum(shared.values()))
    for word, n in top.items():
        shared[crc32(word) % RARE] -= n
    often = {bytes(r.word): r.n for r in counts.where(F.col("n") >= least).collect()}
    table = WordTable(list(top), {word: n for word, n in often.items() if word not in top}, shared)
    return table, counts.where((F.col("n") < least) & (F.col("n") > 1)).select("word", F.log("n").alias("log_count"))


def _tokenize(table: WordTable, texts: list) -> list[pa.Array]:
    rows, logs, missed = [], [], []
    for text in texts:
        words = (text or b"").lower().split()
        table.missed = []
        at = np.fromiter(map(table.__getitem__, words), np.int32, len(words))
        rows.append(table.ids[at])
        logs.append(table.logs[at].sum())
        missed.append(list(Counter(table.missed).items()))
    return [pa.array(rows, pa.list_(pa.int16())), pa.array(logs, pa.float64()), pa.array(missed, pa.map_(pa.binary(), pa.int64()))]


class WindowNetwork:
    """Predicts a word from those around it: first its class, then the word within the class."""

    def __init__(self, weights: np.ndarray | None = None, seed: int = 3):
        size = sum(int(np.prod(s)) for s in SHAPES.values())
        if weights is None:
            weights = np.random.default_rng(seed).normal(0, 0.1, size)
        self.all = np.array(weights, np.float32)
        self.steps = np.full(size, 1e-3, np.float32)
        self.part = self._views(self.all)

    @staticmethod
    def _views(flat: np.ndarray) -> dict[str, np.ndarray]:
        cuts = np.cumsum([0, *(int(np.prod(s)) for s in SHAPES.values())])
        return {k: flat[a:b].reshape(s) for (k, s), a, b in zip(SHAPES.items(), cuts, cuts[1:])}

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        total = self.part["bias"] + self.part["context"][0][around[0]]
        for table, words in zip(self.part["context"][1:], around[1:]):
            total += table[words]
        return np.tanh(total)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        np.exp(np.minimum(x, LARGEST, out=x), out=x)
        x *= 1 / (x @ ONES)
        return x

    def _predict(self, around: np.ndarray, words: np.ndarray) -> tuple:
        """Hidden layer, class and word probabilities, and the rows of each class."""
        hidden = self._hidden(around)
        groups, inner = words // CLASSES, words % CLASSES
        order = np.argsort(groups, kind="stable")
        cuts = np.searchsorted(groups[order], np.arange(CLASSES + 1))
        classes = self._softmax(hidden @ self.part["class"] + self.part["class_bias"])
        sorted_hidden, within = hidden[order], np.empty((len(words), CLASSES), np.float32)
        for c in np.flatnonzero(np.diff(cuts)):
            low, high = cuts[c], cuts[c + 1]
            within[low:high] = sorted_hidden[low:high] @ self.part["word"][c] + self.part["word_bias"][c]
        return hidden, classes, self._softmax(within), groups, inner, order, cuts, sorted_hidden

    def log_probabilities(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        _, classes, within, groups, inner, order, *_ = self._predict(around, words)
        every = np.arange(len(words))
        result = np.log(classes[every, groups] + 1e-30)
        result[order] += np.log(within[every, inner[order]] + 1e-30)
        return result

    def learn(self, around: np.ndarray, words: np.ndarray, rate: float = 0.1) -> None:
        """One step along the gradient of the mean log-probability, at a rate of its own for each weight."""
        hidden, classes, within, groups, inner, order, cuts, sorted_hidden = self._predict(around, words)
        every, flat = np.arange(len(words)), np.zeros_like(self.all)
        slope = self._views(flat)
        classes[every, groups] -= 1
        within[every, inner[order]] -= 1
        slope["class"][:], slope["class_bias"][:] = hidden.T @ classes, classes.sum(axis=0)
        back, sorted_back = classes @ self.part["class"].T, np.empty_like(hidden)
        for c in np.flatnonzero(np.diff(cuts)):
            rows = slice(cuts[c], cuts[c + 1])
            slope["word"][c], slope["word_bias"][c] = sorted_hidden[rows].T @ within[rows], within[rows].sum(axis=0)
            sorted_back[rows] = within[rows] @ self.part["word"][c].T
        back[order] += sorted_back
        back *= 1 - hidden * hidden
        slope["bias"][:] = back.sum(axis=0)
        column = np.arange(WIDTH)
        for table, at in zip(slope["context"], around):
            table[:] = np.bincount((at[:, None] * WIDTH + column).ravel(), back.ravel(), table.size).reshape(table.shape)
        flat /= len(words)
        self.steps += flat * flat
        self.all -= rate * flat / np.sqrt(self.steps)


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The words around every word of the texts, and the words; texts don't see each other."""
    gap = np.full(SIDE, EDGE, np.int64)
    joined = np.concatenate([gap, *(x for t in texts for x in (t, gap))]).astype(np.int64)
    at = np.flatnonzero(joined != EDGE)
    return np.stack([joined[at + o] for o in OFFSETS]), joined[at]


def _rows(column: pa.Array) -> list[np.ndarray]:
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


def _groups(texts: list[np.ndarray], words: int = 8 * BATCH) -> Iterator[list[np.ndarray]]:
    """Texts in groups of about ``words`` words."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= words:
            yield group
            group, size = [], 0
    if size:
        yield group


def _train(start: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    network, seen, rng = WindowNetwork(start), 0, np.random.default_rng(5)
    for batch in batches:
        for group in _groups(_rows(batch.column(0))):
            around, words = windows(group)
            order = rng.permutation(len(words))
            for low in range(0, len(order), BATCH):
                some = order[low:low + BATCH]
                network.learn(around[:, some], words[some])
            seen += len(words)
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([network.all], pa.list_(pa.float32()))],
                                         ["seen", "weights"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, seen = 0.0, 0.0
    for batch in batches:
        for n, weights in zip(batch.column(0).to_pylist(), _rows(batch.column(1))):
            total, seen = total + n * weights.astype(np.float64), seen + n
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([(total / seen).astype(np.float32)],
                                                                     pa.list_(pa.float32()))], ["seen", "weights"])


def _mean_weights(trained: DataFrame, parts: int) -> np.ndarray | None:
    """The mean of all tasks' weights, merged in a tree of 32 at a time."""
    while parts > 1:
        parts = ceil(parts / 32)
        trained = trained.repartition(parts).mapInArrow(_average, trained.schema)
    rows = trained.collect()
    return np.array(rows[0]["weights"], np.float32) if rows else None


def tokens(docs: DataFrame, table: WordTable, rounds: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, words`` with word ids, the sum of the words' logs in ``table``, how often each word that
    it doesn't hold occurs, and the training round that reads the row."""
    made = map_texts(docs, id_col, text_col, partial(_tokenize, table), "words array<smallint>, logs double, missed map<binary,bigint>")
    return made.withColumn("round", F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.size("words")), F.lit(rounds)))


def train(tokenized: DataFrame, rounds: int) -> WindowNetwork:
    """Fit on every text once. In each round all tasks start from the same weights, learn from their own
    texts of that round, and the mean of their weights starts the next."""
    network = WindowNetwork()
    for number in range(rounds):
        part = tokenized.where(F.col("round") == number).select("words")
        trained = part.mapInArrow(partial(_train, network.all), "seen double, weights array<float>")
        mean = _mean_weights(trained, part.rdd.getNumPartitions())
        network = network if mean is None else WindowNetwork(mean)
    return network


def _score(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(weights)
    for batch in batches:
        texts = _rows(batch.column(1))
        sums = [np.zeros(0)]
        for group in _groups(texts):
            around, words = windows(group)
            each = np.concatenate([network.log_probabilities(around[:, i:i + BATCH], words[i:i + BATCH])
                                   for i in range(0, len(words), BATCH)])
            sums.append(each.astype(np.float64))
        each = np.append(0, np.cumsum(np.concatenate(sums)))
        ends = np.cumsum([0, *map(len, texts)])
        likelihood = np.diff(each[ends]) + batch.column(2).to_numpy()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(ends)), pa.array(likelihood), batch.column(3)],
                                         ["doc_id", "n_words", "likelihood", "row"])


def score(docs: DataFrame, rounds: int = 6, id_col: str = "doc_id", text_col: str = "text", held: float = HELD) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` for every row.

    The likelihood sums, over all words of the text, the log-probability of the word given
    those on both sides, under a network that is trained on all the texts. The network tells
    the ids of words; where rarer words share an id, each has its share of the id's occurrences
    in all texts, so every word has a probability of its own. The mean makes long and short
    texts comparable. Missing and empty texts have no words, a sum of 0 and no mean.

    Tasks hold the counts of words that make up ``held`` of all occurrences or more, at most 1 / ``held``
    words; those of the others are joined. The scores don't depend on it.
    """
    ship_package(docs.sparkSession)
    counts = stored(word_counts(docs, text_col), "lm-word-counts")
    table, others = word_table(counts, held)
    # Document ids may repeat or miss, row numbers not.
    made = stored(tokens(docs, table, rounds, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "lm-words")
    network = train(made, rounds)
    id_type = made.schema["doc_id"].dataType.simpleString()
    scored = made.select("doc_id", "words", "logs", "row").mapInArrow(
        partial(_score, network.all), f"doc_id {id_type}, n_words long, likelihood double, row long")
    joined = (made.select("row", F.explode("missed").alias("word", "times")).join(others, "word")
              .groupBy("row").agg(F.sum(F.col("times") * F.col("log_count")).alias("joined")))
    return (scored.join(joined, "row", "left")
            .select("doc_id", "n_words", (F.col("likelihood") + F.coalesce("joined", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.col("log_likelihood") / F.nullif(F.col("n_words"), F.lit(0))))
