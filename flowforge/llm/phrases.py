"""Collocations: phrases that occur far more often than their parts would by chance."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforge.llm.storage import stored
from flowforge.session import ship_package

CHUNK = 2 << 20  # bytes of text counted at a time
COUNTERS = 1 << 17  # counters that one summary holds, by choice of the number of summaries; its task gets their counts at once
MERGING_TASKS = 10_000  # at most
MERGED = 1 << 21  # n-grams gathered before they are merged into a summary
FILTER_BITS = 27
TOTALS = 400_000  # phrases whose counts a task adds up before it hands them on
PIECE_END, TEXT_END = b"\n", b"\r"
# A-Z to a-z, piece ends to one byte, tabs to spaces.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + PIECE_END * 10 + b" ")


class _Ids(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return np.flatnonzero(new)


class Words:
    """The words of some texts: their ids, the language each belongs to, and how many are left in the piece."""

    def __init__(self, texts: list[tuple[int, bytes]]):
        data = f" {TEXT_END.decode()} ".encode().join(text.replace(PIECE_END, b" \n ") for _, text in texts)
        self.tokens = data.split(b" ")
        numbers = _Ids({b"": 0, PIECE_END: 1, TEXT_END: 2})
        ids = np.fromiter(map(numbers.__getitem__, self.tokens), np.int64, len(self.tokens))
        self.vocabulary = list(numbers)
        self.at = np.flatnonzero(ids > 2)
        self.ids = ids[self.at]
        piece = np.cumsum((ids == 1) | (ids == 2))[self.at]
        ends = np.append(np.flatnonzero(np.diff(piece)) + 1, len(piece)) if len(piece) else np.zeros(0, np.int64)
        self.left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(piece))
        self.language = np.array([number for number, _ in texts], np.int64)[np.cumsum(ids == 2)[self.at]]

    def hashes(self, languages: list[str], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``longest`` words: a 64-bit hash of the phrase from each word on, and whether it lies within a piece."""
        word = np.array([xxhash.xxh64_intdigest(w) for w in self.vocabulary], np.uint64)[self.ids]
        value = np.array([xxhash.xxh64_intdigest(name.encode()) for name in languages] or [0], np.uint64)[self.language]
        for n in range(longest):
            value = value[:len(word) - n] if n else value
            value = (value ^ word[n:]) * np.uint64(0x9E3779B97F4A7C15)
            value = value ^ (value >> np.uint64(32))
            yield value, self.left[:len(value)] > n

    def phrase(self, start: int, n: int) -> bytes:
        return b" ".join([self.tokens[i] for i in self.at[start:start + n]])


def _chunks(batches: Iterator[pa.RecordBatch], bound: int = CHUNK) -> Iterator[tuple[list[str], Words]]:
    """Batches of ``lang, text`` as bounded numbers of words; a long text is cut at piece ends only."""
    languages, texts, size = _Ids(), [], 0

    def done() -> tuple[list[str], Words]:
        return list(languages), Words(texts)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            rest = (text.as_py() or b"").translate(PLAIN)
            while rest:
                cut = rest.find(PIECE_END, bound) + 1 or len(rest)
                texts.append((languages[lang], rest[:cut]))
                rest, size = rest[cut:], size + cut
                if size >= bound:
                    yield done()
                    languages, texts, size = _Ids(), [], 0
    if texts:
        yield done()


class Summary:
    """A Misra-Gries summary: no count is too low by more than ``error``.

    When more than ``capacity`` counters are in use, all are lowered until that many remain. That takes ``capacity + 1`` from the counted
    mass for each unit of error, so with a capacity above mass / ``threshold`` the error stays below
    the threshold. A lowering that would reach it is not done, whatever the mass was thought to be.
    """

    def __init__(self, capacity: int, threshold: int):
        self.capacity, self.threshold, self.error = capacity, threshold, 0
        self.grams, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((grams, counts))
        if sum(len(g) for g, _ in self.waiting) >= MERGED:
            self.merge()

    def merge(self) -> None:
        grams, counts = (np.concatenate(parts) for parts in zip((self.grams, self.counts), *self.waiting))
        self.waiting = []
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        first = _starts(grams)
        self.grams, self.counts = grams[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(first) > self.capacity:
            excess = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.error + excess < self.threshold:
                kept = self.counts > excess
                self.grams, self.counts, self.error = self.grams[kept], self.counts[kept] - excess, self.error + excess

    def survivors(self) -> np.ndarray:
        """Every n-gram that may have occurred ``threshold`` times."""
        self.merge()
        return self.grams[self.counts + self.error >= self.threshold]


def _count_hashes(part_bits: int, longest: int):
    """Per chunk and hash partition, the n-grams (the next 32 bits of their hash) and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, words in _chunks(batches):
            found = np.concatenate([value[inside] for value, inside in words.hashes(languages, longest)])
            found >>= np.uint64(32 - part_bits)
            found.sort()
            first = _starts(found)
            counts = np.diff(first, append=len(found)).astype(np.uint32)
            found = found[first]
            parts, starts = np.unique(found >> np.uint64(32), return_index=True)
            ends = [*starts[1:].tolist(), len(found)]
            grams = found.astype(np.uint32)
            pieces = [slice(a, b) for a, b in zip(starts.tolist(), ends)]
            for i in range(0, len(parts), 64):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts[i:i + 64].astype(np.int32)), pa.array([grams[p].tobytes() for p in pieces[i:i + 64]], pa.binary()),
                     pa.array([counts[p].tobytes() for p in pieces[i:i + 64]], pa.binary())], ["part", "grams", "counts"])
    return run


def _summarise(capacity: int, threshold: int, slot_bits: int):
    """Merge the counts of each hash partition, which arrive together, and mark its survivors in its part of the filter."""
    def marked(part: int, summary: Summary) -> pa.RecordBatch:
        slots = np.zeros(1 << slot_bits, bool)
        slots[summary.survivors() >> np.uint32(32 - slot_bits)] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(slots).tobytes()])], ["part", "slots"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, summary = None, None
        for batch in batches:
            for part, grams, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if part != now:
                    if summary:
                        yield marked(now, summary)
                    now, summary = part, Summary(capacity, threshold)
                summary.add(np.frombuffer(grams.as_py(), np.uint32), np.frombuffer(counts.as_py(), np.uint32).astype(np.int64))
        if summary:
            yield marked(now, summary)
    return run


def _count_phrases(slots, filter_bits: int, longest: int):
    """The exact counts of all phrases in the filter, added up over a task's chunks; the empty phrase counts all words."""
    def batch(totals: Counter) -> pa.RecordBatch:
        langs, phrases, lengths = zip(*totals)
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()), pa.array(lengths, pa.int32()),
             pa.array(totals.values(), pa.int64())], ["lang", "phrase", "words", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, totals = np.frombuffer(slots.value, np.uint8), Counter()
        for languages, words in _chunks(batches):
            rows: list[tuple[int, bytes, int, int]] = [
                (lang, b"", 0, int(n)) for lang, n in enumerate(np.bincount(words.language, minlength=len(languages)))]
            # Equal phrases get equal numbers: a phrase is its first words' number and its last word.
            size = len(words.vocabulary)
            number, alive = words.language * size + words.ids, np.ones(len(words.ids), bool)
            for n, (value, inside) in enumerate(words.hashes(languages, longest), 1):
                slot = value >> np.uint64(64 - filter_bits)
                marked = marks[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7))).astype(np.uint8) & 1
                # A frequent phrase has frequent first and last words, so only phrases of such can count.
                rest = alive[1:len(value) + 1] if n > 1 else True
                alive = alive[:len(value)] & rest & inside & (marked == 1)
                at = np.flatnonzero(alive)
                if n == 1:
                    counts = np.bincount(number[at], minlength=1)
                    rows += [(i // size, words.vocabulary[i % size], 1, int(counts[i])) for i in np.flatnonzero(counts).tolist()]
                    continue
                pairs = number[at] * size + words.ids[at + n - 1]
                _, first, same, counts = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                number = np.zeros(len(value), np.int64)
                number[at] = same
                rows += [(int(words.language[i]), words.phrase(i, n), n, int(c)) for i, c in zip(at[first], counts)]
            for lang, phrase, length, count in rows:
                totals[languages[lang], phrase, length] += count
            if len(totals) >= TOTALS:
                yield batch(totals)
                totals = Counter()
        if totals:
            yield batch(totals)
    return run


def _partial_counts(texts: DataFrame, slots: bytes, filter_bits: int, longest: int) -> DataFrame:
    """``lang, phrase, words, n``: counts of the phrases in the filter, as each task has added them up.

    Most tasks meet most frequent phrases. There is one task for each core whatever the size of the input, so the counts
    to merge grow with the phrases and not with phrases times input files.
    """
    context = texts.sparkSession.sparkContext
    return texts.coalesce(context.defaultParallelism).mapInArrow(
        _count_phrases(context.broadcast(slots), filter_bits, longest), "lang string, phrase binary, words int, n long")


def frequent_phrases(docs: DataFrame, threshold: int = 100, longest: int = 5, filter_bits: int = FILTER_BITS,
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, words, n``: exact counts of all phrases of up to ``longest`` words that occur ``threshold`` times in their language.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; phrases lie within a piece and overlap. A missing
    language is ``und``. The empty phrase, of 0 words, has the number of all words of the language. Missing and empty texts add nothing.

    A first pass counts hashed n-grams into one Misra-Gries summary per hash partition, large enough that every frequent one
    survives. The survivors are marked in a bit table of 2 ** ``filter_bits`` bits, the only thing that is sent to all tasks. The second
    pass counts what it lets through exactly, by the phrases themselves.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    mass = longest * size / 2  # a word takes two bytes at least, with the space after it
    part_bits = min(filter_bits - 3, max(6, ceil(log2(max(1, mass / threshold / COUNTERS)))))
    capacity = ceil(mass / threshold / (1 << part_bits)) + 1
    counted = texts.mapInArrow(_count_hashes(part_bits, longest), "part int, grams binary, counts binary")
    marked = (counted.repartition(min(1 << part_bits, MERGING_TASKS), "part").sortWithinPartitions("part")
              .mapInArrow(_summarise(capacity, threshold, filter_bits - part_bits), "part int, slots binary"))
    table = np.zeros((1 << part_bits, 1 << (filter_bits - part_bits - 3)), np.uint8)
    for row in marked.collect():
        table[row.part] = np.frombuffer(row.slots, np.uint8)
    exact = _partial_counts(texts, table.tobytes(), filter_bits, longest)
    return (exact.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= threshold))


def _part(start, n) -> F.Column:
    return F.array_join(F.slice("split", start, n), " ")


def collocations(docs: DataFrame, threshold: int = 100, longest: int = 5, top: int = 2000, covered: int = 100,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of 2 to ``longest`` words.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do, ``n`` how many words the language has. The score is
    floor(1000 * a * n / (l * r)), a thousand times the ratio of occurrences to those expected by chance; of all ways to cut
    the phrase in two the one with the lowest score counts, the first of equals. A phrase is left out if it lies within
    a longer one that occurs ``covered`` percent as often. Phrases rank by score, then ``a``, then by their bytes.
    """
    counts = stored(frequent_phrases(docs, threshold, longest, text_col=text_col, lang_col=lang_col), "frequent-phrases")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("split"))
    parts = counts.where("words > 0").select("lang", "phrase", "n")
    sides = [parts.toDF("lang", side, count) for side, count in (("left", "l"), ("right", "r"))]
    totals = counts.where("words = 0").select("lang", "n")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"),
                    _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
            .join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"]).join(totals, "lang"))
    # Whole decimals, since the products pass 64 bits; the remainder is taken off first so that the division is exact.
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    over, under = (whole("a") * 1000).cast("decimal(19,0)") * whole("n"), whole("l") * whole("r")
    cuts = cuts.withColumn("over", over).withColumn("under", under)
    score = ((F.col("over") - F.col("over") % F.col("under")) / F.col("under")).cast("long")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    within = (phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
              .groupBy("lang", _part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(within, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
