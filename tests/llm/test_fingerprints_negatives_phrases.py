"""Fingerprints, hard negatives and collocations against brute force, on small rows made up here."""

import random
import re
from collections import Counter, defaultdict
from math import floor, isfinite

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from flowforge.llm import fingerprints, hard_negatives, phrases
from flowforge.session import ship_package

TEXTS = [None, "", " \t\n", "one", "One", "one two", "two one", "a b a b a b", "a  b\ta b\na b", "x" * 5000, "word " * 70000,
         "é 亜 😀 é", "the cat saw the dog", "the cat saw the dog"]


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    terms = Counter(zip(words, [*words[1:], None]))
    print_ = 0
    for seed in (0, 1):
        votes = np.zeros(64, np.int64)
        for term, weight in terms.items():
            value = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
            for word in term:
                value = value if word is None else xxhash.xxh64_intdigest(word.encode(), value)
            votes += [weight if value >> bit & 1 else -weight for bit in range(64)]
        print_ = print_ << 64 | sum(1 << bit for bit in range(64) if votes[bit] > 0)
    return f"{print_:032x}"


def test_fingerprints_count_votes(spark):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "one", "y"), (3, "one", "z")],
                                  "doc_id long, text string, high string")
    rows = fingerprints.fingerprints(table, ["doc_id"]).select("doc_id", fingerprints.hexadecimal().alias("print")).collect()
    got = {r.doc_id: r["print"] for r in rows}
    assert len(rows) == len(TEXTS) + 1
    assert got == {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)} | {None: plain_fingerprint("one")}
    assert fingerprints.fingerprints(table.limit(0), ["doc_id"]).count() == 0
    assert "Python" not in fingerprints.fingerprints(table, ["doc_id"])._jdf.queryExecution().toString()


@pytest.mark.parametrize("radius, equal", [(0, 1), (3, 1), (4, 2), (7, 2)])
def test_all_fingerprints_within_a_radius(spark, radius, equal):
    rng = random.Random(radius)
    centres = [rng.getrandbits(128) for _ in range(15)] + [0]
    values = [c ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 6))) for c in centres for _ in range(12)]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    halves = [(signed(v >> 64), signed(v & (1 << 64) - 1)) for v in values]
    near = lambda a, b: (a ^ b).bit_count() <= radius
    table = spark.createDataFrame(halves + halves[:9], "high long, low long")
    pairs = fingerprints.within_radius(table, radius, equal)
    got = [frozenset([(r.high, r.low), (r.other_high, r.other_low)]) for r in pairs.collect()]
    want = {frozenset([x, y]) for a, x in zip(values, halves) for b, y in zip(values, halves) if a != b and near(a, b)}
    assert set(got) == want and len(got) == len(want)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    every = values + values[:9]
    counts = {(r.high, r.low): r.n_near for r in fingerprints.count_near(table, radius).collect()}
    assert counts == {h: sum(near(v, w) for w in every) - 1 for v, h in zip(values, halves)}
    assert fingerprints.count_near(table.limit(0), radius).count() == 0


def negatives_by_brute_force(rows, anchor):
    """Every score of every anchor, sorted."""
    found = set()
    for name, label, vector in rows:
        if not anchor(name):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if len(v) == len(vector))
        best = [(-s, i) for s, i, other in scored if other == label and i != name][:5]
        for score, positive in best:
            fit = [(-s, i) for s, i, other in scored if other != label and 80 * score <= -100 * s <= 100 * score][:5]
            found |= {(name, positive, rank, i, score, s) for rank, (s, i) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("size, spread, blocks", [(1, 3, (8192, 512)), (3, 2, (50, 4)), (24, 0.1, (8192, 512)), (24, 0.1, (70, 7))])
def test_hard_negatives(spark, monkeypatch, size, spread, blocks):
    """Few distinct values make many ties; small blocks make anchors meet their rows in several tasks."""
    monkeypatch.setattr(hard_negatives, "CANDIDATES", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[1])
    rng = np.random.default_rng(size)
    values = rng.integers(-2, 3, (300, size)) / 256 if spread > 1 else rng.normal(0.03, spread, (300, size))
    rows = [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(values)]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [0.0] * size, [1.0] * (size + 1), [0.5] * (size + 1)]
    rows += [(1000 + 10 * i, v, i % 2) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (None, rows[0][1], 1), rows[0]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, row string")
    got = hard_negatives.mine(hard_negatives.usable_vectors(table), F.col("id") % 10 == 0).collect()
    usable = {i: (i, l, [floor(256 * x) for x in v]) for i, v, l in rows
              if None not in (i, l) and v and all(x is not None and isfinite(x) for x in v)}
    want = negatives_by_brute_force(list(usable.values()), lambda i: i % 10 == 0)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_hard_negatives_of_large_numbers_and_of_nothing(spark):
    rows = [(i, [float(i % 7) * 4e8, 1e9 + i, -3.0], i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = hard_negatives.usable_vectors(table, scale=1)
    want = negatives_by_brute_force([(i, l, [int(x) for x in v]) for i, v, l in rows], lambda i: i < 9)
    assert {tuple(r) for r in hard_negatives.mine(usable, F.col("id") < 9).collect()} == want
    assert max(r[4] for r in want) > 1 << 60  # doubles would round these
    assert hard_negatives.mine(usable, F.col("id") < 0).count() == 0
    assert hard_negatives.mine(usable.limit(0), F.col("id") < 9).count() == 0


def collocations_by_brute_force(rows, threshold, top, covered):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, 6):
                counts[lang].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    result = set()
    for lang, all_counts in counts.items():
        frequent = {p: a for p, a in all_counts.items() if a >= threshold}
        ranked = []
        for phrase, a in frequent.items():
            holds = lambda other: any(other[i:i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))
            if len(phrase) == 1 or any(len(o) > len(phrase) and 100 * b >= covered * a and holds(o) for o, b in frequent.items()):
                continue
            part = lambda k: (all_counts[phrase[:k]], all_counts[phrase[k:]])
            score, k = min((1000 * a * words[lang] // (part(k)[0] * part(k)[1]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), *part(k)))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return result


@pytest.mark.parametrize("chunk, covered", [(8 << 20, 100), (500, 80)])
def test_collocations(spark, monkeypatch, chunk, covered):
    """Small chunks cut a long text at piece ends."""
    monkeypatch.setattr(phrases._chunks, "__defaults__", (chunk,))
    rng = random.Random(8)
    idioms = ["as a matter of fact", "New York City", "by and by", "é 亜 Ä"]
    some = lambda: rng.choice(idioms) if rng.random() < 0.3 else rng.choice("abcdefgh") + rng.choice("xyz")
    text = lambda n: "".join(some() + rng.choice([" ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", "\x0b", "?"]) for _ in range(n))
    rows = [(text(rng.randint(1, 60)), rng.choice(["en", "de", None])) for _ in range(300)]
    rows += [(t, "en") for t in (None, "", "  ", "...", "z" * 3000)] + [(text(4000), "en"), rows[0], rows[0]]
    table = spark.createDataFrame([(t, lang, 1, 2) for t, lang in rows], "text string, lang string, n int, phrase int")
    got = phrases.collocations(table, threshold=5, top=50, covered=covered).collect()
    assert {tuple(r) for r in got} == collocations_by_brute_force(rows, 5, 50, covered) and len(got) > 60
    assert phrases.collocations(table.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    text = "a b " * 30000 + ". " + "c d. " * 40000
    row, = phrases.collocations(spark.createDataFrame([(text, "en")], "text string, lang string"), top=1).collect()
    assert row.score == 1000 * row.a * row.n // (row.l * row.r)


def test_summaries_keep_every_frequent_gram():
    """Counters run out many times, in any order of merging."""
    rng = np.random.default_rng(3)
    grams = np.concatenate([np.repeat(np.arange(50, dtype=np.uint32), 120), rng.integers(1000, 1 << 31, 60000).astype(np.uint32)])
    rng.shuffle(grams)
    summary = phrases.Summary(capacity=len(grams) // 100 + 1, threshold=100)
    for part in np.array_split(grams, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    kept = set(summary.survivors().tolist())
    assert kept >= set(range(50)) and 0 < summary.error < 100 and len(kept) < 700


def test_more_input_partitions_do_not_repeat_counts(spark):
    ship_package(spark)
    texts = spark.createDataFrame([("en", bytearray(b"a b c"))] * 200, "lang string, text binary").repartition(100)
    partial = phrases._partial_counts(texts, b"\xff" * 128, filter_bits=10, longest=3)
    counts = {r["phrase"].decode(): r["n"] for r in partial.groupBy("phrase").sum("n").toDF("phrase", "n").collect()}
    assert counts == {"": 600, "a": 200, "b": 200, "c": 200, "a b": 200, "b c": 200, "a b c": 200}
    assert partial.count() <= 7 * spark.sparkContext.defaultParallelism
