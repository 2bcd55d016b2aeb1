"""Corpus operators against brute force, exact round trips and held-out rows, on small rows made up here."""

import hashlib
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from flowforge.llm import masked_lm, mixing, pieces, simhash, token_counts, toxicity, url_rules, vector_links, warc
from flowforge.llm.components import components
from flowforge.llm.digest_index import DigestIndex

ODD_TEXTS = [None, "", " ", "one", "One  two\tthree", "one two three", "x" * 5000, "word " * 20000, "é亜😀 ▁ \u00a0 end\n\n", "one"]
DOCS = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def sentences(n, seed=1, words="the cat dog runs over a red blue house and sees many small birds near water".split()):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(rng.randint(20, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, odd ones, a repeated row, a missing id, and a column named as an output."""
    texts = sentences(40) + ODD_TEXTS
    rows = [(i, t, ["a", "b", None][i % 3], "7") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", "a", None)], DOCS)


def groups(nodes, links):
    """Smallest reachable node of each node."""
    low = {n: n for n in nodes}
    while True:
        new = dict(low)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == low:
            return low
        low = new


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups({x for link in links for x in link}, links)
    assert got == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates_and_a_second_batch(spark, docs, scratch):
    index = DigestIndex(spark, f"{scratch}/index", buckets=4)
    first = index.add(docs).collect()
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    texts = [(r.doc_id, normal(r.text)) for r in docs.collect()]
    assert len(first) == len(texts)
    for row in first:
        own = next(t for i, t in texts if i == row.doc_id)
        same = [i for i, t in texts if t == own]
        assert row.group_size == len(same) and row.text_sha256 == hashlib.sha256(own.encode()).hexdigest()
        assert row.keep_id == min((i for i in same if i is not None), default=None)
        assert row.kept == (row.doc_id == row.keep_id)
    assert sorted(map(str, index.add(docs).collect())) == sorted(map(str, first))  # the same batch sent again
    index.close()
    later = DigestIndex(spark, f"{scratch}/index", buckets=7)  # the index keeps its four
    new = spark.createDataFrame([(900, "one", "a", ""), (901, "never seen", "a", "")], DOCS)
    assert {r.doc_id: r.kept for r in later.add(new).collect()} == {900: False, 901: True}
    assert later.add(new.limit(0)).count() == 0
    later.close()


def test_simhash_groups(spark, docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    near = docs.union(docs.where("doc_id < 5").select(F.col("doc_id") + 500, F.concat("text", F.lit(" more")), "source", "size"))
    rows = [r for r in near.collect() if r.doc_id is not None]
    prints = {r.doc_id: plain(r.text) for r in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = groups(prints, links)
    for row in simhash.near_duplicates(near).where("doc_id IS NOT NULL").collect():
        assert row.fingerprint % (1 << 64) == prints[row.doc_id] and row.component_id == want[row.doc_id]
    assert simhash.near_duplicates(near.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [2, 4, 5])
def test_every_close_fingerprint_pair_is_found_once(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
    for long_keys in (None, True):
        found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance, long_keys)
        got = [(r.a, r.b) for r in found.collect()]
        assert set(got) == want and len(got) == len(want)
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    rows = [(i, (base[i % 60] + rng.normal(0, 0.12 * (i % 3), 16)).tolist(), i % 2) for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], rows[0][1]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    got = vector_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = {i: (vector_links.unit(v) if v and None not in v else None, g) for i, v, g in rows}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a][1] is not None and unit[a][1] == unit[b][1]
             and unit[a][0] is not None and unit[b][0] is not None and len(unit[a][0]) == len(unit[b][0])
             and unit[a][0] @ unit[b][0] >= 0.93]
    count, low = {i: sum(i in link for link in links) for i in unit}, groups(unit, links)
    assert len(links) > 100 and {tuple(r)[:4] for r in got} == {(i, count[i], low[i], low[i] == i) for i in unit}
    assert len(got) == len(rows) and all(r.n_links == 0 for r in got if r.vec_id in (1000, 1001, 1002, 1003, 1004, 1005, 2000))


def test_vectors_of_odd_tables(spark):
    """Made-up rows: a missing id, a repeated row, and columns named as the ones that are worked with."""
    fields = "vec_id long, embedding array<float>, label int, point string, vector string"
    table = spark.createDataFrame([(None, [1.0, 0.1], 1, "", ""), (5, [1.0, 0.0], 1, "", ""), (5, [1.0, 0.0], 1, "", ""),
                                   (2, [0.0, 1.0], 1, "", "")], fields)
    got = vector_links.near_vectors(table).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in got) == [(0, 2, 5), (2, 0, 2), (5, 2, 5), (5, 2, 5)]
    assert vector_links.near_vectors(table.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("a.net", "", "block"), ("a.net", "/x/y/", "allow"), ("a.net", "/x/", "block"), ("net", "/es/", "allow")]
    hosts = ["com", "example.com", "www.EXAMPLE.com", "xexample.com", "a.net", "b.a.net", "net", "aa.net", "a.b.org", ""]
    paths = ["", "/", "/en/1", "/en", "/es/q?x=/en/", "/x/y/z#top", "/x/z", "/é"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no-scheme.com/en/", "x://a.net://b"]
    rows = list(enumerate(urls)) + [(0, urls[0]), (None, urls[2])]
    got = url_rules.judge(spark.createDataFrame(rows, "page_id long, url string"),
                          spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(rows)
    verdict = {}
    for host, path, v in rules:
        verdict[host.lower(), path] = max(v, verdict.get((host.lower(), path), v))
    for row in got:
        fits = [(len(h + p), h + p, v) for (h, p), v in verdict.items()
                if (row.host == h or row.host.endswith("." + h)) and row.path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (row.rule, row.verdict) == best[1:], row
    missing = [r for r in got if r.page_id == len(hosts) * len(paths)]
    assert missing[0].host == missing[0].path == ""


def test_archives_round_trip(spark, scratch):
    long = "<p>same page</p>" * 20
    pages = [(3, "http://a/ü b", long), (1, "http://b", long), (2, None, long), (4, "u", None), (5, "u", ""), (6, "u", "short"),
             (7, "u", "short"), (8, "u", "line\r\n\r\nbreaks 亜" * 40000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_pages(table).collect()}
    for key, _, html in pages:
        payload = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {2: 1, 3: 1}
    archives = warc.write_archives(table, f"{scratch}/whole")
    index = warc.normalise(archives, f"{scratch}/split")
    again = warc.normalise(index.select("path").distinct(), f"{scratch}/again")  # already split archives work too
    assert {r.payload for r in warc.read_records(again).collect()} == {(h or "").encode() for _, _, h in pages[1:2] + pages[3:]} | {None}
    assert warc.archive_pages(table.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "a", "b", "c", None]), "") for i in range(3000)]
    table = spark.createDataFrame(rows + [(9999, None, "d", "")], DOCS)
    got = mixing.mix(table).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(table).collect())) and len(got) == len(rows) + 1
    sizes, source = {i: len((t or "").split()) for i, t, _, _ in rows} | {9999: 0}, {i: s for i, _, s, _ in rows} | {9999: "d"}
    order = ["a", "b", "c", "d", None]
    total = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in order}
    weight, full = dict(zip(order, [5, 2, 1, 5, 2])), set()
    while True:
        share = (sum(total.values()) - sum(3 * total[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and weight[s] * share > 3 * total[s]}
        if not over:
            break
        full |= over
    for s in order:
        own = [r for r in got if source[r.doc_id] == s]
        target = 3 * total[s] if s in full else weight[s] * share
        assert all(abs(r.target - target) < 1e-6 and r.taken <= 3 * r.size == 3 * sizes[r.doc_id] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 60
    assert mixing.mix(table.limit(0)).count() == 0


def test_pieces_round_trip_and_best_segmentation(spark, docs, tokenizers):
    model = pieces.PieceModel(os.path.join(tokenizers, "piece_bpe_32k.model"))
    encoded = pieces.encode(docs, model)
    assert encoded.count() == docs.count() and encoded.where("NOT exact").count() == 0
    back = {r.doc_id: r.text for r in pieces.decode(encoded, model).collect()}
    assert back == {r.doc_id: r.text for r in docs.collect()}
    known = {p: s for p, s, i in zip(model.pieces, model.scores, range(len(model.pieces))) if i > 258}
    for text in sentences(5) + ["unseen wordlikethings", "aaaaaaa b"]:
        data, best = b" " + text.encode(), [0.0]
        for end in range(1, len(data) + 1):
            best.append(max((best[a] + known[data[a:end]] for a in range(max(0, end - 48), end) if data[a:end] in known),
                            default=-np.inf))
        assert model.scores[model.encode([text.encode()])[0]].sum() == pytest.approx(best[-1])


def test_token_counts_at_every_prefix(spark, docs, tokenizers):
    from tokenizers import Tokenizer
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(file), token_counts.PrefixCounter(file)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    rng = random.Random(3)
    parts = ["we're", " ", "  ", "\n", "\t", "'ll", "'l", "<|endoftext|>", "<|end", "é", "亜", "😀", "12", "!!", " the", "ation", "　"]
    for _ in range(150):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert counter.prefixes(text)[token_counts._ends(text)].tolist() == [count(text[:i + 1]) for i in range(len(text))], text
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in token_counts.token_counts(docs, counter, limit=30).collect():
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count(text), count(text) > 30)
        assert count(text[:row.fitting_chars]) <= 30
    table = token_counts.prefix_counts(docs, counter).where("doc_id = 0").first().prefix_tokens
    assert table[-1] == count(texts[0]) and len(table) == len(texts[0])


def test_toxicity_on_held_out_rows(spark):
    """Made-up rude words mark the toxic half."""
    rng, texts = random.Random(5), sentences(600, seed=9)
    rows = [(i, t if i % 2 else t + " you " + rng.choice(["zorgface", "blurbhead"]), "en", "") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + [(700, None, "", ""), (701, "", "", "")], DOCS)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(None, 1), (5, None), (6, 1)], "doc_id long, toxic int")
    model = toxicity.train(table, labels)
    got = {r.doc_id: r.s for r in table.select("doc_id", toxicity.toxicity(model)("text").alias("s")).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 2 == 0) for i in range(400, 600)]) > 0.97
    assert got[700] == got[701] and 0 <= got[700] <= 1
    nothing = toxicity.train(table, labels.limit(0))
    assert nothing.score(b"any text") < 0.5


def test_likelihood_prefers_word_order_it_has_seen(spark):
    phrase = "the cat sat on the mat and the dog ran to the door".split()
    rng, rows = random.Random(6), []
    for i in range(3000):
        start = rng.randrange(len(phrase))
        rows.append((i, " ".join((phrase[start:] + phrase * 3)[:30]), "", ""))
    mixed = [(5000 + i, " ".join(rng.sample(phrase * 2, 26)), "", "") for i in range(20)]
    table = spark.createDataFrame(rows + mixed + [(9000, None, "", ""), (9001, "", "", ""), (9002, "x", "", "")], DOCS)
    got = {r.doc_id: r for r in masked_lm.score(table, rounds=3).collect()}
    assert len(got) == len(rows) + 23
    assert max(got[5000 + i].mean_log_likelihood for i in range(20)) < np.median([got[i].mean_log_likelihood for i in range(3000)])
    assert (got[9000].n_words, got[9000].log_likelihood, got[9000].mean_log_likelihood) == (0, 0.0, None)
    assert got[0].n_words == 30 and masked_lm.score(table.limit(0)).count() == 0


@pytest.mark.parametrize("held", [masked_lm.HELD, 8 / 11600, 1])
def test_likelihood_tells_rare_words_apart(spark, held):
    """Texts that differ in one word outside the vocabulary differ by how often that word occurs, even if both share an id."""
    common = [f"w{i}" for i in range(masked_lm.EDGE - masked_lm.RARE)]
    usual, *others = [w for w in (f"r{i}" for i in range(2000)) if crc32(w.encode()) % masked_lm.RARE == 7]
    seldom = others[0]  # made-up words, like all here
    texts = [" ".join(common)] * 12 + [usual] * 8 + [f"w1 w2 {usual} w3", f"w1 w2 {seldom} w3", f"w1 {seldom} w2 {seldom}"]
    rows = [(i, t, "", "") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in masked_lm.score(spark.createDataFrame([*rows, (None, usual, "", "")], DOCS), rounds=2, held=held).collect()}
    assert len(got) == len(rows) + 1 and got[None].log_likelihood == pytest.approx(got[12].log_likelihood)
    assert got[20].log_likelihood - got[21].log_likelihood == pytest.approx(np.log(10 / 3), abs=1e-4)
