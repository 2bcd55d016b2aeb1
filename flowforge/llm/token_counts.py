"""Exact token counts at every prefix of a text, for a byte-level merge vocabulary."""

from __future__ import annotations

import json
import re
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.llm.storage import map_texts

CACHED_CHUNKS = 700_000
CACHED_PAIRS = 1_000_000
SPACES = re.compile(r"\s\s")
# Letters, then marks other than the quote: one word each, the first with the space before it.
LETTERS_MARKS = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)").fullmatch
# Endings that a text writes apart, quote included, and whose start alone is no ending.
CONTRACTIONS = {"'re", "'ve", "'ll"}


def _byte_letters() -> dict[str, int]:
    """The printable letter by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PrefixCounter:
    """Counts tokens at every prefix by dynamic programming.

    The last token of a prefix is the one token that ends there and stays
    apart from the last token of what comes before it; the prefix has one
    token more than that shorter prefix. So one pass over a text counts
    all its prefixes. An automaton of all tokens names those that end at
    each byte.
    """

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            made = json.load(file)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {to_bytes(t): i for t, i in made["model"]["vocab"].items() if all(c in letters for c in t)}
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(made["model"]["merges"]):
            left, right = to_bytes(left), to_bytes(right)
            pair = self.ids[left], self.ids[right]
            self.ranks[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self.special = [t["content"] for t in made["added_tokens"]]
        self._compile()

    def _compile(self) -> None:
        from ahocorasick import Automaton
        from tokenizers.pre_tokenizers import ByteLevel
        self.ending = Automaton()
        for token, i in self.ids.items():
            self.ending.add_word(token.decode("latin-1"), (len(token), i))
        self.ending.make_automaton()
        self.words = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.chunks: dict[str, bytes] = {}
        self.marks: dict[str, list[int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("ending", "words", "split", "chunks", "marks", "pairs")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._compile()

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one end of a token while it is being merged, each with the rank at which it is merged on."""
        stages, until = [], float("inf")
        while True:
            stages.append((token, until))
            if token not in self.parts:
                return stages
            until = self.parts[token][2]
            token = self.parts[token][side]

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the end of ``left`` with the start of ``right`` before both are complete.

        Of equal ranks the leftmost pair is merged first.
        """
        apart = not any((rank := self.ranks.get((a, b))) is not None and rank < end_a and rank <= end_b
                        for a, end_a in self._edge(left, 1) for b, end_b in self._edge(right, 0))
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = apart
        return apart

    def word(self, word: bytes) -> list[int]:
        """Token counts of the word's prefixes of 1, 2, ... bytes."""
        pairs, found = self.pairs, -1
        last, counts = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for at, (length, token) in self.ending.iter(word.decode("latin-1")):
            if at == found:
                continue
            start = at + 1 - length
            apart = not start or pairs.get((last[start], token))
            if apart or apart is None and self._apart(last[start], token):
                last[at + 1] = token
                counts[at + 1] = counts[start] + 1
                found = at
        return counts[1:]

    def _cut(self, text: str) -> np.ndarray:
        """Counts at every byte of a text without special tokens, from its words."""
        counts: list[int] = []
        total = before = 0
        previous = ""
        for _, (start, end) in self.words(text):
            word = text[start:end]
            own = self.word(word.encode())
            counts.extend([total + n for n in own] if total else own)
            if word in CONTRACTIONS:
                counts[-2] = total + 2  # cut short, it is a quote and a letter
            elif previous.isspace() and word[0].isspace():
                # White space at the end of a prefix is one word, also where more text moves its last character on.
                joined = self.word((previous + word[0]).encode())[-1]
                counts[len(counts) - len(own) + len(word[0].encode()) - 1] = before + joined
            before, total, previous = total, total + own[-1], word
        return np.array(counts, "<i4")

    def _chunk(self, chunk: str) -> bytes:
        """Counts at every byte of a space and the text up to the next one."""
        simple = LETTERS_MARKS(chunk)
        if not simple:
            return self._cut(" " + chunk).tobytes()
        letters, marks = simple.groups()
        counts = self.word(b" " + letters.encode())
        if marks:
            own = self.marks.get(marks)
            if own is None:
                own = self.word(marks.encode())
                if len(marks) < 4:
                    self.marks[marks] = own
            total = counts[-1]
            counts += [total + n for n in own]
        return array("i", counts).tobytes()

    def _plain(self, text: str) -> np.ndarray:
        """Counts at every byte of a text without special tokens.

        A single space always starts a word, so the text from space to space is counted once and remembered.
        """
        if SPACES.search(text):
            return self._cut(text)
        first, *chunks = text.split(" ")
        known = self.chunks
        missing = set(chunks).difference(known)
        if len(known) + len(missing) > CACHED_CHUNKS:
            known.clear()
            missing = set(chunks)
        for chunk in missing:
            known[chunk] = self._chunk(chunk)
        parts = [self._cut(first).tobytes(), *map(known.__getitem__, chunks)]
        counts = np.frombuffer(b"".join(parts), "<i4")
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        totals = np.where(lengths > 0, counts[np.maximum(np.cumsum(lengths) - 1, 0)] if len(counts) else 0, 0)
        return counts + np.repeat(np.cumsum(totals) - totals, lengths).astype(np.int32)

    def prefixes(self, text: str | None) -> np.ndarray:
        """Token counts of the text's prefixes of 1, 2, ... UTF-8 bytes; they hold where a character ends.

        A special token inside the text counts as one, as soon as it is complete.
        """
        if not text:
            return np.empty(0, np.int32)
        if not any(s in text for s in self.special):
            return self._plain(text)
        rows, total, parts = [], 0, self.split(text)
        for plain, special in zip(parts[::2], [*parts[1::2], ""]):
            counts = self._plain(plain + special)
            if special:
                alone = self._plain(plain)
                counts[:len(alone)] = alone
                counts[-1] = (alone[-1] if len(alone) else 0) + 1
            rows.append(counts + total)
            total = rows[-1][-1] if len(counts) else total
        return np.concatenate(rows)


def _ends(text: str | None) -> np.ndarray:
    """Positions of the last byte of each character."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    return np.flatnonzero(np.append((data[1:] & 0xC0) != 0x80, True)) if len(data) else np.empty(0, np.int64)


def _answers(counter: PrefixCounter, limit: int, texts: list) -> list[pa.Array]:
    total, fits = [], []
    for text in texts:
        counts = counter.prefixes(text)
        total.append(int(counts[-1]) if len(counts) else 0)
        if total[-1] <= limit:
            fits.append(len(text or ""))
        else:
            within = np.flatnonzero(counts[_ends(text)] <= limit)
            fits.append(int(within[-1]) + 1 if len(within) else 0)
    return [pa.array(total, pa.int64()), pa.array(fits, pa.int64())]


def token_counts(docs: DataFrame, counter: PrefixCounter, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, fitting_chars`` per row.

    ``fitting_chars`` is the length of the longest prefix with at most
    ``limit`` tokens, read from the prefix counts. Missing and empty texts count 0.
    """
    key = F.struct(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    made = map_texts(docs, key, text_col, partial(_answers, counter, limit), "n_tokens bigint, fitting_chars bigint",
                     as_text=True)
    return made.select(F.col("doc_id.id").alias("doc_id"), "doc_id.n_bytes", "n_tokens",
                       (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def prefix_counts(docs: DataFrame, counter: PrefixCounter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, prefix_tokens``: element i is the token count of the first i characters (from 1).

    With it stored, a budget or cut question is a lookup: no text is encoded again.
    """
    def table(texts: list) -> list[pa.Array]:
        return [pa.array([counter.prefixes(t)[_ends(t)] for t in texts], pa.list_(pa.int32()))]

    return map_texts(docs, id_col, text_col, table, "prefix_tokens array<int>", as_text=True)
