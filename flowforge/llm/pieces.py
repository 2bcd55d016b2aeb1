"""Encode texts to subword pieces by the most probable segmentation, and decode them exactly."""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowforge.llm.storage import map_texts

MARKER = "▁"  # how model files write a space
CACHED_CHUNKS = 600_000
CHUNK = re.compile(rb" +[^ ]*")


class DoubleArray:
    """A byte trie in two arrays: child ``c`` of ``state`` is ``base[state] + c`` if ``check`` there names ``state``."""

    def __init__(self, words: list[bytes]):
        nodes: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for value, word in enumerate(words):
            at = 0
            for byte in word:
                if byte not in nodes[at]:
                    nodes[at][byte] = len(nodes)
                    nodes.append({})
                at = nodes[at][byte]
            if word:
                ends[at] = value
        size = len(nodes) * 2 + 1024
        base, check, value = (np.full(size, fill, np.int32) for fill in (0, -1, -1))
        taken = np.zeros(size, bool)
        taken[:256], check[0], place, free = True, 0, {0: 0}, 256
        for node, children in enumerate(nodes):  # parents come before their children
            if not children:
                continue
            if free + 4096 > len(taken):
                base, check, value = (np.append(x, np.full(size, fill, np.int32))
                                      for x, fill in ((base, 0), (check, -1), (value, -1)))
                taken = np.append(taken, np.zeros(size, bool))
            marks = np.array(sorted(children))
            start = self._room(taken, free, marks - marks[0]) - marks[0]
            state = place[node]
            base[state], taken[start + marks], check[start + marks] = start, True, state
            for c, child in children.items():
                place[child] = start + c
                value[start + c] = ends.get(child, -1)
            while taken[free]:
                free += 1
        self.base, self.check, self.value = (np.append(x, np.full(256, fill, np.int32))
                                             for x, fill in ((base, 0), (check, -1), (value, -1)))

    @staticmethod
    def _room(taken: np.ndarray, free: int, gaps: np.ndarray) -> int:
        """The first free cell from ``free`` on that has free cells at all ``gaps`` after it."""
        if len(gaps) == 1:
            return free
        while True:
            cells = np.flatnonzero(~taken[free:free + 2048]) + free
            fits = cells[~taken[np.minimum(cells[:, None] + gaps, len(taken) - 1)].any(axis=1)]
            if len(fits):
                return int(fits[0])
            free += 2048


class PieceModel:
    """Pieces with log scores, read from a model file.

    Files of merge models hold ranks, not probabilities; ``rank_scores`` turns a rank into the log
    of its share under Zipf's law. Otherwise the file's scores are used.
    """

    def __init__(self, model_file: str, rank_scores: bool = True):
        from sentencepiece import SentencePieceProcessor
        source = SentencePieceProcessor(model_file=model_file)
        ids = range(source.get_piece_size())
        self.pieces = [source.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
        self.byte_ids = np.zeros(256, np.int32)
        for i in ids:
            if source.is_byte(i):
                self.byte_ids[int(self.pieces[i][3:5], 16)] = i
                self.pieces[i] = bytes([int(self.pieces[i][3:5], 16)])
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self.pieces[i] = b""
        scores = np.array([source.get_score(i) for i in ids])
        self.scores = -np.log(2 - np.minimum(scores, 0)) - np.log(np.log(len(ids))) if rank_scores else scores
        self.scores = np.append(self.scores, 0.0)
        self.unknown = self.scores.min() - 10
        self.trie = DoubleArray([b"" if source.is_byte(i) else p for i, p in enumerate(self.pieces)])
        self.longest = max(map(len, self.pieces))
        self.cache: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}}

    def _edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece that matches at a character: its start, length, id and score.

        A character that is no piece itself can be spelled in bytes: the
        first byte costs more than any piece, the others nothing.
        """
        lead = (data & 0xC0) != 0x80
        at = np.flatnonzero(lead)
        width = np.diff(np.append(at, len(data))).astype(np.int32)
        state, alone = np.zeros(len(at), np.int32), np.zeros(len(data), bool)
        found, starts, widths = [], at, width
        for length in range(1, self.longest + 1):
            inside = at + length <= ends[at]
            at, state, width = at[inside], state[inside], width[inside]
            step = self.trie.base[state] + data[at + length - 1]
            hit = self.trie.check[step] == state
            at, state, width = at[hit], step[hit], width[hit]
            if not len(at):
                break
            ids = self.trie.value[state]
            whole = ids >= 0
            found.append((at[whole], np.full(whole.sum(), length), ids[whole], self.scores[ids[whole]]))
            alone[at[whole & (width == length)]] = True
        spelled = np.repeat(~alone[starts], widths)
        at = np.flatnonzero(spelled)
        found.append((at, np.ones(len(at), np.int64), self.byte_ids[data[at]], np.where(lead[at], self.unknown, 0.0)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def segment(self, chunks: list[bytes]) -> list[bytes]:
        """The most probable pieces of each chunk, as the bytes of 32-bit ids; all chunks advance together."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        data = np.frombuffer(b"".join(chunks), np.uint8)
        begin = np.cumsum(lengths) - lengths
        origin, ends = np.repeat(begin, lengths), np.repeat(begin + lengths, lengths)
        start, length, ids, scores = self._edges(data, ends)
        # Positions count one more than bytes in each chunk, so that ends have a place of their own.
        shift = np.repeat(np.arange(len(chunks)), lengths)
        best = np.full(len(data) + len(chunks), -np.inf)
        back, via = np.zeros(len(best), np.int64), np.zeros(len(best), np.int32)
        first = begin + np.arange(len(chunks))
        best[first] = 0
        group = (start - origin[start]) * (self.longest + 1) + length
        order = np.argsort(group, kind="stable")
        start, length, ids, scores, group = (x[order] for x in (start, length, ids, scores, group))
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        source = start + shift[start]
        target = source + length
        for low, high in zip(cuts[:-1], cuts[1:]):  # one edge per chunk at most
            total, to = best[source[low:high]] + scores[low:high], target[low:high]
            better = np.flatnonzero(total > best[to])
            to = to[better]
            best[to], back[to], via[to] = total[better], source[low:high][better], ids[low:high][better]
        position, who, steps = first + lengths, np.arange(len(chunks)), []
        while len(who):
            going = position > first[who]
            position, who = position[going], who[going]
            steps.append((who, via[position]))
            position = back[position]
        owner, made = (np.concatenate(x)[::-1] for x in zip(*steps))
        order = np.argsort(owner, kind="stable")
        made = made[order].astype("<i4").tobytes()
        stops = (4 * np.cumsum(np.bincount(owner, minlength=len(chunks)))).tolist()
        return [made[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray | None]:
        """Piece ids of each text. No piece has a space after another character, so chunks from space to space are
        segmented apart, each distinct one once."""
        # A chunk goes without its first space; the text's own start counts as one.
        split = [None if t is None else [] if not t else t.split(b" ") if b"  " not in t and t[:1] != b" "
                 else [c[1:] for c in CHUNK.findall(b" " + t)] for t in texts]
        distinct = set().union(*filter(None, split))
        missing = [c for c in distinct if c not in self.cache]
        if len(self.cache) + len(missing) > CACHED_CHUNKS:
            self.cache.clear()
            missing = list(distinct)
        self.cache.update(zip(missing, self.segment([b" " + c for c in missing]) if missing else []))
        return [None if s is None else np.frombuffer(b"".join(map(self.cache.__getitem__, s)), "<i4") for s in split]

    def decode(self, ids: np.ndarray | None) -> bytes | None:
        """The text of the pieces, without the space that encoding put in front."""
        return None if ids is None else b"".join(map(self.pieces.__getitem__, ids))[1:]


def _lists(rows: list[np.ndarray | None]) -> pa.Array:
    sizes = np.fromiter((0 if r is None else len(r) for r in rows), np.int64, len(rows))
    offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32),
                       mask=np.append([r is None for r in rows], False))
    values = np.concatenate([r for r in rows if r is not None] or [np.empty(0, np.int32)])
    return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))


def _encode(model: PieceModel, texts: list) -> list[pa.Array]:
    rows = model.encode(texts)
    same = [t is None or model.decode(r.tolist()) == t for t, r in zip(texts, rows)]
    return [_lists(rows), pa.array(same, pa.bool_())]


def _decode(model: PieceModel, ids: list) -> list[pa.Array]:
    return [pa.array([model.decode(row) for row in ids], pa.binary()).cast(pa.string())]


def encode(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, pieces, exact`` per row: the piece ids of the whole text, and whether they decode to it again.

    A missing text has missing pieces, an empty one an empty list.
    """
    return map_texts(docs, id_col, text_col, partial(_encode, model), "pieces array<int>, exact boolean")


def decode(encoded: DataFrame, model: PieceModel, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """``doc_id, text`` per row of piece ids; missing ids give a missing text."""
    return map_texts(encoded, id_col, pieces_col, partial(_decode, model), "text string")
