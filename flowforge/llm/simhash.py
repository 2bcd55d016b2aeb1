"""Near-duplicate texts by SimHash fingerprints and a deletion-variant index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforge.llm.components import components
from flowforge.llm.storage import map_texts, stored

SEED = 42
CHUNK = 1 << 16  # shingles counted at a time


def _set_bits(hashes: list[int]) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, bit 0 first."""
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """The fingerprint of a text: a bit is set if more than half of its shingles' hashes have it set.

    Shingles are ``words`` words, A-Z lower-cased; a shorter text is one
    shingle, and one without words has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, CHUNK):
        part = tokens[start:start + CHUNK + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(part)]
        counts += _set_bits([digest(s, SEED) for s in shingles])
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a long) of every row's whole text."""
    return map_texts(docs, id_col, text_col,
                     lambda texts: [pa.array([fingerprint(t, words) for t in texts], pa.int64())],
                     "fingerprint bigint")


def _segments(distance: int) -> list[tuple[int, int]]:
    """Bit ranges so few that fingerprints within ``distance`` differ by at most one bit in one of them."""
    n = distance // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return list(zip(cuts, cuts[1:]))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _blocks(bits: list[int], n: int) -> list[int]:
    """Masks of ``n`` runs that together hold all ``bits``."""
    cuts = [len(bits) * i // n for i in range(n + 1)]
    return [sum(1 << b for b in bits[i:j]) for i, j in zip(cuts, cuts[1:])]


def linked_fingerprints(prints: DataFrame, distance: int = 4, long_keys: bool | None = None) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of distinct ``fingerprint`` values within ``distance`` bits, each once.

    Every fingerprint is indexed under each segment with each single bit left
    out. Two that differ by at most one bit in a segment share such a variant. The join
    compares the whole fingerprints and accepts a pair only at the first variant that it shares.

    A variant has about 64 / (distance / 2 + 1) bits, so strangers that share one grow with the table.
    ``long_keys`` adds a block to the key: of ``distance`` + 1 blocks cut from the other segments one is equal. That takes
    ``distance`` + 1 times the rows and gives the same pairs; by default it is done where
    a variant would otherwise hold more than a few strangers.
    """
    if long_keys is None:
        long_keys = prints.count() > 4 << (64 // (distance // 2 + 1))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    equal_in = lambda mask: differing.bitwiseAND(F.lit(_signed(mask))) == 0
    variants, once, earlier = [], F.lit(False), F.lit(True)
    for low, high in _segments(distance):
        segment = (1 << high) - (1 << low)
        blocks = _blocks([b for b in range(64) if not low <= b < high], distance + 1) if long_keys else [0]
        for bit in range(low, high):
            for number, block in enumerate(blocks):
                variants.append(F.struct(F.lit(bit).alias("bit"), F.lit(number).alias("block"),
                                         F.lit(_signed(segment & ~(1 << bit) | block)).alias("mask")))
        part = differing.bitwiseAND(F.lit(_signed(segment)))
        left_out = (part == F.expr("shiftleft(1L, bit)")) | ((part == 0) & (F.col("bit") == low))
        first_block = F.coalesce(*[F.when(equal_in(block), number) for number, block in enumerate(blocks)])
        once = once | (F.col("bit").between(low, high - 1) & earlier & left_out & (F.col("block") == first_block))
        earlier = earlier & (F.bit_count(part) > 1)

    def index(name: str) -> DataFrame:
        return (prints.select(F.col("fingerprint").alias(name), F.explode(F.array(*variants)).alias("v"))
                .select(name, F.col("v.bit").alias("bit"), F.col("v.block").alias("block"),
                        F.col(name).bitwiseAND(F.col("v.mask")).alias("variant")))

    left = index("a")
    right = index("b").withColumnsRenamed({"bit": "bit_b", "block": "block_b", "variant": "variant_b"})
    near = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= distance) & once
    # Size estimates leave out that every fingerprint stands once per variant, so a broadcast is ruled out here.
    return left.join(right.hint("merge"), F.expr("bit = bit_b AND block = block_b AND variant = variant_b") & near
                     ).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Documents link when their fingerprints differ in at most ``distance`` bits; ``component_id``
    is the smallest id reachable by links. Missing and empty texts
    have fingerprint 0 and link like any other. Repeated rows share a
    component; ids that are missing never name one unless all are.
    """
    prints = stored(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-ids")
    found = components(linked_fingerprints(distinct, distance))
    placed = distinct.join(found, distinct.fingerprint == found.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    placed = stored(placed, "fingerprint-components")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = stored(placed.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-names")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hexadecimal(value: Column) -> Column:
    """A 64-bit value as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
