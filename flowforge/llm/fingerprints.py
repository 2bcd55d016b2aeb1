"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius, in Spark's built-in functions."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforge.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
LANES = (1 << 32) + 1  # the lowest bit of each half of a long
HALVES = ("high", "low")
BITS = 128


def _terms(text: Column) -> Column:
    """Every word of a text with the word after it; the last stands alone."""
    words = F.array_remove(F.split(F.lower(text), SPACE), "")
    return F.arrays_zip(words, F.slice(words, 2, (1 << 31) - 1)).cast("array<struct<word:string,next:string>>")


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys, high, low``: a 128-bit fingerprint of all text under each key.

    The terms of a text are its pairs of neighbouring words, in lower case; each weighs as much as it occurs. Every
    term's hash votes with its weight for each bit that it has set and against each other; a bit
    of the fingerprint is set where the votes for it prevail. Equal
    texts have equal fingerprints; missing texts and texts without words have fingerprint 0.

    Two bits are counted in each long, so that 64 sums make up the votes. They are
    summed before the shuffle, and not shuffled at all if ``texts`` is partitioned by a key.
    """
    terms = texts.select(*keys, F.explode_outer(_terms(F.col(text_col))).alias("term"))
    hashes = [F.when(F.col("term").isNotNull(), F.xxhash64(F.lit(seed), "term.word", "term.next")).alias(half)
              for seed, half in enumerate(HALVES)]
    votes = [F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(F.lit(LANES))).alias(f"{half}_{bit}")
             for half in HALVES for bit in range(32)]
    counted = terms.select(*keys, *hashes).groupBy(*keys).agg(F.count("low").alias("weight"), *votes)

    def bits(half: str) -> Column:
        won = []
        for bit in range(32):
            both = F.col(f"{half}_{bit}")
            for count, at in ((both.bitwiseAND(F.lit((1 << 32) - 1)), bit), (F.shiftrightunsigned(both, 32), bit + 32)):
                value = (1 << at) - (1 << 64 if at == 63 else 0)
                won.append(F.when(2 * count > F.col("weight"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
        return reduce(add, won).alias(half)

    return counted.select(*keys, *map(bits, HALVES))


def distance(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Differing bits of two fingerprints, each given by its two columns."""
    return reduce(add, [F.bit_count(F.col(x).bitwiseXOR(F.col(y))) for x, y in zip(a, b)])


def likeness(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about one half for unrelated texts."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def hexadecimal(high: str = "high", low: str = "low") -> Column:
    """A fingerprint as 32 lower-case hexadecimal digits."""
    return F.concat(*[F.lpad(F.lower(F.hex(F.col(half))), 16, "0") for half in (high, low)])


def _masks(radius: int, equal: int) -> list[tuple[int, int]]:
    """For each choice of ``equal`` blocks out of ``radius + equal``, the masks of both halves that keep these blocks."""
    n = radius + equal
    cuts = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    chosen = [sum(choice) for choice in combinations(blocks, equal)]
    return [(signed(mask >> 64), signed(mask & ((1 << 64) - 1))) for mask in chosen]


def within_radius(prints: DataFrame, radius: int = 4, equal: int = 2) -> DataFrame:
    """All pairs of distinct fingerprints ``high, low`` that differ in at most ``radius`` bits, each once.

    Fingerprints are cut into ``radius + equal`` blocks, of which such a pair has at least ``equal`` in common. There is
    one table for each choice of that many blocks, keyed by them, and a join by table and key compares what
    shares a key. A key has ``128 * equal / (radius + equal)`` bits: 42 by default, so that few strangers share one
    also among billions. A larger ``equal`` makes longer keys and more tables. The columns are ``high, low, other_high, other_low``.
    """
    masks = _masks(radius, equal)
    tables = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(high).cast("long").alias("high"), F.lit(low).cast("long").alias("low"))
                       for n, (high, low) in enumerate(masks)])
    rows = prints.select(*HALVES).distinct().select(*HALVES, F.explode(tables).alias("table")).select(
        *HALVES, F.col("table.n").alias("table"), F.col("high").bitwiseAND(F.col("table.high")).alias("key_high"),
        F.col("low").bitwiseAND(F.col("table.low")).alias("key_low"))
    others = rows.select(*[F.col(c).alias(f"other_{c}") for c in rows.columns])
    differing = [F.col(half).bitwiseXOR(F.col(f"other_{half}")) for half in HALVES]
    first = F.coalesce(*[F.when((differing[0].bitwiseAND(F.lit(high)) == 0) & (differing[1].bitwiseAND(F.lit(low)) == 0), n)
                         for n, (high, low) in enumerate(masks)])
    near = (F.expr("table = other_table AND key_high = other_key_high AND key_low = other_key_low")
            & F.expr("high < other_high OR high = other_high AND low < other_low")
            & (distance(HALVES, ("other_high", "other_low")) <= radius) & (F.col("table") == first))
    # Size estimates leave out that every fingerprint stands once per table, so a broadcast is ruled out here.
    return rows.join(others.hint("merge"), near).select(*HALVES, "other_high", "other_low")


def count_near(prints: DataFrame, radius: int = 4) -> DataFrame:
    """``high, low, n_near``: per distinct fingerprint, how many rows of ``prints`` besides one with it lie within ``radius``."""
    distinct = stored(prints.groupBy(*HALVES).agg(F.count("*").alias("copies")), "distinct-fingerprints")
    pairs = stored(within_radius(distinct, radius), "near-fingerprints")
    other = ["other_high", "other_low"]
    ends = pairs.union(pairs.select(*other, *HALVES))
    copies = distinct.toDF(*other, "others")
    partners = ends.join(copies, other).groupBy(*HALVES).agg(F.sum("others").alias("others"))
    return distinct.join(partners, list(HALVES), "left").select(
        *HALVES, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_near"))
