"""Hamming-distance self-join of 64-bit fingerprints using the anchor points algorithm (Afrati et al., 2014).

The anchors are the codewords of a Hamming code with covering radius 1: every point is within one bit of exactly one
anchor, its home anchor. Each fingerprint is replicated to all anchors within that radius plus the maximum distance,
which include the home anchors of all its neighbours. It is compared only with fingerprints that have those homes.

Fingerprints are first XOR-folded to the code length. Folding never increases the Hamming distance, and the
final comparison uses all 64 bits, so the result is exact.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb
from operator import xor

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    from_json,
    lit,
    shiftrightunsigned,
)

from ticklake.functions.barrier import pushdown_barrier
from ticklake.session import get_shuffle_partitions

COVERING_RADIUS = 1
MAX_OFFSETS = 1_000_000
# Approximate cost of shuffling one fingerprint replica to an anchor, measured in fingerprint comparisons.
COMPARISONS_PER_VISIT = 50


@dataclass(frozen=True)
class HammingCode:
    """A perfect code with codewords of 2 ** `check_bits` - 1 bits. The syndrome is the XOR of i + 1 over set bits i.

    At distance 2, five check bits give 67 million anchors and about 156 replicas per fingerprint. Six give
    2 ** 57 anchors, each the home anchor of at most 128 fingerprints, and about 652 replicas.
    """

    check_bits: int = 5

    def __post_init__(self):
        if not 2 <= self.check_bits <= 6:
            raise ValueError("check_bits must lie between 2 and 6")

    @property
    def length(self) -> int:
        """The codeword length in bits."""
        return 2**self.check_bits - 1

    def points_within(self, radius: int) -> int:
        """Return the number of points within Hamming distance `radius` of a given point."""
        return sum(comb(self.length, weight) for weight in range(radius + 1))

    def fold(self, fingerprint: Column) -> Column:
        """XOR-fold a 64-bit fingerprint to the code length."""
        parts = (
            shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        )
        return reduce(lambda a, b: a.bitwiseXOR(b), parts).bitwiseAND(
            2**self.length - 1
        )

    def syndrome(self, point: Column) -> Column:
        """Return the 1-based index of the bit where a point differs from its home anchor, or 0 for an anchor."""
        parity_masks = (
            sum(1 << i for i in range(self.length) if (i + 1) >> bit & 1)
            for bit in range(self.check_bits)
        )
        return sum(
            bit_count(point.bitwiseAND(mask)) % 2 * 2**bit
            for bit, mask in enumerate(parity_masks)
        )

    def offsets(self, radius: int) -> list[list[int]]:
        """Return the XOR masks that map a point to every anchor within `radius`, indexed by the point's syndrome."""
        if self.points_within(radius) > MAX_OFFSETS:
            raise ValueError(
                "too many anchors are within reach: use fewer check bits or a smaller distance"
            )
        masks = [[] for _ in range(self.length + 1)]
        for weight in range(radius + 1):
            for bits in combinations(range(self.length), weight):
                masks[reduce(xor, (i + 1 for i in bits), 0)].append(
                    sum(1 << i for i in bits)
                )
        return masks


def select_cheapest_code(n_fingerprints: int, max_distance: int) -> HammingCode:
    """Return the code with the lowest estimated join cost for `n_fingerprints` distinct fingerprints.

    The shorter code needs fewer replicas, but with billions of fingerprints many share an anchor and the number
    of comparisons grows quadratically. The longer code keeps the cost linear.
    """

    def estimate_cost(code: HammingCode) -> tuple[bool, float]:
        n_points = code.points_within(COVERING_RADIUS + max_distance)
        fingerprints_per_anchor = n_fingerprints / 2 ** (code.length - code.check_bits)
        return n_points > MAX_OFFSETS, n_points / 2**code.check_bits * (
            COMPARISONS_PER_VISIT + fingerprints_per_anchor
        )

    return min(HammingCode(5), HammingCode(6), key=estimate_cost)


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode = HammingCode()
) -> DataFrame:
    """Given distinct `fingerprint` values, return each pair `a, b` within Hamming distance `max_distance` once.

    A pair would match at both home anchors, so only replicas with `anchor >= home` are shuffled.
    Fingerprints are first spread across all shuffle partitions because each one explodes into many rows.
    """

    def lookup_offsets(radius: int) -> Column:
        return from_json(lit(str(code.offsets(radius))), "array<array<long>>")[
            col("syndrome")
        ]

    point = col("point")
    anchor = col("anchor")
    home = col("home")
    with_home_anchor = (
        fingerprints.select("fingerprint", code.fold(col("fingerprint")).alias("point"))
        .select("*", pushdown_barrier(syndrome=code.syndrome(point)))
        .select(
            "*",
            pushdown_barrier(home=point.bitwiseXOR(lookup_offsets(COVERING_RADIUS)[0])),
        )
    )
    replicas = (
        with_home_anchor.repartition(
            get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
        )
        .select(
            "*", explode(lookup_offsets(COVERING_RADIUS + max_distance)).alias("offset")
        )
        .withColumn("anchor", point.bitwiseXOR(col("offset")))
        .filter(anchor >= home)
        .select("anchor", col("fingerprint").alias("a"))
    )
    anchor_index = with_home_anchor.select(
        home.alias("anchor"), col("fingerprint").alias("b")
    )
    a, b = col("a"), col("b")
    has_different_home = bit_count(code.fold(a).bitwiseXOR(anchor)) > COVERING_RADIUS
    is_within_distance = bit_count(a.bitwiseXOR(b)) <= max_distance
    return (
        replicas.join(anchor_index, "anchor")
        .filter(is_within_distance & (has_different_home | (a < b)))
        .select(a, b)
    )
