"""Column expressions for joining strings by edit distance. All of them run in the JVM.

Segments follow Li et al., "Pass-Join" (2011). The verifier is the diagonal-band form of Myers'
bit-vector algorithm from Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit
Distances" (2003). Distances count Unicode code points.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    bit_get,
    bitwise_not,
    call_function,
    concat,
    floor,
    get,
    least,
    lit,
    log2,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

MAX_EDIT_LIMIT = 30

# Lengths at or above this threshold are bucketed, so that one probe covers several lengths.
_MIN_BUCKETED_LENGTH = 32
_LENGTH_BUCKET_WIDTH = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value, num_bits)


def _length_bucket(length: Column) -> Column:
    return when(length < _MIN_BUCKETED_LENGTH, length).otherwise(
        length - length % _LENGTH_BUCKET_WIDTH
    )


def segment_keys(text: Column, length: Column, limit: int) -> Column:
    """Return the join keys of a string longer than ``limit``: segment keys, then probe keys.

    ``limit`` edits leave at least one of ``limit + 1`` segments intact. So if two strings are
    within the limit, the longer one (either, if equally long) has a key among the first
    ``limit + 1`` keys of the other.
    """

    def build_keys(bucket: Column, length_diffs: Sequence[int]) -> Column:
        size = floor(bucket / (limit + 1)).cast("int")
        # At least one intact segment has no more edits than segments on each side of it.
        positions = [(segment, 0) for segment in range(limit + 1)] + [
            (segment, shift)
            for segment in range(limit)
            for shift in range(-segment, segment + 1)
            if shift
            and any(abs(diff - shift) <= limit - segment for diff in length_diffs)
        ]

        def hash_segment(segment: int, shift: int) -> Column:
            start = length - size if segment == limit else size * segment + shift
            return xxhash64(bucket, lit(segment), substring(text, start + 1, size))

        return array(*(hash_segment(*position) for position in positions))

    own_bucket = _length_bucket(length)
    key_arrays = [build_keys(own_bucket, range(limit + 1))]
    for diff in range(1, limit + 1):
        bucket = _length_bucket(length - diff)
        is_new = (bucket != _length_bucket(length - diff + 1)) & (bucket > limit)
        key_arrays.append(
            when(is_new, build_keys(bucket, range(diff, limit + 1))).otherwise(array())
        )
    return array_distinct(concat(*key_arrays))


def _code_points(text: Column) -> Column:
    return F.slice(transform(split(text, ""), F.ascii), 1, F.length(text))


def character_counts(text: Column) -> Column:
    """Pack the counts of 32 character classes into a long, each modulo 4 as a two-bit Gray code.

    Adding or removing a character flips exactly one bit; see `may_be_within_distance`.
    """

    def increment(counts: Column, low_bit: Column) -> Column:
        parity = (
            bit_count(counts.bitwiseAND(low_bit.bitwiseOR(shiftleft(low_bit, 1)))) % 2
        )
        return counts.bitwiseXOR(_shift_left(low_bit, parity))

    one = lit(1).cast("long")
    low_bits = transform(
        _code_points(text), lambda char: _shift_left(one, char % 32 * 2)
    )
    return aggregate(low_bits, lit(0).cast("long"), increment)


def may_be_within_distance(
    counts: Column, other_counts: Column, length_diff: Column, limit: int
) -> Column:
    """Prefilter a candidate pair by its `character_counts`, with no false negatives.

    ``length_diff`` is the longer length minus the shorter; a negative value never passes.
    """
    hamming_distance = bit_count(counts.bitwiseXOR(other_counts))
    return length_diff.between(0, limit) & (hamming_distance + length_diff <= 2 * limit)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the common prefix by binary search."""
    min_length = least(F.length(left), F.length(right))
    exponents = sequence(floor(log2(min_length + 1)).cast("int"), lit(0))

    def extend_prefix(acc: Column, exponent: Column) -> Column:
        candidate = acc + _shift_left(lit(1), exponent)
        return when(
            F.left(left, candidate) == F.left(right, candidate), candidate
        ).otherwise(acc)

    return least(aggregate(exponents, lit(0), extend_prefix), min_length)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    def strip_and_reverse(prefix_length: Column) -> Column:
        return transform(pair, lambda text: reverse(substr(text, prefix_length + 1)))

    return _let(_common_prefix_length(pair[0], pair[1]), strip_and_reverse)


def _banded_edit_distance(
    row_chars: Column, column_chars: Column, limit: int
) -> Column:
    """Compute the edit distance of two code point arrays within a diagonal band.

    Bit ``b`` of each vector represents the cell ``b - limit`` rows below the main diagonal.
    """
    width = 2 * limit + 1
    length_diff = F.size(row_chars) - F.size(column_chars)

    def long_lit(value: int) -> Column:
        return lit(value).cast("long")

    def build_match_mask(char: Column, column: Column) -> Column:
        hits = (get(row_chars, column + (bit - limit)) == char for bit in range(width))
        return sum(
            when(hit, long_lit(1 << bit)).otherwise(0) for bit, hit in enumerate(hits)
        )

    def advance(state: Column, match_mask: Column) -> Column:
        # As in the paper: vp and vn mark positive and negative vertical deltas, hp positive
        # horizontal deltas, and d0 zero diagonal deltas.
        vp = state["up"]
        vn = state["down"]
        band_mask = long_lit((1 << width) - 1)

        def build_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            shifted_d0 = shiftright(d0, 1)
            next_vp = d0.bitwiseAND(vp).bitwiseOR(bitwise_not(shifted_d0.bitwiseOR(hp)))
            return struct(
                next_vp.bitwiseAND(band_mask).alias("up"),
                shifted_d0.bitwiseAND(hp).alias("down"),
                (state["cost"] + 1 - bit_get(d0, length_diff + limit)).alias("cost"),
            )

        carry = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
        return _let(
            carry.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask), build_state
        )

    def step(state: Column, column: Column) -> Column:
        # Costs never decrease along a diagonal, so short-circuit once the limit is exceeded.
        next_state = _let(
            build_match_mask(column_chars[column], column),
            lambda mask: advance(state, mask),
        )
        return when(state["cost"] > limit, state).otherwise(next_state)

    initial_state = struct(
        long_lit((1 << width) - (1 << limit)).alias("up"),
        long_lit((1 << limit) - 1).alias("down"),
        F.abs(length_diff).alias("cost"),
    )
    return aggregate(transform(column_chars, lambda _, i: i), initial_state, step)[
        "cost"
    ]


def bounded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance, or ``limit + 1`` if it is larger or a string is null."""
    if not 0 <= limit <= MAX_EDIT_LIMIT:
        raise ValueError(f"The limit must be from 0 to {MAX_EDIT_LIMIT}, not {limit}")
    # The common prefix and suffix don't affect the distance, and make up most of a near-duplicate.
    trimmed = _let(
        _let(array(left, right), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    code_points = transform(trimmed, _code_points)
    distance = _let(
        code_points, lambda pair: _banded_edit_distance(pair[0], pair[1], limit)
    )
    return least(distance, lit(limit + 1))
