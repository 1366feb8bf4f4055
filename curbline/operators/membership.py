"""A bounded-size Bloom filter for testing approximate set membership without a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
)

_BLOOM_FILTER_WORDS = 2**20


def build_bloom_filter(members: DataFrame, fingerprint: Column) -> DataFrame:
    """Build a blocked Bloom filter from 8-byte fingerprints, to join on :func:`might_contain`.

    The filter has at most ``_BLOOM_FILTER_WORDS`` rows, so it is safe to broadcast. The false
    positive rate grows with the number of members, but there are no false negatives.
    """
    words = members.groupBy(_word_index(fingerprint).alias("filter_word"))
    return broadcast(words.agg(bit_or(_bit_mask(fingerprint)).alias("filter_bits")))


def might_contain(fingerprint: Column) -> Column:
    """Return the join condition for a Bloom filter lookup. It matches at most one filter row."""
    all_bits_set = col("filter_bits").bitwiseAND(_bit_mask(fingerprint)) == _bit_mask(
        fingerprint
    )
    return (_word_index(fingerprint) == col("filter_word")) & all_bits_set


def _word_index(fingerprint: Column) -> Column:
    return pmod(fingerprint, lit(_BLOOM_FILTER_WORDS))


def _bit_mask(fingerprint: Column) -> Column:
    one = lit(1).cast("long")
    bit_positions = (
        shiftrightunsigned(fingerprint, shift) % 64 for shift in (32, 40, 48)
    )
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        ),
    )
