"""A Bloom filter for pre-filtering selective joins, so that most non-matching texts are never shuffled."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_SATURATED_KEYS_PER_WORD = 48


def bloom_might_contain(
    value: Column, keys: DataFrame, max_words: int = 1 << 22
) -> Column:
    """Test whether `value` may be in the single column of `keys`. False positives occur, so confirm with a join.

    The filter has at most `max_words` 64-bit words, 32 MB by default. If there are enough keys to
    saturate it, no filter is built and the result is always true.
    """
    num_keys = keys.count()
    if num_keys > max_words * _SATURATED_KEYS_PER_WORD:
        return F.lit(True)
    words = np.zeros(min(num_keys // _KEYS_PER_WORD + 1, max_words), np.int64)

    index, mask = _bloom_word_and_mask(F.col(*keys.columns), len(words))
    nonzero_words = (
        keys.groupBy(index.alias("index")).agg(F.bit_or(mask).alias("bits")).toArrow()
    )
    words[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_words = keys.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("long")
    def lookup_words(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_words.value[indices.to_numpy()])

    index, mask = _bloom_word_and_mask(value, len(words))
    return mask.bitwiseAND(F.bitwise_not(lookup_words(index))) == 0


def _bloom_word_and_mask(value: Column, num_words: int) -> tuple[Column, Column]:
    """Return a value's word index in the filter and the mask of its three bits in that word."""
    value_hash = F.xxhash64(value)
    first, second, third = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(value_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (46, 52, 58)
    )
    return F.pmod(value_hash, F.lit(num_words)), first.bitwiseOR(second).bitwiseOR(
        third
    )
