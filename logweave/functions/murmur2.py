"""The default partitioner of keyed logs: 32-bit MurmurHash2 of the key bytes.

A producer places a keyed record in partition
``(murmur2(key_bytes) & 0x7fffffff) mod n``, with MurmurHash2's seed
``0x9747b28c``, multiplier ``0x5bd1e995`` and shift 24, over little-endian
4-byte words, followed by the usual tail bytes and final mix. Spark's own
``hash`` is Murmur3 and gives different placements, so the hash is spelled out
here: as a vectorised Arrow-batch function (the default) and as a fold in
built-in expressions.

Arithmetic is done on non-negative 64-bit values kept below 2^32: the product
of such a value with the multiplier stays below 2^63, so it never overflows
(ANSI mode would raise on overflow in the expression form) and masking with
``0xFFFFFFFF`` gives the 32-bit wrap-around result.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

SEED = 0x9747B28C
MULTIPLIER = 0x5BD1E995
SHIFT = 24
MASK32 = 0xFFFFFFFF


def _mul(x: Column) -> Column:
    return (x * F.lit(MULTIPLIER)).bitwiseAND(F.lit(MASK32))


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _byte(hexed: Column, index: Column) -> Column:
    return F.conv(F.substr(hexed, index * 2 + 1, F.lit(2)), 16, 10).cast("long")


def _word(hexed: Column, i: Column) -> Column:
    """Little-endian 32-bit word ``i`` of the bytes behind the hex string."""
    start = i * 8
    reordered = F.concat(
        F.substr(hexed, start + 7, F.lit(2)),
        F.substr(hexed, start + 5, F.lit(2)),
        F.substr(hexed, start + 3, F.lit(2)),
        F.substr(hexed, start + 1, F.lit(2)),
    )
    return F.conv(reordered, 16, 10).cast("long")


def murmur2_unsigned_expression(key: Column | str) -> Column:
    """MurmurHash2 of a binary key, as an unsigned 32-bit value, in built-in
    expressions only (a fold over the key's words). About five times slower
    than ``murmur2_unsigned``; kept as an independent, JVM-only form.

    A string key is hashed by its UTF-8 bytes (``hex`` and ``octet_length`` of a
    string work on its UTF-8 encoding). The key is read once into the fold's
    accumulator, so the expression stays small however the key is computed:
    the words are mixed in the fold, the tail bytes and the final avalanche in
    its finishing step."""
    k = F.col(key) if isinstance(key, str) else key
    n = F.octet_length(k).cast("long")
    start = F.struct(
        _xor(F.lit(SEED).cast("long"), n).bitwiseAND(F.lit(MASK32)).alias("h"),
        F.hex(k).alias("x"),
        n.alias("n"),
    )
    nwords = F.shiftright(n, 2).cast("int")
    indexes = F.when(nwords > 0, F.sequence(F.lit(0), nwords - 1)).otherwise(
        F.array().cast("array<int>")
    )

    def step(acc: Column, i: Column) -> Column:
        w = _mul(_word(acc["x"], i))
        w = _mul(_xor(w, F.shiftrightunsigned(w, SHIFT)))
        return F.struct(_xor(_mul(acc["h"]), w).alias("h"), acc["x"].alias("x"), acc["n"].alias("n"))

    def finish(acc: Column) -> Column:
        x, size, h = acc["x"], acc["n"], acc["h"]
        base = F.shiftright(size, 2) * 4
        rem = size % 4
        tail = (
            F.when(rem == 3, F.shiftleft(_byte(x, base + 2), 16)).otherwise(F.lit(0).cast("long"))
            .bitwiseXOR(F.when(rem >= 2, F.shiftleft(_byte(x, base + 1), 8)).otherwise(F.lit(0).cast("long")))
            .bitwiseXOR(F.when(rem >= 1, _byte(x, base)).otherwise(F.lit(0).cast("long")))
        )
        mixed = F.when(rem >= 1, _mul(_xor(h, tail))).otherwise(h)
        # Final avalanche h ^= h >>> 13; h *= m; h ^= h >>> 15, one stage per element.
        return F.aggregate(
            F.array(F.lit(13), F.lit(0), F.lit(15)),
            mixed,
            lambda v, s: F.when(s == 0, _mul(v))
            .when(s == 13, _xor(v, F.shiftrightunsigned(v, 13)))
            .otherwise(_xor(v, F.shiftrightunsigned(v, 15))),
        )

    return F.when(k.isNotNull(), F.aggregate(indexes, start, step, finish))


def _hash_arrow(keys: pa.Array) -> pa.Array:
    """Unsigned MurmurHash2 of every key in an Arrow batch (null stays null).

    Vectorised over the batch with numpy: iteration ``j`` mixes word ``j`` of
    every key that has one, so the work is the total number of words."""
    if pa.types.is_string(keys.type) or pa.types.is_large_string(keys.type):
        keys = keys.cast(pa.large_binary())
    elif not pa.types.is_large_binary(keys.type):
        keys = keys.cast(pa.large_binary())
    n = len(keys)
    if n == 0:
        return pa.array([], type=pa.int64())
    _, offsets_buf, data_buf = keys.buffers()
    offsets = np.frombuffer(offsets_buf, dtype=np.int64)[keys.offset : keys.offset + n + 1]
    raw = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    data = np.concatenate([raw, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    starts = offsets[:-1]
    lens = (offsets[1:] - starts).astype(np.int64)
    m, mask = np.uint64(MULTIPLIER), np.uint64(MASK32)
    h = (np.uint64(SEED) ^ lens.astype(np.uint64)) & mask
    words = lens // 4
    for j in range(int(words.max())):
        rows = np.nonzero(words > j)[0]
        at = starts[rows] + 4 * j
        w = data[at] | (data[at + 1] << np.uint64(8)) | (data[at + 2] << np.uint64(16)) | (data[at + 3] << np.uint64(24))
        w = (w * m) & mask
        w ^= w >> np.uint64(SHIFT)
        w = (w * m) & mask
        h[rows] = ((h[rows] * m) & mask) ^ w
    tail_at = starts + 4 * words
    rem = lens % 4
    tail = np.where(rem == 3, data[tail_at + 2] << np.uint64(16), np.uint64(0))
    tail ^= np.where(rem >= 2, data[tail_at + 1] << np.uint64(8), np.uint64(0))
    tail ^= np.where(rem >= 1, data[tail_at], np.uint64(0))
    h = np.where(rem >= 1, ((h ^ tail) * m) & mask, h)
    h ^= h >> np.uint64(13)
    h = (h * m) & mask
    h ^= h >> np.uint64(15)
    return pa.array(h.astype(np.int64), mask=keys.is_null().to_numpy(zero_copy_only=False))


# Ship the batch function to the Python workers by value: they then need only
# numpy and pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_murmur2_batch = arrow_udf(_hash_arrow, LongType())


def murmur2_unsigned(key: Column | str) -> Column:
    """MurmurHash2 of a binary key (a string key hashes its UTF-8 bytes), as an
    unsigned 32-bit value in a ``long``; null for a null key.

    Computed in Arrow batches with numpy: a fold over the words of each key has
    no vectorised built-in form in Spark, and the interpreted fold
    (``murmur2_unsigned_expression``) costs several times more per key."""
    k = F.col(key) if isinstance(key, str) else key
    return _murmur2_batch(k)


def murmur2(key: Column | str) -> Column:
    """MurmurHash2 of the key as a signed 32-bit integer (null for a null key)."""
    # Flipping the top bit and subtracting 2^31 maps [0, 2^32) onto the signed range.
    flipped = murmur2_unsigned(key).bitwiseXOR(F.lit(0x80000000))
    return (flipped - F.lit(0x80000000)).cast("int")


def murmur2_positive(key: Column | str) -> Column:
    """``murmur2(key) & 0x7fffffff``: the non-negative hash the partitioner uses."""
    return murmur2_unsigned(key).bitwiseAND(F.lit(0x7FFFFFFF))


def default_partition(key: Column | str, partitions: Column | int) -> Column:
    """Partition a keyed record goes to among ``partitions``; null for a null key."""
    n = F.lit(partitions) if isinstance(partitions, int) else partitions
    return (murmur2_positive(key) % n.cast("long")).cast("int")
