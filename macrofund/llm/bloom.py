"""Bloom filter cascades, built and probed using only built-in Spark expressions.

The first level stores the member keys. The second stores the first level's false positives from a
known universe, the third stores the members that are false positives of the second, and so on
until a level has no false positives. Membership tests are exact within that universe, at a few
bytes per member. Sizing follows Larisch et al., "CRLite" (2017).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    split,
    when,
    xxhash64,
)

from macrofund.storage.scratch import materialize, scratch_block

# The cascade is embedded in the query plan. This limit fits roughly ten million member keys.
MAX_BYTES = 32 << 20
_LATER_LEVEL_ERROR_RATE = 1 / 16
_WORD_BITS = 64


@dataclass(frozen=True)
class Level:
    """A single Bloom filter whose hash functions are seeded by its `depth` in the cascade."""

    depth: int
    hashes: int
    words: tuple[int, ...]

    def may_hold(self, key: Column) -> Column:
        """Return whether the filter might contain `key`, i.e. all of its bits are set."""
        # Spark constant-folds this into one array literal; a list would be sent element by element.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(hash_index: Column) -> Column:
            word, bit = _bit_position(key, self.depth, hash_index, len(self.words))
            return getbit(words[word], bit) == 1

        return forall(sequence(lit(1), lit(self.hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomFilterCascade:
    """A set membership filter. False positives are possible only for keys outside its universe."""

    levels: tuple[Level, ...]

    def holds(self, key: Column) -> Column:
        """Test membership: `key` is a member if the first level to reject it has an odd depth."""
        is_member = when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.may_hold(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


@scratch_block()
def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomFilterCascade:
    """Build a cascade that distinguishes `members` from all other keys in `universe`.

    Both inputs need a `key` column; nulls and duplicates are ignored. Universe keys are shuffled
    only if they pass the first level. Raises ValueError if the cascade would exceed `max_bytes`.
    """
    members, universe = (keys.select("key").dropna() for keys in (members, universe))
    members = materialize(members.distinct(), "listed")
    if not (num_keys := members.count()):
        return BloomFilterCascade(())
    universe_size = universe.select(approx_count_distinct("key")).first()[0]
    error_rate = min(num_keys / max(universe_size, 1), _LATER_LEVEL_ERROR_RATE)
    levels = [_build_level(members, 0, num_keys, error_rate, max_bytes)]

    matches = universe.filter(levels[0].may_hold(col("key")))
    labeled = members.selectExpr("key", "true AS listed").union(
        matches.selectExpr("key", "false")
    )
    candidates = materialize(
        labeled.groupBy("key").agg(F.max("listed").alias("listed")), "undecided"
    )
    while True:
        false_positives = candidates.filter(col("listed") == (len(levels) % 2 == 0))
        if not (num_keys := false_positives.count()):
            return BloomFilterCascade(tuple(levels))
        remaining_bytes = max_bytes - 8 * sum(len(level.words) for level in levels)
        levels.append(
            _build_level(
                false_positives,
                len(levels),
                num_keys,
                _LATER_LEVEL_ERROR_RATE,
                remaining_bytes,
            )
        )
        candidates = candidates.filter(levels[-1].may_hold(col("key")))


def _build_level(
    keys: DataFrame, depth: int, num_keys: int, error_rate: float, remaining_bytes: int
) -> Level:
    num_hashes = math.ceil(-math.log2(error_rate))
    num_words = math.ceil(num_keys * num_hashes / math.log(2) / _WORD_BITS)
    if 8 * num_words > remaining_bytes:
        raise ValueError(
            f"Level {depth} of the cascade needs {8 * num_words} bytes; {remaining_bytes} are left."
        )
    word, bit = _bit_position(col("key"), depth, col("number"), num_words)
    exploded = keys.withColumn("number", explode(sequence(lit(1), lit(num_hashes))))
    positions = exploded.select(word.alias("word"), bit.alias("bit"))
    word_masks = dict(
        positions.groupBy("word").agg(expr("bit_or(shiftleft(1L, bit))")).collect()
    )
    return Level(
        depth, num_hashes, tuple(word_masks.get(index, 0) for index in range(num_words))
    )


def _bit_position(
    key: Column, depth: int, hash_index: Column, num_words: int
) -> tuple[Column, Column]:
    """Return the word index and bit offset of `key` for one hash function."""
    position = pmod(xxhash64(lit(depth), hash_index, key), lit(num_words * _WORD_BITS))
    return (position / _WORD_BITS).cast("int"), (position % _WORD_BITS).cast("int")
