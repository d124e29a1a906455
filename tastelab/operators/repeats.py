"""Bloom filter detection of candidate duplicate rows, without shuffling the full table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FINGERPRINT_BITS = 40
# Cap the Bloom filter at 2^19 words regardless of table size, to bound the broadcast size.
_ADDRESS_BITS = 19


def split_duplicate_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definitely unique rows and candidate duplicates.

    The input is scanned three times, so it must be deterministic. Only fingerprints are shuffled. Each duplicated
    fingerprint sets three bits in one word of a Bloom filter, so every copy of a duplicate row is a candidate. Hash
    collisions or a saturated filter only cause false positives, adding unique rows to the candidates.
    """
    fingerprint = F.shiftrightunsigned(
        F.xxhash64(*df.columns), 64 - _FINGERPRINT_BITS
    ).alias("_print")
    word_index = F.shiftright("_print", _FINGERPRINT_BITS - _ADDRESS_BITS).alias(
        "_word"
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_print, {shift}) & 63))" for shift in (0, 6, 12)
    )
    duplicate_hashes = (
        df.select(fingerprint)
        .repartition("_print")
        .groupBy("_print")
        .count()
        .filter("count > 1")
    )
    bloom_filter = duplicate_hashes.groupBy(word_index).agg(
        F.expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    probed_df = (
        df.select("*", fingerprint)
        .select("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
    )
    is_unique = F.expr(f"(({bitmask_sql}) & ~ifnull(_bits, 0L)) != 0")
    return probed_df.filter(is_unique).select(df.columns), probed_df.filter(
        ~is_unique
    ).select(df.columns)
