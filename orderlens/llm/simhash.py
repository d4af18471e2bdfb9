"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

The hashing follows Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each hash
table buckets fingerprints by the bits of one mask. For any set of up to ``max_distance`` bits, some
mask excludes them all, so fingerprints within that Hamming distance always share a bucket.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import list_lengths, concat_ranges
from orderlens.llm.components import EDGE_SCHEMA, connected_components, stars
from orderlens.llm.rows import make_batched_udf, deduplicate_by_key, row_key, utf8_bytes
from orderlens.operators.joins import skew_aware_join
from orderlens.sources.scratch import materialize_to_parquet

BITS = 64
HASH_SEED = 42

# Capped because the number of hash tables doubles with each bit of Hamming distance.
MAX_DISTANCE = 7

_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 22


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_rows: int = 128,
) -> DataFrame:
    """Return each row's id, its ``fingerprint`` as a signed integer and its ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component. Null or blank texts get fingerprint zero and are
    linked like any other. The output has one row per input row. Null ids are included, but
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored.

    Buckets with over ``bucket_rows`` fingerprints are split, which does not affect the result.
    """
    fingerprints = _compute_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    representatives = _find_representatives(fingerprints, max_distance, bucket_rows)
    return skew_aware_join(fingerprints, representatives, "fingerprint").select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_rows: int = 128,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and a hash of the row breaks ties.
    """
    fingerprints = _compute_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    members = _with_roots(fingerprints, max_distance, bucket_rows)
    representatives = members.groupBy("root").agg(F.min("first")["key"].alias("key"))
    unique_rows = deduplicate_by_key(
        documents, row_key(documents, id_column, text_column)
    )
    return unique_rows.join(representatives, "key", "left_semi").select("row.*")


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Return the SimHash of a whole text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Shingles are
    weighted by frequency, and a text with fewer than ``shingle_words`` words is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return make_batched_udf(simhash_batch, "long")(utf8_bytes(text_column))


def covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Return signed masks such that any ``max_distance`` free bits are all excluded by some mask.

    Each free bit (one outside ``fixed_mask``) is assigned a non-zero binary vector of length
    ``max_distance + 1``. Each such vector defines a mask, which selects the bits whose vectors are
    not orthogonal to it. Any ``max_distance`` vectors have a common orthogonal vector.
    """
    # With the unit vectors first, every mask selects a bit as long as enough bits are free.
    vectors = sorted(range(1, 2 << max_distance), key=int.bit_count)
    free_bits = [bit for bit in range(BITS) if not fixed_mask >> bit & 1]
    masks = set()
    for mask_vec in vectors:
        bits = (
            bit
            for bit, vec in zip(free_bits, cycle(vectors))
            if (vec & mask_vec).bit_count() % 2
        )
        masks.add(_to_signed(fixed_mask | sum(1 << bit for bit in bits)))
    return sorted(masks)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = 128
) -> DataFrame:
    """Return edges between distinct fingerprints, with the same connectivity as all near pairs.

    Fingerprints in an oversized bucket agree on its masked bits, so they are rehashed with masks
    that cover the remaining bits. This terminates because eventually too few free bits remain for
    a bucket to exceed the limit.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}.")
    bucket_rows = max(bucket_rows, 1 << max_distance)
    small_buckets = []
    entries = _assign_buckets(
        fingerprints.withColumn("mask", F.lit(0).cast("long")), [0], max_distance
    )
    while True:
        bucket_sizes = entries.groupBy("bucket", "mask").count()
        oversized = materialize_to_parquet(
            bucket_sizes.filter(F.col("count") > bucket_rows)
        )
        if oversized.isEmpty():
            break
        with_counts = materialize_to_parquet(
            skew_aware_join(entries, oversized.drop("mask"), "bucket")
        )
        small_buckets.append(with_counts.filter("count IS NULL").drop("count"))
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        # Deduplicate, since different masks may be refined to the same mask.
        entries = _assign_buckets(
            with_counts.filter("count > 0"), masks, max_distance
        ).distinct()
    entries = reduce(DataFrame.unionByName, small_buckets, entries)
    return _link_within_buckets(entries, max_distance, bucket_rows)


def _assign_buckets(df: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Assign each fingerprint to one ``bucket`` per covering refinement of its ``mask``."""
    refinements = [
        (mask, refined)
        for mask in masks
        for refined in covering_masks(max_distance, mask)
    ]
    mask_lookup = pa.table(list(zip(*refinements)), names=["mask", "finer"])
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(mask_lookup)), "mask"
    ).selectExpr(
        "fingerprint", "finer AS mask", "xxhash64(finer, fingerprint & finer) AS bucket"
    )


def _link_within_buckets(
    entries: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    buckets_per_batch = max(1, _PAIRS_PER_BATCH // bucket_rows**2)

    def link_near_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), buckets_per_batch):
                buckets = batch["members"][start : start + buckets_per_batch]
                members = buckets.flatten().to_numpy()
                positions = concat_ranges(0, list_lengths(buckets))
                left = np.repeat(members, positions)
                right = members[
                    concat_ranges(np.arange(len(members)) - positions, positions)
                ]
                is_near = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield stars(left[is_near], right[is_near])

    buckets = entries.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return (
        buckets.filter("size(members) > 1")
        .select("members")
        .mapInArrow(link_near_duplicates, EDGE_SCHEMA)
    )


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    key = row_key(documents, id_column, text_column).alias("key")
    simhash = fingerprint(text_column, shingle_words).alias("fingerprint")
    return materialize_to_parquet(documents.select(key, simhash))


def _with_roots(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` row and its component's ``root``."""
    first_row = F.min(F.struct(F.isnull("key.id").alias("is_unnamed"), "key")).alias(
        "first"
    )
    distinct = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(first_row)
    )
    roots = connected_components(link_fingerprints(distinct, max_distance, bucket_rows))
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.select(
        "fingerprint", "first", F.coalesce("parent", "fingerprint").alias("root")
    )


def _find_representatives(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each distinct fingerprint with the key of the first row in its component."""
    members = materialize_to_parquet(
        _with_roots(fingerprints, max_distance, bucket_rows)
    )
    representatives = members.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    return skew_aware_join(members.drop("first"), representatives, "root").drop("root")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def _to_signed(bits: int) -> int:
    return (bits + (1 << BITS - 1)) % (1 << BITS) - (1 << BITS - 1)
