"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each row is hashed to one bucket per table, and buckets are partitioned into blocks across the
cluster. A query probes its own buckets and other high-affinity buckets. It is shuffled once to each
block containing a probed bucket, where the candidates are reranked by exact cosine similarity.

The required probe depth depends on the distance to the nearest neighbours. It is calibrated to a
target recall using the exact neighbours of a bounded sample.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.vectors import from_matrix, squared_norms
from orderlens.llm import vector_search
from orderlens.llm.arrays import list_array, repeat_indices, concat_ranges, run_offsets
from orderlens.llm.cross_polytope import HashTables, rescale_vectors
from orderlens.llm.vector_search import to_padded_matrix, search_tiles
from orderlens.sources.scratch import materialize_to_parquet

_TABLES_PER_BATCH = 4
_ROTATIONS_PER_BATCH = 1024
_QUERIES_PER_BATCH = 64


class CosineIndex:
    """An LSH index over the valid vectors in ``data``.

    Rows with a null id, a null or zero vector, or a null or non-finite component are excluded from
    both the data and the queries. Rows are deduplicated by id, keeping the smallest vector. Shorter
    vectors are zero-padded, and other columns are ignored.

    Each bucket holds about ``bucket_rows`` rows, and each task at most about ``tile_rows``. Probing
    is calibrated to reach the target ``recall`` on a sample of ``sample_rows`` indexed rows.
    """

    def __init__(
        self,
        data: DataFrame,
        *,
        n_tables: int = 8,
        bucket_rows: int = 16,
        recall: float = 0.98,
        sample_rows: int = 256,
        seed: int = 0,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        tile_rows: int = 32_768,
    ):
        vector_search.require_positive(
            n_tables=n_tables,
            bucket_rows=bucket_rows,
            sample_rows=sample_rows,
            tile_rows=tile_rows,
        )
        self._id_column = id_column
        self._vector_column = vector_column
        self._recall = recall
        self._sample_rows = sample_rows
        self._tile_rows = tile_rows
        points = self._usable(data)
        # The count only shuffles the id column.
        self._count = points.count()
        (max_dim,) = data.agg(F.max(F.size(vector_column))).first()
        n_bits = (self._count // bucket_rows).bit_length()
        self._tables = HashTables(max_dim or 1, n_tables, n_bits, seed)
        blocks_per_table = math.ceil(1.25 * self._count / tile_rows) or 1
        self._n_blocks = n_tables * min(
            blocks_per_table, vector_search.MAX_BLOCKS // n_tables
        )
        self._points = materialize_to_parquet(_with_buckets(points, self._tables))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, id and cosine ``score`` of each query's top ``k`` matches.

        Self-matches are excluded, and ties are broken by the smaller id. Queries with too few
        candidates fall back to a full scan, so they return fewer than ``k`` rows only if the index
        is too small.
        """
        vector_search.require_positive(k=k)
        queries = materialize_to_parquet(self._usable(queries))
        probes = materialize_to_parquet(
            _build_probes(queries, self._tables, self._threshold(k), self._n_blocks)
        )
        matches = reduce(DataFrame.union, self._search_in_passes(probes, k))
        # Deduplicate because the same row can match in multiple hash tables.
        unique_matches = matches.repartition("query_id").dropDuplicates(
            ["query_id", "id"]
        )
        results = materialize_to_parquet(vector_search.top_k(unique_matches, k))
        complete_ids = results.filter(F.col("rank") == k).select("query_id")
        fallback_queries = materialize_to_parquet(
            queries.join(complete_ids.toDF("id"), "id", "left_anti")
        )
        if not fallback_queries.isEmpty():
            results = results.join(complete_ids, "query_id", "left_semi").unionByName(
                self._scan(fallback_queries, k)
            )
        return results.withColumnRenamed("id", self._id_column)

    def recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Return recall@k of ``results`` against the brute-force ground truth."""
        ground_truth = self._scan(self._usable(queries), k)
        hits = results.select(
            "query_id", F.col(self._id_column).alias("id"), F.lit(1).alias("hit")
        )
        joined = ground_truth.join(hits, ["query_id", "id"], "left")
        n_expected, n_hits = joined.agg(F.count("*"), F.count("hit")).first()
        return n_hits / n_expected if n_expected else 1.0

    def _usable(self, df: DataFrame) -> DataFrame:
        nonzero_df = df.filter(F.exists(self._vector_column, lambda x: x != 0))
        return vector_search.get_valid_vectors(
            nonzero_df, self._id_column, self._vector_column
        )

    def _search_in_passes(self, probes: DataFrame, k: int) -> Iterator[DataFrame]:
        """Search hash tables in batches, since each needs its own shuffled copy of the vectors."""
        entries = self._points.select(
            "id", "vector", F.explode("buckets").alias("bucket")
        )
        candidates = entries.withColumn("block", F.col("bucket") % self._n_blocks)
        table_idx = F.col("block") % self._tables.n_tables
        for start in range(0, self._tables.n_tables, _TABLES_PER_BATCH):
            in_batch = table_idx.between(start, start + _TABLES_PER_BATCH - 1)
            yield materialize_to_parquet(
                self._rerank(candidates.filter(in_batch), probes.filter(in_batch), k)
            )

    def _threshold(self, k: int) -> float:
        """Estimate the minimum bucket affinity to probe in order to reach the target recall."""
        points = self._points.select("id", "vector")
        sample = materialize_to_parquet(
            vector_search.sample(points, self._count, self._sample_rows)
        )
        ground_truth = self._scan(sample, k).join(
            sample.toDF("query_id", "query"), "query_id"
        )
        pairs = (
            points.join(F.broadcast(ground_truth), "id")
            .select("query", "vector")
            .toArrow()
        )
        if not len(pairs):
            return math.inf
        thresholds = self._tables.thresholds_to_find(
            *(to_padded_matrix(c, self._tables.width) for c in pairs)
        )
        return float(np.quantile(thresholds, 1 - self._recall, method="lower"))

    def _scan(self, queries: DataFrame, k: int) -> DataFrame:
        """Run an exact brute-force search by assigning all rows to a single bucket."""
        zero = F.lit(0).cast("long")
        candidates = self._points.select(
            "id", "vector", zero.alias("bucket"), zero.alias("block")
        )
        probes = queries.withColumns({"buckets": F.array(zero), "block": zero})
        return vector_search.top_k(self._rerank(candidates, probes, k), k)

    def _rerank(self, candidates: DataFrame, probes: DataFrame, k: int) -> DataFrame:
        def rerank_candidates(candidates: pa.Table, probes: pa.Table) -> pa.Table:
            return _nearest_candidates(candidates.sort_by("bucket"), probes, k)

        return search_tiles(
            candidates, probes, rerank_candidates, "double", self._tile_rows
        )


def _with_buckets(points: DataFrame, tables: HashTables) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _ROTATIONS_PER_BATCH):
                chunk = to_padded_matrix(
                    vectors[start : start + _ROTATIONS_PER_BATCH], tables.width
                )
                yield from_matrix(tables.buckets(chunk))

    return points.withColumn(
        "buckets", F.arrow_udf(hash_vectors, "array<long>")("vector")
    )


def _build_probes(
    queries: DataFrame, tables: HashTables, threshold: float, n_blocks: int
) -> DataFrame:
    """Return one row per query and block, listing the ``buckets`` to probe in that block."""

    def list_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                chunk = batch[start : start + _QUERIES_PER_BATCH]
                affinities = zip(
                    *tables.affinities(to_padded_matrix(chunk["vector"], tables.width))
                )
                probes = [tables.probes(affinity, threshold) for affinity in affinities]
                buckets = np.concatenate(probes)
                group_keys = (
                    repeat_indices([len(p) for p in probes]) * n_blocks
                    + buckets % n_blocks
                )
                order = group_keys.argsort()
                offsets = run_offsets(group_keys[order])
                query_indices, block_ids = np.divmod(
                    group_keys[order[offsets[:-1]]], n_blocks
                )
                probe_rows = chunk.take(query_indices).append_column(
                    "block", pa.array(block_ids)
                )
                yield probe_rows.append_column(
                    "buckets", list_array(buckets[order], offsets)
                )

    fields = f"id long, vector {queries.schema['vector'].dataType.simpleString()}"
    return queries.mapInArrow(list_probes, f"{fields}, block long, buckets array<long>")


def _nearest_candidates(candidates: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` in its probed buckets. Candidates must be sorted by bucket."""
    dim = max(
        vector_search.max_dimension(table["vector"]) for table in (candidates, probes)
    )
    vectors, queries = (
        rescale_vectors(to_padded_matrix(table["vector"], dim))
        for table in (candidates, probes)
    )
    norms = np.sqrt(squared_norms(vectors))
    ids = candidates["id"].to_numpy()
    bucket_ids = candidates["bucket"].to_numpy()
    query_ids, matches = probes["id"].to_numpy(), []
    for query_id, query, probed_buckets in zip(
        query_ids, queries, probes["buckets"].to_numpy()
    ):
        starts = bucket_ids.searchsorted(probed_buckets)
        rows = concat_ranges(
            starts, bucket_ids.searchsorted(probed_buckets, "right") - starts
        )
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, einsum's rounding is independent of row position, so duplicate vectors tie.
        dot_products = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        cosines = dot_products / (norms[rows] * np.sqrt(squared_norms(query)))
        if len(rows) > k:
            top_k_mask = cosines >= np.partition(cosines, -k)[-k]
            rows = rows[top_k_mask]
            cosines = cosines[top_k_mask]
        top_k_indices = np.lexsort((ids[rows], -cosines))[:k]
        matches.append((ids[rows[top_k_indices]], cosines[top_k_indices]))
    result_ids, scores = map(np.concatenate, zip(*matches))
    result_query_ids = query_ids[
        repeat_indices([len(match_ids) for match_ids, _ in matches])
    ]
    return pa.table({"query_id": result_query_ids, "id": result_ids, "score": scores})
