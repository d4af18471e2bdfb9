"""Text encoders that add a ``point`` embedding: a unit vector, or zeros if no term is known."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.text import tokens
from orderlens.functions.vectors import (
    from_matrix,
    lookup_term_indices,
    scatter_add_rows,
    to_matrix,
    normalize_rows,
)
from orderlens.operators.joins import skew_aware_join

# Tokens are hashed into this many buckets to bound the model size for any vocabulary.
NUM_HASH_BUCKETS = 1 << 16

_PASSES = 3
# Weight of a term's random initial vector relative to its learned component.
_OWN_DIRECTION = 1e-3


class Encoder(Protocol):
    @property
    def width(self) -> int:
        """The embedding dimension."""

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        """Add the ``point`` embedding of the ``text`` column, which must not contain nulls."""


def hashed_terms(text: str) -> Column:
    """Hash every token in the ``text`` column and return the distinct term IDs."""
    return F.array_distinct(
        F.transform(tokens(text), lambda token: F.pmod(F.hash(token), NUM_HASH_BUCKETS))
    )


@dataclass(frozen=True)
class LatentEncoder:
    """Latent semantic analysis (LSA) encoder: co-occurring terms get similar vectors.

    The model is fitted on the input corpus, so it needs no download and works in any language with
    word separators. A text's embedding is the normalised sum of its term vectors. There is no
    minimum document frequency.
    """

    terms: pa.Array
    vectors: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, n_docs: int, width: int = 48, seed: int = 0
    ) -> "LatentEncoder":
        """Fit on all ``n_docs`` rows of ``df``, whose ``terms`` column holds ``hashed_terms``.

        The top singular vectors of the TF-IDF matrix are found by randomised subspace iteration
        (Halko, Martinsson and Tropp, 2011). Each pass runs its matrix product on the executors.
        """
        docs = df.select("terms")
        occurrences = docs.select(F.explode("terms").alias("term"))
        doc_freqs = occurrences.groupBy("term").count().toArrow().sort_by("term")
        terms = doc_freqs["term"].combine_chunks()
        if not len(terms):
            return cls(terms, np.zeros((0, width)))
        idf = np.log((n_docs + 1) / doc_freqs["count"].to_numpy())[:, None]
        basis = initial_vectors = normalize_rows(
            np.random.default_rng(seed).normal(size=(len(terms), width))
        )
        for _ in range(_PASSES):
            product = _gram_product(docs, terms, idf, basis)
            basis, singular_values, _ = np.linalg.svd(product, full_matrices=False)
        vectors = _OWN_DIRECTION * initial_vectors
        vectors[:, : len(singular_values)] += basis * np.sqrt(
            singular_values / max(singular_values[0], 1e-12)
        )
        return cls(terms, vectors * idf / idf.max())

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        return self.from_terms(df, hashed_terms(text))

    def from_terms(self, df: DataFrame, terms_col: Column | str = "terms") -> DataFrame:
        """Add the ``point`` embedding for texts that are already tokenised and hashed."""
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (self.terms, self.vectors)
        )

        @F.arrow_udf("array<float>")
        def encode(docs: pa.Array) -> pa.Array:
            vocabulary, vectors = broadcast_model.value
            doc_idx, term_idx = lookup_term_indices(docs, vocabulary)
            sums = scatter_add_rows(vectors, term_idx, doc_idx, len(docs))
            return from_matrix(normalize_rows(sums).astype(np.float32))

        return df.withColumn("point", encode(terms_col))


@dataclass(frozen=True)
class WordVectorEncoder:
    """A sentence encoder backed by a lookup ``table`` of unique lower-case words and their vectors.

    A text's embedding is the normalised sum of its token vectors, so translations and spelling
    variants with similar word vectors stay similar. The lookup is a join, so the table can be of
    any size.
    """

    table: DataFrame

    @cached_property
    def width(self) -> int:
        return self.table.agg(F.max(F.size("vector"))).first()[0] or 1

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        keyed = df.withColumn("digest", F.unhex(F.sha2(text, 256)))
        distinct_texts = keyed.select("digest", text).distinct()
        words = distinct_texts.select("digest", F.explode(tokens(text)).alias("word"))
        # Scale and round to integers so the sums do not depend on token order.
        sum_exprs = (
            f"nvl(sum(rint(get(vector, {i}) * 1e6d)), 0)" for i in range(self.width)
        )
        norms_sql = f"array_repeat(length, {self.width})"
        embeddings = (
            skew_aware_join(words, self.table, "word", "inner")
            .groupBy("digest")
            .agg(*aliased_exprs(total=f"array({', '.join(sum_exprs)})"))
            .withColumn(
                "length", F.expr("sqrt(aggregate(total, 0d, (s, x) -> s + x * x))")
            )
            .filter("length > 0 AND length < double('inf')")
            .selectExpr(
                "digest",
                f"zip_with(total, {norms_sql}, (x, y) -> float(x / y)) AS point",
            )
        )
        zero_vector = F.array_repeat(F.lit(0).cast("float"), self.width)
        encoded = skew_aware_join(keyed, embeddings, "digest").drop("digest")
        return encoded.withColumn("point", F.coalesce("point", zero_vector))


def _gram_product(
    docs: DataFrame, terms: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return ``X'X @ basis`` up to a scale factor, where X is the row-normalised TF-IDF matrix."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (terms, idf**2, idf * basis)
    )
    width = basis.shape[1]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, idf_squared, weighted_basis = broadcast_model.value
        sums = np.zeros(weighted_basis.shape, np.int64)
        for batch in batches:
            doc_idx, term_idx = lookup_term_indices(batch.column(0), vocabulary)
            squared_norms = scatter_add_rows(
                idf_squared, term_idx, doc_idx, len(batch)
            ).clip(1)
            # Fixed-point arithmetic makes the sums, and so the topics, independent of row order.
            projections = np.rint(
                scatter_add_rows(weighted_basis, term_idx, doc_idx, len(batch))
                / squared_norms
                * 2**24
            )
            sums += scatter_add_rows(
                projections, doc_idx, term_idx, len(vocabulary)
            ).astype(np.int64)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, "sums": from_matrix(sums[nonzero_rows])}
        )

    elementwise_sum = F.expr(
        f"array({', '.join(f'sum(sums[{i}])' for i in range(width))}) AS sums"
    )
    partial_sums = docs.mapInArrow(compute_partial_sums, "row long, sums array<long>")
    totals = partial_sums.groupBy("row").agg(elementwise_sum).toArrow()
    product = np.zeros(basis.shape)
    product[totals["row"].to_numpy()] = to_matrix(
        totals["sums"].combine_chunks(), width
    )
    return idf * product
