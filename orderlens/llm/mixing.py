"""Block-level mixing of sources according to target weights.

Each source's documents are concatenated in pseudorandom order, and its tokens are packed into
fixed-length blocks. Each output shard samples a block count per source, and a permutation of the
source's block numbers selects the blocks. Joining slots to blocks on block number gives the layout
of the mix. Planning uses only token counts; the text is joined back at the end when needed.

A token is a word: a run of characters other than ASCII whitespace.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.mix_schedule import SLOT_SCHEMA, Schedule, capped_targets
from orderlens.llm.rows import deduplicate_by_key, row_key
from orderlens.operators.joins import skew_aware_join
from orderlens.sources.scratch import materialize_to_parquet

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

# Per-source totals and targets are held on the driver and broadcast, so limit the source count.
MAX_SOURCES = 1_000_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = _WORD_PATTERN + r"[\x20\x09-\x0D]*"

# Each source's documents are hashed into buckets so that prefix sums can run in parallel.
_ROWS_PER_BUCKET = 64
_MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Mix:
    """A planned mix that can be read as token blocks, documents or a usage report."""

    documents: DataFrame
    id_column: str
    text_column: str
    # One row per source: source, source_no, source_size, target.
    sources: DataFrame
    # One row per document: key, source_no, size, start (token offset within the source).
    placed: DataFrame
    # One row per overlapping (document, slot) pair; first_token is the offset within the document.
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's id, ``size``, source statistics and count of tokens ``taken``."""
        usage = self.pieces.groupBy("source_no", "start").agg(
            F.sum("n_tokens").alias("taken")
        )
        non_empty = self.placed.filter("size > 0").join(
            usage, ["source_no", "start"], "left"
        )
        all_docs = non_empty.unionByName(
            self.placed.filter("size = 0"), allowMissingColumns=True
        )
        return all_docs.join(F.broadcast(self.sources), "source_no").select(
            F.col("key.id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the ``tokens``, source and document ids for each ``shard`` and ``slot``.

        A block is partial only at the end of its source or when the source's target is reached.
        """
        words = F.regexp_extract_all(f"row.{self.text_column}", F.lit(_WORD_PATTERN), 0)
        keys = ("shard", "slot", "source_no", "epoch")
        parts = (
            self._with_rows(F.struct(*keys, "first_token", "n_tokens"))
            .select(
                "key.id", "start", "pieces", F.explode(F.array(words)).alias("words")
            )
            .selectExpr("id", "start", "words", "inline(pieces)")
            .selectExpr(
                *keys,
                "id",
                "start",
                "slice(words, first_token + 1, n_tokens) AS tokens",
            )
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("start", "id", "tokens"))
        ).alias("parts")
        blocks = (
            parts.groupBy(*keys)
            .agg(sorted_parts)
            .join(F.broadcast(self.sources), "source_no")
        )
        content_exprs = ("parts.id AS ids", "flatten(parts.tokens) AS tokens")
        return blocks.selectExpr("shard", "slot", "source", "epoch", *content_exprs)

    def taken_documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, keeping only the sampled text.

        Fully sampled texts are unchanged. Partially sampled texts keep their sampled words in
        order, each with its trailing whitespace.
        """
        text = F.col(f"row.{self.text_column}")
        words = F.array(F.regexp_extract_all(text, F.lit(_WORD_AND_SPACE_PATTERN), 0))

        def concat_slices(words: Column) -> Column:
            parts = F.transform(
                "pieces", lambda p: F.slice(words, p.first_token + 1, p.n_tokens)
            )
            return F.array_join(F.flatten(parts), "")

        sampled = F.when(F.col("is_whole"), text).otherwise(
            F.transform(words, concat_slices)[0]
        )
        joined = self._with_rows(F.struct("first_token", "n_tokens"), "epoch")
        updated_row = F.col("row").withField(self.text_column, sampled)
        return joined.select(updated_row.alias("row")).select("row.*")

    def _with_rows(self, piece: Column, *group_columns: str) -> DataFrame:
        """Aggregate each document's pieces and join them to its original ``row``."""
        grouped = self.pieces.groupBy("key", "start", *group_columns).agg(
            F.sort_array(F.collect_list(piece)).alias("pieces"),
            (F.sum("n_tokens") == F.max("size")).alias("is_whole"),
        )
        key = row_key(self.documents, self.id_column, self.text_column)
        return skew_aware_join(
            grouped,
            deduplicate_by_key(self.documents, key),
            "key",
            "inner",
            self.placed,
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 1.0,
    block_tokens: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Plan a weighted mix of sources containing ``share`` times the corpus token count.

    ``weights`` maps sources to weights; unlisted sources are excluded. It may also be a callable
    that takes the sources, sorted by code point with null last, and returns their weights. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    Each source contributes its target, rounded to a whole token, and is sampled without
    replacement within each epoch.

    The result is deterministic for the given rows and seed, regardless of row order or
    partitioning. Null is treated as its own source. Null and blank texts have size 0. Every row
    counts as a document regardless of its id, including duplicates. Empty input gives an empty mix.
    """
    if block_tokens < 1 or shard_blocks < 1 or min(share, max_epochs, seed) < 0:
        raise ValueError(
            "Blocks and shards need a positive size, and no setting may be negative."
        )
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count(text_column, F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = documents.select(
        row_key(documents, id_column, text_column).alias("key"),
        F.col(source_column).cast("string").alias("source"),
        size.alias("size"),
    )
    doc_counts = materialize_to_parquet(
        doc_sizes.groupBy("key", "source", "size").count()
    )
    totals = _source_totals(doc_counts)
    sizes = totals["source_size"].to_numpy()
    source_weights = _resolve_weights(totals["source"].to_pylist(), weights)
    targets = capped_targets(sizes, source_weights, share * sizes.sum(), max_epochs)
    sources = spark.createDataFrame(totals.append_column("target", pa.array(targets)))

    offsets = materialize_to_parquet(_assign_start_offsets(doc_counts, sources, seed))
    schedule = Schedule(
        sizes, np.rint(targets).astype(np.int64), block_tokens, shard_blocks, seed
    )
    pieces = _join_blocks_to_slots(
        offsets, _generate_slots(spark, schedule), block_tokens
    )
    return Mix(
        documents, id_column, text_column, sources.drop("lanes"), offsets, pieces
    )


def _source_totals(doc_counts: DataFrame) -> pa.Table:
    n_buckets = F.least(
        F.ceil(F.sum("count") / _ROWS_PER_BUCKET), F.lit(_MAX_BUCKETS)
    ).alias("lanes")
    by_source = doc_counts.groupBy("source").agg(
        F.expr("sum(size * count) AS source_size"), n_buckets
    )
    totals = by_source.limit(MAX_SOURCES + 1).toArrow()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES:,} sources.")
    return totals.sort_by("source").append_column(
        "source_no", pa.array(np.arange(len(totals)))
    )


def _resolve_weights(sources: list[Source], weights: Weights) -> Sequence[float]:
    resolved = (
        weights(sources)
        if callable(weights)
        else [weights.get(name, 0) for name in sources]
    )
    if len(resolved) != len(sources) or not all(
        0 <= weight < np.inf for weight in resolved
    ):
        raise ValueError("Each source needs one finite weight that is not negative.")
    return resolved


def _assign_start_offsets(
    doc_counts: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Compute each row's ``start`` offset from prefix sums within and across buckets (``lane``).

    Duplicate rows are first split into runs so that they are also distributed across buckets.
    """
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    runs = (
        doc_counts.join(source_lookup, F.expr("source <=> name"))
        .withColumn(
            "run", F.expr(f"explode(sequence(0, count - 1, {_ROWS_PER_BUCKET}))")
        )
        .withColumn("copies", F.expr(f"least(count - run, {_ROWS_PER_BUCKET})"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "key", "run"))
        .selectExpr(
            "key",
            "source_no",
            "size",
            "run",
            "copies",
            "lot",
            "pmod(lot, lanes) AS lane",
        )
    )
    n_tokens = F.col("size") * F.col("copies")
    bucket_end = F.sum(F.sum(n_tokens)).over(
        Window.partitionBy("source_no").orderBy("lane")
    )
    bucket_start = bucket_end - F.sum(n_tokens)
    bucket_offsets = runs.groupBy("source_no", "lane").agg(
        bucket_start.alias("lane_start")
    )
    bucket_window = Window.partitionBy("source_no", "lane").orderBy("lot", "key", "run")
    return (
        runs.withColumn("in_lane", F.sum(n_tokens).over(bucket_window) - n_tokens)
        .join(bucket_offsets, ["source_no", "lane"])
        .withColumn("copy", F.expr("explode(sequence(0, copies - 1))"))
        .selectExpr(
            "key", "source_no", "size", "lane_start + in_lane + copy * size AS start"
        )
    )


def _generate_slots(spark: SparkSession, schedule: Schedule) -> DataFrame:
    def draw_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in batch["id"].to_pylist():
                yield from schedule.slots(span)

    # Force a sort-merge join: the planner estimates one slot per span and would broadcast them.
    return (
        spark.range(schedule.n_spans).mapInArrow(draw_slots, SLOT_SCHEMA).hint("merge")
    )


def _join_blocks_to_slots(
    offsets: DataFrame, slots: DataFrame, block_tokens: int
) -> DataFrame:
    """Join the blocks that each document overlaps to their assigned slots."""
    blocks_expr = (
        f"sequence(start DIV {block_tokens}, (start + size - 1) DIV {block_tokens})"
    )
    block_start = F.col("block") * block_tokens - F.col("start")
    first_token = F.greatest(block_start, F.lit(0))
    n_tokens = F.least(block_start + F.col("length"), "size") - first_token
    return (
        offsets.filter("size > 0")
        .withColumn("block", F.explode(F.expr(blocks_expr)))
        .join(slots, ["source_no", "block"])
        .withColumns(
            {"first_token": first_token.cast("int"), "n_tokens": n_tokens.cast("int")}
        )
        .filter("n_tokens > 0")
    )
