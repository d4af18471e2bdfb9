"""Build a tokenized training mix from raw documents.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. ``run`` checkpoints each result as Parquet in the shared
checkpoint directory, so losing an executor requires recomputing at most one stage. ``resume_run``
writes the checkpoints to a user-provided directory, so they also survive application restarts.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--stages FOLDER]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, simhash
from orderlens.llm.language_id import LanguageModel
from orderlens.llm.queries import read_table, standard_mix
from orderlens.llm.secret_scan import BlobLedger
from orderlens.session import build_session
from orderlens.sources.files import join
from orderlens.sources.scratch import create_scratch_folder, materialize_to_parquet
from orderlens.sources.versions import VersionedFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or no confident match to a labelled language."""
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by SimHash Hamming distance <= 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, keeping all rows and leaving clean ones unchanged."""
    return _refresh_n_chars(
        BlobLedger(spark, create_scratch_folder(spark, "ledger")).redact(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, emitting a document once per epoch that uses any part of it."""
    return _refresh_n_chars(standard_mix(docs).taken_documents())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether the round trip is lossless."""
    encoded = bpe.encode_and_decode(docs, bpe.Tokenizer.from_file())
    metrics = {
        "n_tokens": F.size("token_ids").cast("long"),
        "is_lossless": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return encoded.withColumns(metrics).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def resume_run(spark: SparkSession, sf_dir: str, stages_dir: str) -> DataFrame:
    """Run the pipeline, skipping stages that are already checkpointed in ``stages_dir``.

    A checkpoint is reused only if it is complete and its input files are unchanged. Use a new
    directory after modifying a stage. Checkpoints written before the secret scan are not redacted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoints = VersionedFolder(spark, join(stages_dir, name))
        checkpoint = checkpoints.latest()
        input_digest = _input_files_digest(docs)
        if checkpoint is None or checkpoint.label != input_digest:
            with checkpoints.add(input_digest) as checkpoint:
                stage(spark, docs, sf_dir).write.parquet(
                    checkpoint.path, compression="zstd"
                )
        docs = spark.read.parquet(checkpoint.path)
    return docs


def _input_files_digest(df: DataFrame) -> str:
    """Hash the path, size and modification time of every non-empty input file."""
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    files = df.select(*(f"_metadata.{field}" for field in metadata_fields)).distinct()
    return (
        files.agg(F.hex(F.bit_xor(F.xxhash64(*metadata_fields)))).first()[0] or "empty"
    )


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenized mix")
    parser.add_argument(
        "--stages", help="folder that keeps the stages' results for a restart"
    )
    options = parser.parse_args()
    spark, sf_dir = build_session(), options.data
    tokens = (
        resume_run(spark, sf_dir, options.stages)
        if options.stages
        else run(spark, sf_dir)
    )
    tokens.write.parquet(options.output)


if __name__ == "__main__":
    main()
