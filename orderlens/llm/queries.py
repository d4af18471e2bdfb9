"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Each query returns a compact report, such as sizes and digests, that can be compared between runs.
"""

from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    bpe,
    exact_search,
    mixing,
    simhash,
    substring_dedup,
    url_filter,
    warc,
)
from orderlens.llm.approximate_search import CosineIndex
from orderlens.llm.language_id import LanguageModel
from orderlens.llm.secret_scan import BASE_RULES, BlobLedger
from orderlens.sources.files import join
from orderlens.sources.scratch import create_scratch_folder

# Weights are assigned to sources round-robin. The mix is 1.5 times the size of the corpus.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

# Site-specific rules as (host, path, action).
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Hosts containing any of these words are blocked unless a site rule matches.
BLOCKED_HOST_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def standard_mix(documents: DataFrame) -> mixing.Mix:
    """Plan a mix using the production weights."""

    def get_weights(sources: list[mixing.Source]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mixing.mix_sources(
        documents, get_weights, share=MIX_SHARE, max_epochs=MAX_EPOCHS
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's payload size, digest and record type after a WARC round trip."""
    archive_dir = join(create_scratch_folder(spark, "warc"), "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    unused_cols = ("payload", "url", "date")
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir).drop(*unused_cols)
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return records.select(
        "page_id", *payload_cols, "record_type", "refers_to", "n_segments", "status"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(documents, bpe.Tokenizer.from_file()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product matches for every 20th embedding, quantized to 1/64 steps."""
    quantized = exact_search.quantize("embedding", 64).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    return exact_search.top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, 20
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the standard mix."""
    documents = read_table(spark, data_dir, "documents")
    return standard_mix(documents.select("doc_id", "text", "source")).usage()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(1).alias("held_out")
    )
    model = LanguageModel.fit(documents.filter("NOT held_out"))
    return model.predict(documents.drop("lang")).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest for the base rules, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = BlobLedger(spark, create_scratch_folder(spark, "ledger")).scan(documents)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(
        findings: Column, start: str = "start", end: str = "end"
    ) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f[start], f[end])
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        format_spans(F.col("findings"), "secret_start", "secret_end").alias(
            "value_spans"
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the site rule or fallback host pattern that determined it."""
    rules = [(*rule, 1) for rule in SITE_RULES]
    rules += [(f"*^{word}^*", "", "block", 0) for word in BLOCKED_HOST_WORDS]
    rules_table = pa.table(
        list(zip(*rules)), names=["host", "path", "action", "priority"]
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_site_rule = F.col("rule").isin([host + path for host, path, _ in SITE_RULES])
    return url_filter.apply_url_rules(pages, spark.createDataFrame(rules_table)).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("word_pattern"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of substring deduplication with a 100-byte minimum match."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return substring_dedup.remove_duplicate_substrings(documents, 100).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 nearest cosine neighbours of every 50th embedding using cross-polytope LSH."""
    vectors = read_table(spark, data_dir, "embeddings")
    return CosineIndex(vectors).search(vectors.filter("vec_id % 50 = 0"), 5)
