"""Incremental secret scanning across all versions of each text, deduplicated by content.

Each distinct text is a blob identified by its SHA-256. A ledger records the rule versions applied
to each blob and the match offsets, but never the secrets themselves. A scan processes only the
(blob, rule version) pairs missing from the ledger, then joins the findings back to all rows.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.rows import make_batched_udf, utf8_bytes
from orderlens.operators.joins import build_key_filter, skew_aware_join
from orderlens.sources.scratch import materialize_to_parquet
from orderlens.sources.versions import Version, VersionedFolder

# At this limit, the broadcast hash table of 32-byte blob hashes is about 130 MB.
MAX_BROADCAST_BLOBS = 1_000_000

_OFFSET_FIELDS = ("start", "end", "secret_start", "secret_end")
_MATCHES_TYPE = f"array<struct<rule: bigint, {', '.join(f'{name}: bigint' for name in _OFFSET_FIELDS)}>>"
_ENTRY_SCHEMA = f"blob binary, rules array<bigint>, matches {_MATCHES_TYPE}"

# Label for a compacted ledger version, which supersedes all earlier versions.
_COMPACTED = "full"


@dataclass(frozen=True)
class Rule:
    """A rule that detects one kind of secret using leftmost non-overlapping regex matches.

    ``group`` is the capture group containing the secret. Secrets shorter than ``min_length`` are
    ignored. Patterns must be valid in both Python and RE2, and character classes are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields that changes whenever the rule does."""
        digest = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], "big", signed=True)

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, end, secret_start, secret_end)`` for each match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield *match.span(), *match.span(self.group)


# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by their published format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/= \r\n]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Rule("bearer", r"\bBearer +([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    Rule("url_password", r"://[A-Za-z0-9._~%-]+:([A-Za-z0-9._~%!$&*+=-]+)@", group=1),
)

DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def blob_hash(text_column: str) -> Column:
    """Return the SHA-256 of a text column. Null and empty texts have the same hash."""
    return F.unhex(F.sha2(utf8_bytes(text_column), 256))


class BlobLedger:
    """A versioned store of scan results in a folder shared by the executors.

    Each scan commits one version, which becomes visible only when complete, so failed scans are
    safe to retry. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        self._spark = spark
        self._scans = VersionedFolder(spark, folder)
        self._rules = {rule.version: rule for rule in rules}
        self._versions = F.array(
            *(F.lit(version).cast("long") for version in self._rules)
        )

    def entries(self) -> DataFrame:
        """Return one row per blob and scan with applied rule versions (``rules``) and ``matches``."""
        paths = [scan.path for scan in self._live_scans()]
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def compact(self) -> None:
        """Merge all scans into one row per blob and drop inactive rule versions.

        Later scans then read a single ledger version. Findings for active rules are unchanged.
        """
        rules, matches = (
            F.flatten(F.collect_list(name)) for name in ("rules", "matches")
        )
        active_rules = F.array_intersect(rules, self._versions).alias("rules")
        active_matches = F.filter(
            matches, lambda m: F.array_contains(self._versions, m["rule"])
        )
        merged = (
            self.entries()
            .groupBy("blob")
            .agg(active_rules, active_matches.alias("matches"))
        )
        with self._scans.add(_COMPACTED) as compacted:
            merged.filter("size(rules) > 0").write.parquet(compacted.path)

    def superseded(self) -> list[str]:
        """List the folders that the ledger no longer reads and that the caller may delete."""
        return self._scans.superseded(min(self._live_scans(), default=None))

    def update(
        self,
        history: DataFrame,
        text_column: str = "text",
        max_broadcast: int = MAX_BROADCAST_BLOBS,
    ) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Deduplicating texts requires a shuffle. If at most ``max_broadcast`` blobs are duplicated or
        already in the ledger, their hashes are broadcast and all other texts skip the shuffle.
        """
        texts = history.select(
            blob_hash(text_column).alias("blob"), F.col(text_column).alias("text")
        )
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("done"))
        )
        blobs = materialize_to_parquet(
            texts.groupBy("blob")
            .count()
            .join(scanned, "blob", "left")
            .select(
                "blob",
                F.array_except(self._versions, F.coalesce("done", F.array())).alias(
                    "rules"
                ),
                F.expr("count > 1 OR done IS NOT NULL").alias("is_familiar"),
            )
        )
        n_pairs, n_seen = blobs.agg(
            F.sum(F.size("rules")), F.count_if("is_familiar")
        ).first()
        if not n_pairs:
            return 0
        if n_seen <= max_broadcast:
            seen_blobs = blobs.filter("is_familiar")
            new_texts = texts.join(
                F.broadcast(seen_blobs.select("blob")), "blob", "left_anti"
            )
            pending = new_texts.withColumn("rules", self._versions).union(
                _get_pending_blob_texts(texts, seen_blobs)
            )
        else:
            pending = _get_pending_blob_texts(texts, blobs)
        with self._scans.add("scan") as scan:
            matches = _find_matches(
                self._rules, F.make_valid_utf8("text"), F.col("rules")
            )
            pending.select("blob", "rules", matches.alias("matches")).write.parquet(
                scan.path
            )
        return n_pairs

    def scan(self, history: DataFrame, text_column: str = "text") -> DataFrame:
        """Update the ledger and add a ``findings`` column, replacing any existing one.

        ``history`` has one row per text version, with arbitrary columns identifying path and
        version. Each finding has the rule's ``kind``, the match's ``start`` and ``end``, and the
        secret's ``secret_start`` and ``secret_end``. Offsets are in code points and end-exclusive.
        Findings are sorted by start, then rule order. All rows are preserved, and null texts have
        no findings.
        """
        self.update(history, text_column)
        joined = self._with_findings(history.drop("findings"), text_column)
        return joined.select(
            "row.*", F.coalesce("findings", F.array()).alias("findings")
        )

    def redact(
        self, history: DataFrame, text_column: str = "text", marker: str = "[REDACTED]"
    ) -> DataFrame:
        """Update the ledger and replace each secret or group of overlapping secrets with ``marker``.

        All rows are preserved. Null texts, texts without findings and other columns are unchanged.
        """

        def hide_secrets(texts: pa.Array, findings: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), findings.to_pylist())
            return pa.array(
                [text and _redact_text(text, spans, marker) for text, spans in pairs],
                pa.string(),
            )

        self.update(history, text_column)
        text = F.col(f"row.{text_column}")
        flagged_text = F.when(F.isnotnull("findings"), F.make_valid_utf8(text))
        redacted = F.coalesce(
            make_batched_udf(hide_secrets, "string")(flagged_text, "findings"), text
        )
        joined = self._with_findings(history, text_column)
        return joined.select(
            F.col("row").withField(text_column, redacted).alias("row")
        ).select("row.*")

    def _live_scans(self) -> list[Version]:
        scans = self._scans.versions()
        base_version = max(
            (scan.number for scan in scans if scan.label == _COMPACTED), default=0
        )
        return [scan for scan in scans if scan.number >= base_version]

    def _with_findings(self, history: DataFrame, text_column: str) -> DataFrame:
        """Join each ``row`` to its blob's findings for the active rules (null if there are none)."""
        kinds = F.array(*(F.lit(rule.kind) for rule in self._rules.values()))

        def to_finding(match: Column) -> Column:
            kind = kinds[match["rule_no"] - 1].alias("kind")
            return F.struct(kind, *(match[name].alias(name) for name in _OFFSET_FIELDS))

        sorted_matches = F.sort_array(
            F.collect_set(F.struct("start", "rule_no", *_OFFSET_FIELDS[1:]))
        )
        findings = (
            self.entries()
            .select("blob", F.inline("matches"))
            .withColumn("rule_no", F.array_position(self._versions, F.col("rule")))
            .filter("rule_no > 0")
            .groupBy("blob")
            .agg(F.transform(sorted_matches, to_finding).alias("findings"))
        )
        keyed = history.select(
            blob_hash(text_column).alias("blob"), F.struct("*").alias("row")
        )
        return skew_aware_join(keyed, materialize_to_parquet(findings), "blob")


def _get_pending_blob_texts(texts: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return one row per blob with pending rules, including its text."""
    pending = blobs.filter("size(rules) > 0").select("blob", "rules")
    return (
        build_key_filter(pending)(texts, "blob")
        .dropDuplicates(["blob"])
        .join(pending, "blob")
    )


def _find_matches(
    rules: dict[int, Rule], text: Column, pending_versions: Column
) -> Column:
    """Apply each text's pending rules, using RE2 as a linear-time prefilter."""

    def scan_blobs(texts: pa.Array, versions: pa.ListArray) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for version, rule in rules.items():
            pending = pc.list_parent_indices(versions).filter(
                pc.equal(versions.flatten(), version)
            )
            for i in pending.filter(
                pc.match_substring_regex(texts.take(pending), rule.pattern)
            ).tolist():
                matches[i] += [
                    (version, *offsets) for offsets in rule.find(texts[i].as_py())
                ]
        fields = [(name, pa.int64()) for name in ("rule", *_OFFSET_FIELDS)]
        return pa.array(matches, pa.list_(pa.struct(fields)))

    return make_batched_udf(scan_blobs, _MATCHES_TYPE)(text, pending_versions)


def _redact_text(text: str, findings: list[dict], marker: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (span["secret_start"], span["secret_end"]) for span in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
