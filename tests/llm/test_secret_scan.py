"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from orderlens.llm import queries
from orderlens.llm.secret_scan import BASE_RULES, BlobLedger, Rule
from tests.llm import corpora

HEX = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "MADEUP01" * 2
PIN_RULE = Rule("pin", r"pin (\d+)", group=1, min_length=4)


def spans(row):
    return [
        (finding["kind"], finding["start"], finding["end"])
        for finding in row["findings"]
    ]


def reference_base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, m in sorted(matches, key=lambda pair: pair[1].start())
    ]


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_update_scans_only_new_blob_and_rule_version_pairs(
    spark, tmp_path, max_broadcast
):
    def update_ledger(rules, rows):
        ledger = BlobLedger(spark, str(tmp_path), rules)
        return ledger.update(
            corpora.documents(spark, rows), max_broadcast=max_broadcast
        )

    initial_rows = [
        (1, "clean"),
        (1, f"pin 1234 {HEX}"),
        (1, "clean"),
        (2, f"pin 1234 {HEX}"),
    ]
    extended_rows = [*initial_rows, (2, "pin 123456"), (3, "clean")]
    stricter_rule = Rule("pin", PIN_RULE.pattern, group=1, min_length=6)
    assert update_ledger(BASE_RULES, initial_rows) == 2 * 3
    assert update_ledger(BASE_RULES, initial_rows) == 0
    assert update_ledger([*BASE_RULES, PIN_RULE], extended_rows) == 2 + 4
    assert update_ledger([*BASE_RULES, stricter_rule], extended_rows) == 3

    ledger = BlobLedger(spark, str(tmp_path), [*BASE_RULES, stricter_rule])
    pair_counts = Counter(
        (row.blob, rule) for row in ledger.entries().collect() for rule in row.rules
    )
    assert len(pair_counts) == pair_counts.total() == 15
    results = corpora.collect_records(
        ledger.scan(corpora.documents(spark, extended_rows))
    )
    expected = {
        "clean": [],
        f"pin 1234 {HEX}": [("hex", 9, 33)],
        "pin 123456": [("pin", 0, 10)],
    }
    assert len(results) == 6 and all(
        spans(row) == expected[row["text"]] for row in results
    )


def test_compaction_preserves_findings_and_drops_retired_rules(spark, tmp_path):
    input_df = corpora.documents(spark, [(1, "clean"), (2, f"pin 1234 {HEX}")])
    BlobLedger(spark, str(tmp_path), [PIN_RULE, BASE_RULES[2]]).update(input_df)
    ledger = BlobLedger(spark, str(tmp_path), BASE_RULES)
    assert ledger.update(input_df) == 2 * 2 and ledger.superseded() == []

    ledger.compact()
    assert ledger.superseded() == [str(tmp_path / f"v00000{n}-scan") for n in (1, 2)]
    entry_sizes = [
        (len(row.rules), len(row.matches)) for row in ledger.entries().collect()
    ]
    assert sorted(entry_sizes) == [(3, 0), (3, 1)] and ledger.update(input_df) == 0
    assert sorted(map(spans, corpora.collect_records(ledger.scan(input_df)))) == [
        [],
        [("hex", 9, 33)],
    ]


def test_ignores_incomplete_scan_output(spark, tmp_path):
    (tmp_path / "v000001-scan").mkdir()
    (tmp_path / "v000001-scan" / "part-0.parquet").write_text("cut off")
    assert (
        BlobLedger(spark, str(tmp_path), [PIN_RULE]).update(
            corpora.documents(spark, [(1, "a")])
        )
        == 1
    )


def test_redacts_and_scans_edge_case_rows(spark, tmp_path):
    padding = "😠 word " * 400_000
    cases = {
        None: None,
        "": "",
        "token: short": "token: short",
        f'{padding}Api_Key = "{HEX}X" é': f'{padding}Api_Key = "[REDACTED]" é',
        f"{AWS_ACCESS_KEY} and ftp://me:made-up@host": "[REDACTED] and ftp://me:[REDACTED]@host",
        "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----.": "[REDACTED].",
        "Bearer eyJmadeup000.eyJmadeup000.madeup000": "Bearer [REDACTED]",
    }
    rows = [(None, text) for text in cases] * 2
    input_df = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "findings", "rules"
    )
    ledger = BlobLedger(spark, str(tmp_path))

    redacted = corpora.collect_records(ledger.redact(input_df))
    assert Counter(row["text"] for row in redacted) == Counter([*cases.values()] * 2)
    assert list(
        redacted[0]
    ) == input_df.columns and corpora.preserves_conflicting_columns(redacted)
    offset = len(padding)
    actual_spans = list(map(spans, corpora.collect_records(ledger.scan(input_df))))
    assert actual_spans.count([]) == 6
    assert (
        actual_spans.count(
            [("assign", offset, offset + 36), ("hex", offset + 11, offset + 35)]
        )
        == 2
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        BlobLedger(spark, str(tmp_path)).scan(corpora.documents(spark, [])).collect()
        == []
    )


def test_secret_findings_query_matches_reference_regexes(spark, tmp_path):
    fragments = [
        "token",
        "toKen",
        "toKen",
        "APIKEY",
        "=",
        " : ",
        '"',
        " ",
        "é",
        "abc",
        HEX[:12],
        "AKIA",
        "MADEUP01",
    ]
    rng = random.Random(1)
    texts = [None, *("".join(rng.choices(fragments, k=60)) for _ in range(1500))]
    pq.write_table(
        corpora.table(corpora.DOCUMENT_SCHEMA, enumerate(texts)),
        tmp_path / "documents.parquet",
    )
    totals = Counter()
    for row, text in zip(
        sorted(queries.secret_findings(spark, str(tmp_path)).collect()),
        texts,
        strict=True,
    ):
        expected = reference_base_spans(text or "")
        kind_counts = Counter(span.partition(":")[0] for span in expected)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.spans == ",".join(expected)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        totals += kind_counts
    assert len(totals) == 3
