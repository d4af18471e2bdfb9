import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.support import get_sample_data_dir

# Fake credential, used only for testing.
SECRET = "0123456789abcdef" * 2


def stage_results(spark, docs_df, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(output_dir)).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        results[name] = corpora.collect_records(docs_df)
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    alphabets = {"aa": "abcdefg", "zz": "tuvwxyz"}
    rows = [
        (i, corpora.generate_text(i, 400, alphabets[lang]), lang, source)
        for i, (lang, source) in enumerate([("aa", "a"), ("zz", "b"), ("aa", None)] * 4)
    ]
    text_with_secret = f'{corpora.generate_text(50, 100, "abcdefg")} token = "{SECRET}"'
    rows += [
        (20, None, "aa"),
        (21, "12345", "aa"),
        (22, "Ωμέγα"),
        (23, rows[0][1].upper(), "aa"),
        rows[1],
    ]
    rows += [
        (24, text_with_secret, None, "a"),
        (None, corpora.generate_text(51, 90_000, "tuvwxyz"), "zz", "b"),
        (25, "ö ü", "öö", "a"),
    ]
    input_df = corpora.documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_df = corpora.with_conflicting_columns(
        input_df, "score", "fingerprint", "findings", "token_ids"
    )
    identified, deduplicated, redacted, mixed, encoded = stage_results(
        spark, input_df, tmp_path
    ).values()

    def count_by_id(result):
        return Counter(row["doc_id"] for row in result)

    assert count_by_id(identified) == Counter([*range(12), 1, 23, 24, 25, None])
    assert (
        count_by_id(deduplicated)
        == count_by_id(redacted)
        == Counter([*range(12), 24, 25, None])
    )
    assert [row["text"] for row in redacted if row not in deduplicated] == [
        text_with_secret.replace(SECRET, "[REDACTED]")
    ]
    token_counts = [
        sum(len(row["text"].split()) for row in result) for result in (redacted, mixed)
    ]
    assert token_counts[1] == pytest.approx(1.5 * token_counts[0], abs=2) and set(
        count_by_id(mixed).values()
    ) <= {1, 2}
    for result in (identified, deduplicated, redacted, mixed):
        assert list(result[0]) == input_df.columns
        assert all(row["n_chars"] == len(row["text"]) for row in result)
    assert count_by_id(encoded) == count_by_id(
        mixed
    ) and corpora.preserves_conflicting_columns(encoded)
    assert all(
        row["is_lossless"] and row["n_tokens"] == len(row["token_ids"])
        for row in encoded
    )


def test_handles_empty_input(spark, tmp_path):
    assert not any(
        stage_results(spark, corpora.documents(spark, []), tmp_path).values()
    )


def test_resumes_after_failure_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    started_stages = []
    pending_errors = [OSError("stopped on purpose")]

    def first_stage(spark, docs_df, sf_dir):
        started_stages.append("first")
        return docs_df.filter("doc_id > 1")

    def second_stage(spark, docs_df, sf_dir):
        started_stages.append("second")
        if pending_errors:
            raise pending_errors.pop()
        return docs_df

    def write_documents(*doc_ids):
        table = corpora.table(
            corpora.DOCUMENT_SCHEMA, [(doc_id, "text") for doc_id in doc_ids]
        )
        pq.write_table(table, tmp_path / "documents.parquet")

    def resume_pipeline():
        started_stages.clear()
        rows = corpus_pipeline.resume_run(
            spark, str(tmp_path), str(tmp_path / "stages")
        ).collect()
        return sorted(row.doc_id for row in rows), started_stages

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    write_documents(1, 2)
    with pytest.raises(OSError, match="on purpose"):
        resume_pipeline()
    assert resume_pipeline() == ([2], ["second"])
    assert resume_pipeline() == ([2], [])
    write_documents(1, 2, 3)
    assert resume_pipeline() == ([2, 3], ["first", "second"])
    write_documents()
    assert resume_pipeline() == ([], ["first", "second"])


def test_runs_end_to_end_on_sample_data(spark):
    texts = {row["text"] for row in corpora.read_sample_rows("documents")}
    results = (
        corpus_pipeline.run(spark, get_sample_data_dir("sf0.001"))
        .drop("token_ids")
        .collect()
    )
    assert 0.6 * len(texts) < len({row.doc_id for row in results}) <= len(texts)
    assert all(row.is_lossless for row in results)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources]
)
def test_texts_are_shuffled_once_with_auto_broadcast_disabled(spark, stage):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = stage(session, corpora.documents(session, [(1, "one"), (2, "two")]), "")
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    # Expect one shuffle for the texts and one for the per-document decisions joined to them.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:cast\()?key#\d+(?: as|, \d)", plan
            )
        )
        == 2
    )
