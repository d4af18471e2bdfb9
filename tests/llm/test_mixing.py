from collections import Counter

import numpy as np
import pytest

from orderlens.llm import queries
from orderlens.llm.mix_schedule import (
    Schedule,
    capped_targets,
    draw_multinomial_counts,
    permute,
)
from orderlens.llm.mixing import mix_sources
from tests.llm import corpora
from tests.support import get_sample_data_dir


def numbered_words(doc_id, n_words):
    return " ".join(f"{doc_id}:{pos}" for pos in range(n_words))


def test_capped_targets_redistributes_excess_within_caps():
    targets = capped_targets([10, 40, 100, 100, 5], [3, 2, 1, 2, 0], 310, 2)
    assert targets.tolist() == [20, 80, 70, 140, 0]
    assert capped_targets([10, 0], [1, 1], 100, 2).tolist() == [20, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 99)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or np.mean(permutations[0] == permutations[1]) < 0.3


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([60_000, 30_000, 0, 10_050])
    shard_counts = np.array(
        list(draw_multinomial_counts(quotas, 100, np.random.default_rng(0)))
    )
    assert shard_counts.sum(axis=0).tolist() == quotas.tolist()
    assert shard_counts.sum(axis=1).tolist() == [100] * 1000 + [50]
    assert shard_counts[:-1, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.15)


def test_spans_fill_every_slot_and_use_each_block_once_per_epoch():
    schedule = Schedule(
        np.array([1003, 0, 500]), np.array([2006, 0, 621]), 4, 3, seed=1
    )
    batches = (
        batch for span in range(schedule.n_spans) for batch in schedule.slots(span)
    )
    slots = [row for batch in batches for row in batch.to_pylist()]
    assert schedule.span_shards > 1
    assert sorted(3 * row["shard"] + row["slot"] for row in slots) == list(
        range(len(slots))
    )
    assert len(
        {(row["source_no"], row["epoch"], row["block"]) for row in slots}
    ) == len(slots)
    tokens_per_source = [
        sum(row["length"] for row in slots if row["source_no"] == n) for n in range(3)
    ]
    assert tokens_per_source == [2006, 0, 621]


def test_blocks_documents_and_usage_are_consistent(spark):
    sources = ["big"] * 40 + ["small"] * 4 + [None] * 10 + ["unwanted"]
    rows = [
        (i, numbered_words(i, 5 + 7 * i % 60), None, source)
        for i, source in enumerate(sources)
    ]
    weights = {"big": 1, "small": 5, None: 1}
    settings = {"max_epochs": 2, "block_tokens": 16, "shard_blocks": 8}
    mix = mix_sources(corpora.documents(spark, rows), weights, share=0.7, **settings)

    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    tokens_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert tokens_per_doc == Counter({row.doc_id: row.taken for row in usage})
    assert (
        Counter(w for row in mix.taken_documents().collect() for w in row.text.split())
        == word_counts
    )
    for source in set(sources):
        source_rows = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        sample_counts = [
            word_counts[word]
            for _, text, _, doc_source in rows
            if doc_source == source
            for word in text.split()
        ]
        assert (
            set(sample_counts)
            == {"big": {0, 1}, "small": {2}, None: {1, 2}, "unwanted": {0}}[source]
        )
    assert sum(len(block.tokens) != 16 for block in blocks) <= 5
    assert all(
        sources[doc_id] == block.source for block in blocks for doc_id in block.ids
    )

    shuffled_df = corpora.documents(spark, rows[::-1]).repartition(5)
    assert sorted(
        mix_sources(shuffled_df, weights, share=0.7, **settings).usage().collect()
    ) == sorted(usage)
    reseeded_mix = mix_sources(shuffled_df, weights, share=0.7, seed=1, **settings)
    assert sorted(reseeded_mix.usage().collect()) != sorted(usage)


def test_handles_edge_case_rows(spark):
    mixed_whitespace_text = " a\xa0b \x0b c\n"
    long_text = "word " * 300_000
    rows = [
        (1, None),
        (2, " \t"),
        (None, mixed_whitespace_text),
        (3, long_text),
        (4, "", None, "blank"),
        *[(5, "x y")] * 150,
    ]
    input_df = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "taken", "epoch", "pieces"
    )
    mix = mix_sources(
        input_df, lambda sources: [1] * len(sources), share=2, max_epochs=2
    )
    usage = Counter((row.doc_id, row.size, row.taken) for row in mix.usage().collect())
    unique_usage_rows = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 4),
        (3, 300_000, 600_000),
        (4, 0, 0),
    ]
    assert usage == {**dict.fromkeys(unique_usage_rows, 1), (5, 2, 4): 150}
    sampled_docs = corpora.collect_records(mix.taken_documents())
    assert Counter(row["text"] for row in sampled_docs) == {
        mixed_whitespace_text: 2,
        long_text: 2,
        "x y": 300,
    }
    assert list(
        sampled_docs[0]
    ) == input_df.columns and corpora.preserves_conflicting_columns(sampled_docs)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    mix = mix_sources(corpora.documents(spark, []), {})
    assert mix.usage().collect() == mix.blocks().collect() == []
    with pytest.raises(ValueError, match="weight"):
        mix_sources(corpora.documents(spark, [(1, "a")]), {None: -1})


def test_source_mix_query_meets_token_targets(spark):
    rows = corpora.read_sample_rows("documents")
    token_counts = {row["doc_id"]: len(row["text"].encode().split()) for row in rows}
    results = queries.source_mix(spark, get_sample_data_dir("sf0.001")).collect()
    assert {row.doc_id: row.size for row in results} == token_counts
    assert all(row.taken <= 2 * row.size for row in results)

    target_weight_ratios, total_target = set(), 0
    for source_index, source in enumerate(sorted({row["source"] for row in rows})):
        source_rows = [row for row in results if row.source == source]
        assert (
            sum(row.size for row in source_rows)
            == source_rows[0].source_size
            >= source_rows[0].target / 2
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=0.5
        )
        if source_rows[0].target < 2 * source_rows[0].source_size:
            target_weight_ratios.add(
                round(source_rows[0].target / (3, 1, 2)[source_index % 3], 6)
            )
        total_target += source_rows[0].target
    assert len(target_weight_ratios) == 1 and total_target == pytest.approx(
        1.5 * sum(token_counts.values())
    )
