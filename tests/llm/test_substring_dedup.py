import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import queries
from orderlens.llm.anchors import AnchorFragmenter
from orderlens.llm.arrays import byte_view
from orderlens.llm.substring_dedup import remove_duplicate_substrings
from orderlens.llm.suffix_sort import SuffixSorter
from tests.llm import corpora
from tests.support import get_sample_data_dir


def brute_force_dedup(texts, window):
    """Return the removed spans and retained bytes for each text. Expects texts in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", removed_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def outcome(row):
    return [(span["start"], span["end"]) for span in row["removed"]], row["kept"]


def assert_matches_brute_force(spark, texts, window, **settings):
    rows = random.Random(0).sample(list(enumerate(texts)), len(texts))
    result_df = remove_duplicate_substrings(
        corpora.documents(spark, rows), window, **settings
    ).orderBy("doc_id")
    assert list(map(outcome, corpora.collect_records(result_df))) == brute_force_dedup(
        texts, window
    )


@pytest.mark.parametrize("base", [1_000_003, 1])
def test_suffixes_are_sorted_even_if_hashes_collide(base):
    # With a base of 1, all anagrams collide.
    data = bytes(random.Random(3).choices(b"ab", k=700))
    starts = np.arange(600)
    ends = starts + starts % 40
    groups = np.repeat([7, 3, 9], [1, 37, 562])
    sorter = SuffixSorter(base)
    actual = sorter.sort(np.frombuffer(data, np.uint8), starts, ends, groups)

    suffixes = [data[start:end] for start, end in zip(starts, ends)]
    expected = [
        0,
        *(
            i
            for r in (range(1, 38), range(38, 600))
            for i in sorted(r, key=suffixes.__getitem__)
        ),
    ]
    assert actual.order.tolist() == expected
    lcp_lengths = [
        len(os.path.commonprefix([suffixes[a], suffixes[b]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert actual.shared.tolist() == [-1, -1, *lcp_lengths[1:37], -1, *lcp_lengths[38:]]
    assert (sorter.base == base) == (base != 1)


def test_each_window_belongs_to_one_fragment_with_content_defined_anchor():
    text = corpora.generate_text(1, 14_000, "ab").encode()
    data, offsets = byte_view(pa.array([text, b"short", text[500:900], b"a" * 300]))
    anchors_by_window, starts = {}, []
    for batch in AnchorFragmenter(30, 10).fragments(data, offsets):
        for _, start, end, anchor_start, anchor in zip(*batch):
            for pos in range(start, end - 29):
                window_anchor = (anchor, anchor_start - pos)
                assert (
                    anchors_by_window.setdefault(
                        data[pos : pos + 30].tobytes(), window_anchor
                    )
                    == window_anchor
                )
                starts.append(pos)
    assert starts == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - 29)
    ]


@pytest.mark.parametrize(
    "window, group_rows", [(1, 10**6), (12, 10**6), (12, 3), (17, 40)]
)
def test_deduplicates_random_texts_with_frequent_repeats(spark, window, group_rows):
    rng = random.Random(window)
    texts = ["".join(rng.choices("aé", k=rng.randrange(150))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, window, group_rows=group_rows)


@pytest.mark.parametrize("group_rows", [8192, 10])
def test_deduplicates_exact_copies_boilerplate_and_periodic_texts(spark, group_rows):
    line = corpora.generate_text(1, 12)
    passage = corpora.generate_text(2, 60)
    texts = [
        f"{corpora.generate_text(i, 20)} {(line, passage)[i % 2]} {corpora.generate_text(-i - 500, 20)}"
        for i in range(10, 90)
    ]
    texts += [texts[0]] * 30 + [
        "a" * 3000,
        "na" * 900,
        passage[:99],
        passage[:100],
        passage[:50],
        passage[50:120],
    ]
    assert_matches_brute_force(spark, texts, 100, group_rows=group_rows)


def test_preserves_text_between_duplicate_fragments(spark):
    assert_matches_brute_force(spark, ["aWaXaYaaaZ"], 1)


def test_removes_duplicates_at_large_offsets(spark):
    long_text = corpora.generate_text(5, 60_000)
    assert_matches_brute_force(
        spark, [long_text + long_text[70_000:70_400], long_text[300_000:300_150]], 100
    )


def test_handles_edge_case_rows(spark):
    first, second, third = (corpora.generate_text(seed, 40) for seed in range(3))
    rows = [(None, first), (9, first), (1, None), (2, ""), (3, second), (3, second)]
    rows += [(4, third + "!"), (4, third + "?")]
    input_df = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "kept", "removed", "spans"
    )
    results = corpora.collect_records(
        remove_duplicate_substrings(input_df).orderBy("doc_id")
    )
    retained_texts = [row["kept"].decode() for row in results]
    assert retained_texts[:5] + retained_texts[7:] == [
        "",
        "",
        "",
        second,
        second,
        first,
    ]
    assert sorted(map(len, retained_texts[5:7])) == [1, len(third) + 1]
    assert corpora.preserves_conflicting_columns(results)
    assert remove_duplicate_substrings(corpora.documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark):
    rows = sorted(corpora.read_sample_rows("documents"), key=lambda row: row["doc_id"])
    expected = [
        (
            row["doc_id"],
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for row, (spans, retained_bytes) in zip(
            rows, brute_force_dedup([row["text"] for row in rows], 100)
        )
        for n_bytes in [len(row["text"].encode())]
    ]
    assert (
        sorted(
            queries.repeated_passages(spark, get_sample_data_dir("sf0.001")).collect()
        )
        == expected
    )
