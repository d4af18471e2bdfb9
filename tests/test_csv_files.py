import csv
import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.schemas import create_summary_df
from orderlens.sources.csv_files import (
    NULL_MARKERS,
    read_csv,
    read_written_csv,
    write_csv,
)
from tests.support import assert_tables_equal, to_sorted_rows

COLUMNS = {"id": "int", "text": "string"}
# Synthetic text fragments that a CSV parser could misinterpret as syntax.
TEXT_FRAGMENTS = (
    '"',
    ",",
    "\\",
    "\r",
    "\n",
    "\r\n",
    "\t",
    " ",
    " ",
    "\0",
    "#",
    "'",
    "NA",
    "é",
    "😠",
)
text_strategy = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=5).map(
    "".join
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(text_strategy, st.lists(text_strategy, max_size=2), text_strategy),
        min_size=25,
        max_size=40,
    )
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, records):
    schema = {"first": "string", "terms": "array<string>", "last": "string"}
    df = create_summary_df(spark, records, schema)
    output_dir = f"{tmp_path_factory.mktemp('csv')}/out"
    write_csv(df, output_dir)
    assert_tables_equal(read_written_csv(spark, output_dir, schema), df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_preserves_text_and_partitions_only_in_single_line_mode(
    spark, tmp_path, line_end, line_breaks
):
    fragments = [
        fragment for fragment in TEXT_FRAGMENTS if line_breaks or fragment not in "\r\n"
    ]
    texts = [first + second for first in fragments for second in fragments]
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerow(COLUMNS)
        writer.writerows(
            (float(i), text) for i, text in enumerate([*texts, *NULL_MARKERS])
        )
    expected = list(enumerate(texts + [None] * len(NULL_MARKERS)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    df = read_csv(session, tmp_path / "in.csv", COLUMNS, multi_line=line_breaks)
    assert sorted(to_sorted_rows(df)) == expected
    assert (
        len(set(df.selectExpr("spark_partition_id()").collect())) == 1
    ) == line_breaks


@pytest.mark.parametrize("multi_line", [False, True])
def test_reads_directory_with_mixed_file_layouts(spark, tmp_path, multi_line):
    (tmp_path / "a b.csv").write_bytes(b",id,x.y,x.y,text\n0,1,,,one\n")
    (tmp_path / "b.csv").write_bytes(b'\xef\xbb\xbf"text",extra,id\r\ntwo,x,2.0\r\n')
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"text,id\nthree,3"))
    (tmp_path / "header_only.csv").write_bytes(b"id,text")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "_SUCCESS").touch()
    assert to_sorted_rows(
        read_csv(spark, tmp_path, COLUMNS, multi_line=multi_line)
    ) == [
        (1, "one"),
        (2, "two"),
        (3, "three"),
    ]


@pytest.mark.parametrize("task_bytes", [64, 1 << 27])
def test_unescaped_quotes_parse_consistently_across_partition_sizes(
    spark, tmp_path, task_bytes
):
    record = '1,TV 32" ruim,"linha um\nlinha dois",tela 32"\n'
    (tmp_path / "in.csv").write_text("id,title,text,note\n" + record * 50)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
    df = read_csv(session, tmp_path / "in.csv", COLUMNS)
    assert to_sorted_rows(df) == [(1, "linha um\nlinha dois")] * 50


def test_long_header_is_not_truncated(spark, tmp_path):
    extra_columns = "".join(f"uma_coluna_adicional_número_{i}," for i in range(700))
    (tmp_path / "in.csv").write_bytes(
        f"{extra_columns}id,text\r\n{',' * 700}7,sete\r\n".encode()
    )
    assert to_sorted_rows(read_csv(spark, tmp_path / "in.csv", COLUMNS)) == [
        (7, "sete")
    ]


def test_error_identifies_missing_file_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="orders.csv"):
        read_csv(spark, tmp_path / "orders.csv", COLUMNS)
    (tmp_path / "orders.csv").write_text("id\n1\n")
    with pytest.raises(ValueError, match="orders.csv lacks the columns text"):
        read_csv(spark, tmp_path / "orders.csv", COLUMNS)


def test_write_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"
