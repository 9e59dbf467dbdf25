"""Tests for loading headerless delimited files by column position."""

from itertools import product

import pytest

from tallyhouse.operators.columns import ColumnMismatchError
from tallyhouse.schemas import INT, TEXT, build_schema
from tallyhouse.sources.data_folder import read_table
from tallyhouse.sources.delimited import load_delimited, read_delimited, write_delimited
from tallyhouse.sources.versioned import VersionedTable
from tests.comparing import assert_results_equal, to_sorted_tuples
from tests.made_up import EDGE_CASE_TEXTS, make_df

SCHEMA = build_schema(id=INT, first=TEXT, last=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA)


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_round_trip_preserves_edge_case_strings(spark, table, tmp_path, delimiter):
    texts = [*EDGE_CASE_TEXTS, *map("".join, product('a ,"\\\r\n\t\0', repeat=3))]
    df = make_df(
        spark, SCHEMA, [(row_id, text, text) for row_id, text in enumerate(texts)]
    )
    write_delimited(df, str(tmp_path / "files"), delimiter)
    assert_results_equal(load_delimited(str(tmp_path / "files"), table, delimiter), df)


@pytest.mark.parametrize("line", ["2,b", "2,b,c,d", "two,b,c", '2,"open,c', '2,b,"c"d'])
def test_malformed_line_fails_load_and_leaves_table_unchanged(
    spark, table, tmp_path, line
):
    table.append(make_df(spark, SCHEMA, [(0, "old", "row")]))
    (tmp_path / "file.csv").write_text(f"1,a,b\n{line}\n")
    with pytest.raises(ColumnMismatchError):
        load_delimited(str(tmp_path / "file.csv"), table)
    assert to_sorted_tuples(table.read()) == [(0, "old", "row")]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_lf_and_crlf_line_endings_load_same_rows(table, tmp_path, ending):
    records = [
        "1,a,x",
        "2,b,",
        '3,"two\r\nlines","ends in\r"',
        "",
        '4,"\n\n",""',
        "5, padded ,\uffff ",
    ]
    (tmp_path / "file.csv").write_bytes((ending.join(records) + ending).encode())
    assert to_sorted_tuples(load_delimited(str(tmp_path / "file.csv"), table)) == [
        (1, "a", "x"),
        (2, "b", None),
        (3, "two\r\nlines", "ends in\r"),
        (4, "\n\n", ""),
        (5, " padded ", "\uffff "),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_file_with_quoted_newlines_is_read_in_multiple_splits(
    spark, table, tmp_path, configure
):
    df = make_df(
        spark,
        SCHEMA,
        [(row_id, 'a "line",\n' * (row_id % 40), "x") for row_id in range(100)],
    )
    write_delimited(df.coalesce(1), str(tmp_path / "file"))
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    assert spark.read.text(str(tmp_path / "file")).rdd.getNumPartitions() > 50
    assert_results_equal(load_delimited(str(tmp_path / "file"), table), df)


@pytest.mark.parametrize("split_bytes", [50, 1_000_000])
def test_single_line_records_are_parsed_without_shuffle(
    spark, tmp_path, configure, capsys, split_bytes
):
    texts = ("plain", 'a "quote", here', None, "", "three\n\nlines")
    df = make_df(
        spark, SCHEMA, [(row_id, texts[row_id % 5], "x") for row_id in range(50)]
    )
    write_delimited(df.coalesce(1), str(tmp_path / "file"))
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    parsed_df = read_delimited(spark, str(tmp_path / "file"), SCHEMA)
    parsed_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan text"), plan.count("Window [")) == (1, 1)
    assert "Exchange" not in plan.partition("FileScan text")[0]
    assert_results_equal(parsed_df, df)


def test_load_scans_files_once_and_does_not_cache_across_loads(
    table, tmp_path, monkeypatch
):
    csv_path = tmp_path / "file.csv"
    original_replace = VersionedTable.replace

    def modify_file_then_replace(self, rows):
        csv_path.write_text("2,c,d\n")
        original_replace(self, rows)

    csv_path.write_text("1,a,b\n")
    monkeypatch.setattr(VersionedTable, "replace", modify_file_then_replace)
    assert to_sorted_tuples(load_delimited(str(csv_path), table)) == [(1, "a", "b")]
    assert to_sorted_tuples(load_delimited(str(csv_path), table)) == [(2, "c", "d")]


def test_rejected_file_loads_after_correction(table, tmp_path):
    csv_path = tmp_path / "file.csv"
    # Synthetic record with too few fields.
    csv_path.write_text("1,a\n")
    with pytest.raises(ColumnMismatchError):
        load_delimited(str(csv_path), table)
    csv_path.write_text("1,a,b\n")
    assert to_sorted_tuples(load_delimited(str(csv_path), table)) == [(1, "a", "b")]


@pytest.mark.parametrize("split_bytes", [4, 13, 1_000_000])
@pytest.mark.parametrize("before", ["", "1,a,b\n"])
def test_line_inside_quoted_value_is_not_parsed_as_record(
    table, tmp_path, configure, before, split_bytes
):
    (tmp_path / "file.csv").write_text(f'{before}2,"x\n7,y,z\nx",c\n')
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    expected = [(1, "a", "b")] * bool(before) + [(2, "x\n7,y,z\nx", "c")]
    assert (
        to_sorted_tuples(load_delimited(str(tmp_path / "file.csv"), table)) == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (1, "", None), (1, "\n", "a\nb")] * 2]
)
def test_round_trip_preserves_empty_input_nulls_and_duplicates(
    spark, table, tmp_path, rows
):
    write_delimited(make_df(spark, SCHEMA, rows).coalesce(1), str(tmp_path / "file"))
    assert_results_equal(
        load_delimited(str(tmp_path / "file"), table), make_df(spark, SCHEMA, rows)
    )
