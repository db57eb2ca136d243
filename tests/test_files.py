"""Tests for CSV reading and writing, and for the file-based jobs."""

import csv
import gzip
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.functions.csv_fields import parse_leading_fields
from starcast.jobs import ingestion, preparation, rating_jobs
from starcast.plans.inputs import load_test_rows, load_train_rows
from starcast.sources.csv_output import (
    read_csv_output,
    write_predictions,
    write_ratings,
)
from starcast.sources.rating_files import MalformedLineError, read_lines, read_ratings
from starcast.sources.tables import FILE_LINE_SCHEMA, RATING_SCHEMA, read_table
from starcast.store import Store
from tests.datasets import EDGE_CASE_IDS, make_df

PREDICTION_SCHEMA = "user_id string, item_id string, prediction double"

# Synthetic lines, most of them deliberately malformed, with their expected status.
LINE_STATUS_CASES = [
    ("u1,A,5", "header"),
    ('"u,1",A,4', "ok"),
    ('"u""1",A, 4 ,extra', "ok"),
    ("", "blank"),
    ("  ", "blank"),
    ("u1,A", "short_row"),
    ('"u1,A,4', "short_row"),
    ('"",A,4', "empty_id"),
    ("u1,A,", "bad_stars"),
    ("u1,A,NaN", "bad_stars"),
    ("u1,A,4f", "bad_stars"),
    ("u1,A,1e400", "bad_stars"),
    ("u1,A,-1", "out_of_range"),
    ("u1,A,5", "ok"),
]


def read_csv_files(folder):
    """Return the rows of each CSV file in ``folder``, ordered by file name."""
    paths = sorted(Path(folder).glob("*.csv"))
    return [
        list(csv.reader(path.read_text(encoding="utf-8").splitlines()))
        for path in paths
    ]


def test_field_parsing_matches_stdlib_csv_reader(spark):
    rng = random.Random(0)
    lines = {
        "".join(rng.choices('ab ,,""\\é', k=rng.randint(1, 12))) for _ in range(5_000)
    }
    parsed_df = make_df(spark, zip(lines), "line string").select(
        "line", parse_leading_fields(F.col("line"))
    )
    for line, fields in parsed_df.collect():
        expected = next(csv.reader([line]))
        assert fields[:3] == expected[:3] or max(len(fields), len(expected)) < 3, line


def test_read_lines_assigns_line_number_and_status(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text("\r\n".join(line for line, _ in LINE_STATUS_CASES))
    lines = (
        read_lines(spark, str(path)).select("file_name", "line_no", "status").collect()
    )
    assert sorted(lines) == [
        ("ratings.csv", n + 1, status)
        for n, (_, status) in enumerate(LINE_STATUS_CASES)
    ]
    with pytest.raises(MalformedLineError, match="ratings.csv, line 6: short_row"):
        read_ratings(spark, str(path))


def test_line_numbers_are_correct_across_splits_subfolders_and_compression(
    spark, tmp_path, sql_settings
):
    text = "\n".join(f"u{n},i,3" for n in range(1, 2_001))
    (tmp_path / "old").mkdir()
    (tmp_path / "a.csv").write_text(text)
    (tmp_path / "old" / "a.csv").write_text(text)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    sql_settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    rows = read_ratings(spark, str(tmp_path)).select("seq.*", "user_id").collect()
    file_names = ("a.csv", "b.csv.gz", "old/a.csv")
    assert sorted(rows) == [
        (name, n, f"u{n}") for name in file_names for n in range(2, 2_001)
    ]


def test_large_file_is_restored_as_part_files_and_read_as_one(
    spark, tmp_path, many_partitions
):
    archive = [
        (7 * n, "long.csv", f"u{n},i,3")
        for n in random.Random(0).sample(range(1, 501), 500)
    ]
    folder = ingestion.restore_files(
        make_df(spark, archive, FILE_LINE_SCHEMA), str(tmp_path / "files"), 100
    )
    assert len(list(Path(folder).rglob("part-*"))) == 5
    rows = read_ratings(spark, folder).select("seq.*", "user_id").collect()
    assert sorted(rows) == [("long.csv", n, f"u{n}") for n in range(2, 501)]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8"), min_size=1, max_size=8),
        min_size=80,
        max_size=120,
    )
)
def test_arbitrary_ids_round_trip_through_csv(spark, tmp_path_factory, generated_ids):
    ids = [
        *generated_ids,
        *EDGE_CASE_IDS,
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        " ",
        "\t",
        "null",
        "a\nb",
        "a\r\nb",
        "\r",
    ]
    ratings = [
        (user, item, 1 / (n + 3))
        for n, (user, item) in enumerate(zip(ids, reversed(ids)))
    ]
    folder = str(tmp_path_factory.mktemp("csv") / "ratings")
    write_ratings(make_df(spark, ratings, RATING_SCHEMA), folder)
    assert sorted(
        row[:3] for row in read_csv_output(spark, folder, "stars").collect()
    ) == sorted(ratings)


@pytest.mark.parametrize("single_file", [False, True])
def test_written_predictions_are_globally_sorted_bytewise(
    spark, tmp_path, many_partitions, single_file
):
    rows = [
        (user, item, 10 / 3)
        for user in ["u2", "u10", *EDGE_CASE_IDS]
        for item in EDGE_CASE_IDS
    ]
    write_predictions(
        make_df(spark, rows, PREDICTION_SCHEMA), str(tmp_path / "out"), single_file
    )
    part_files = read_csv_files(tmp_path / "out")
    assert (len(part_files) == 1) == single_file
    assert all(lines[0] == ["User ID", "Business ID", "Stars"] for lines in part_files)
    assert [
        (*line[:2], float(line[2])) for lines in part_files for line in lines[1:]
    ] == sorted(rows)


def test_job_output_is_replaced_atomically(spark, tmp_path, stop_before_publishing):
    train_path = tmp_path / "train.csv"
    test_path = tmp_path / "test.csv"
    output_dir = str(tmp_path / "out")
    train_path.write_text("user,item,stars\nu1,A,1\nu1,B,2\nu1,A,5\nbroken\n")
    test_path.write_text("user,item,stars\nu2,C,3\nu2,C,4\nu1,C,0\n")

    def run_job(**options):
        return rating_jobs.run_item_cf_job(
            spark, str(train_path), str(test_path), output_dir, **options
        )

    def read_published_rows():
        return [
            row
            for lines in read_csv_files(Store(spark, output_dir).folder("predictions"))
            for row in lines[1:]
        ]

    with pytest.raises(MalformedLineError, match="train.csv, line 5"):
        run_job(strict=True)
    result = run_job()
    assert result.summary().splitlines() == [
        ">=0 and <1: 1",
        ">=1 and <2: 1",
        ">=3 and <4: 1",
        f"RMSE: {(13.25 / 3) ** 0.5}",
    ]
    assert result.rejected.collect() == [
        ("train", "train.csv", 5, "broken", "short_row")
    ]

    test_path.write_text("user,item,stars\nu3,A,3\n")
    with stop_before_publishing():
        run_job()
    assert read_published_rows() == [
        ["u1", "C", "3.5"],
        ["u2", "C", "3.0"],
        ["u2", "C", "3.0"],
    ]
    run_job()
    assert read_published_rows() == [["u3", "A", "5.0"]]


def test_ingestion_is_idempotent(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user,item,stars\nu1,A,1\nu1,A,1\nu1,,2\n")
    for _ in range(2):
        ingested_df = ingestion.ingest_files(
            spark, {"train": str(tmp_path / "a.csv")}, str(tmp_path / "out")
        )
    assert sorted(ingested_df.collect()) == [
        ("train", "a.csv", n, "u1", "A", 1.0) for n in (2, 3)
    ]
    rejected_df = Store(spark, str(tmp_path / "out")).read(ingestion.REJECTED)
    assert rejected_df.collect() == [("train", "a.csv", 4, "u1,,2", "empty_id")]


def test_train_test_files_are_readable_and_independent_of_row_order(
    spark, odd_dir, tmp_path
):
    reviews_df = read_table(spark, odd_dir, "reviews")
    output_dir = str(tmp_path)
    first_run = sorted(
        preparation.prepare_train_test_files(reviews_df, output_dir, 40, 30).collect()
    )
    rerun_df = preparation.prepare_train_test_files(
        reviews_df.repartition(5), output_dir, 40, 30
    )
    assert sorted(rerun_df.collect()) == first_run
    assert (
        len({row.user_id for row in first_run}) <= 40
        and len({row.item_id for row in first_run}) <= 30
    )
    for split in ("train", "test"):
        split_df = read_ratings(spark, Store(spark, output_dir).folder(split)).drop(
            "seq"
        )
        assert sorted(split_df.collect()) == [
            row[:3] for row in first_run if row.split == split
        ]


def test_encoded_ratings_are_not_published_if_decoding_fails(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_id_dictionary = preparation.id_dictionary
    monkeypatch.setattr(
        preparation,
        "id_dictionary",
        lambda *dfs: original_id_dictionary(*dfs).filter("code != 3"),
    )
    with pytest.raises(RuntimeError, match="do not decode"):
        preparation.encode_ratings(
            load_train_rows(spark, odd_dir),
            load_test_rows(spark, odd_dir),
            str(tmp_path),
        )
    assert Store(spark, str(tmp_path)).version == 0
