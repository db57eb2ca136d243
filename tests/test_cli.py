"""End-to-end CLI tests: prepare, validate, predict, train, score, recommend and erase."""

import pytest

from starcast import cli
from starcast.sources.csv_output import read_csv_output
from tests.comparing import fetch_sql_rows


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Return a helper that runs a CLI command and parses its ``name: value`` output lines."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return [
            tuple(line.split(": ", 1)) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_pipeline_from_review_dump_to_predictions(spark, run, odd_dir, tmp_path):
    fast_als_args = ("--rank", 3, "--iterations", 2)
    split_dirs = dict(run("prepare", f"{odd_dir}/reviews.parquet", tmp_path / "split"))
    n_test = read_csv_output(spark, split_dirs["test"], "stars").count()
    assert (
        run("validate", split_dirs["train"], "--strict")[0][1]
        == "1 header, first at line 1"
    )

    jobs = {
        "item-cf": ("--mode", "pearson", "--neighbors", 10),
        "als": (*fast_als_args, "--single-file"),
    }
    for command, options in jobs.items():
        output = dict(
            run(
                command,
                split_dirs["train"],
                split_dirs["test"],
                tmp_path / command,
                *options,
            )
        )
        assert (
            sum(int(n) for label, n in output.items() if label.startswith(">="))
            == n_test
        )
        assert float(output["RMSE"]) > 0 and output["rejected lines"] == "0"
        assert (
            read_csv_output(spark, output["predictions"], "prediction").count()
            == n_test
        )

    run("train", split_dirs["train"], tmp_path / "model", *fast_als_args)
    output = dict(
        run(
            "score",
            tmp_path / "model",
            f"{odd_dir}/score_requests.parquet",
            tmp_path / "scores",
        )
    )
    pairs_sql = "SELECT DISTINCT user_id, item_id FROM score_requests WHERE user_id <> '' AND item_id <> ''"
    predictions = read_csv_output(spark, output["predictions"], "prediction").collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        fetch_sql_rows(pairs_sql, odd_dir)
    )


def test_user_cf_recommend_and_erase_commands(spark, run, tmp_path):
    train_path, test_path, users_path = (
        tmp_path / name for name in ("train.csv", "test.csv", "users")
    )
    train_path.write_text("user,item,stars\na,x,1\na,y,3\nb,x,2\nb,y,4\nb,z,6\n")
    test_path.write_text("user,item,stars\na,z,5\n")
    assert (
        dict(
            run("user-cf", train_path, test_path, tmp_path / "stars", "--neighbors", 1)
        )["RMSE"]
        == "1.0"
    )

    output = dict(
        run(
            "recommend",
            train_path,
            test_path,
            tmp_path / "lists",
            "--iterations",
            1,
            "--confidence",
            5,
        )
    )
    assert output["implicit"] == output["popularity"] == "recall 1.0 (1 of 1)"
    assert [row[:3] for row in spark.read.parquet(output["lists"]).collect()] == [
        ("a", 1, "z")
    ]

    spark.createDataFrame([("b",)], "user_id string").write.parquet(str(users_path))
    assert run("index", train_path, tmp_path / "stored") == [("version", "1")]
    output = run("erase", tmp_path / "stored", users_path, "--purge")
    assert (
        sum(
            name == "expire" and "v0000000001" in directory
            for name, directory in output
        )
        == 4
    )


def test_strict_validation_exits_with_file_name_and_line_number(run, tmp_path):
    (tmp_path / "ratings.csv").write_text("user,item,stars\nu1,A,five\n")
    with pytest.raises(SystemExit, match="ratings.csv, line 2: bad_stars"):
        run("validate", tmp_path, "--strict")
