"""Streams fed in several deliveries, out of order and with repeats, and stopped at the worst moments."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starcast import store
from starcast.jobs.online_factors import MaintainedFactors
from starcast.operators.als import AlsSettings
from starcast.plans import files_sql, streams, streams_sql
from starcast.plans.inputs import train_ratings
from starcast.sources.tables import SCHEMAS, stream_table
from starcast.store import Store
from starcast.streaming import ratings, scoring
from tests.brute_force import max_abs_diff, group_vectors_by_role
from tests.comparing import assert_matches_sql, run_concurrently, fetch_sql_rows
from tests.datasets import make_arrow_table, generate_edge_case_tables, write_dataset

FEEDS = ("rating_updates", "score_requests")
STREAM_TO_SQL = {
    streams.stream_score_item_cf: streams_sql.STREAM_SCORE_ITEM_CF,
    streams.stream_daily_accuracy: streams_sql.STREAM_DAILY_ACCURACY,
    streams.stream_request_outcomes: streams_sql.STREAM_REQUEST_OUTCOMES,
    streams.stream_request_sessions: streams_sql.STREAM_REQUEST_SESSIONS,
    streams.stream_item_drift_alarms: streams_sql.STREAM_ITEM_DRIFT_ALARMS,
    streams.stream_running_means: streams_sql.STREAM_RUNNING_MEANS,
    streams.stream_latest_ratings: streams_sql.STREAM_LATEST_RATINGS,
    streams.stream_cold_start_rates: streams_sql.STREAM_COLD_START_RATES,
}


class IncrementalDataset:
    """The odd dataset, whose feeds arrive in two shuffled deliveries that overlap by a third."""

    def __init__(self, folder):
        self.path = str(folder)
        self._tables = generate_edge_case_tables()
        for name in FEEDS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            random.Random(0).shuffle(self._tables[name])
        self._write(
            "train_ratings", self._tables["train_ratings"], "train_ratings.parquet"
        )

    def deliver(self, number):
        for name in FEEDS:
            rows = self._tables[name]
            part = rows[len(rows) // 3 :] if number else rows[: 2 * len(rows) // 3]
            self._write(name, part, f"{name}.parquet/{number}.parquet")

    def _write(self, name, rows, file):
        draft = Path(self.path, "draft")
        pq.write_table(make_arrow_table(rows, SCHEMAS[name]), draft)
        draft.rename(Path(self.path, file))


@pytest.fixture
def stops(monkeypatch):
    """Maps a store's path to ``before`` or ``after``: when its next commit kills the job."""
    planned, publish = {}, store.publish_text

    def publish_or_stop(spark, path, text):
        moment = planned.pop(str(Path(path).parents[1]), None)
        if moment != "before":
            publish(spark, path, text)
        if moment:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(store, "publish_text", publish_or_stop)
    return planned


def run_with_crash_recovery(run, path, stops):
    """Lose a batch's commit, then lose Spark's record of the committed batch, then run to the end."""
    for moment in ("before", "after"):
        stops[path] = moment
        with pytest.raises(Exception, match="stopped by the test"):
            run()
    return run()


def test_feeds_end_at_the_batch_result(spark, odd_dir, tmp_path, stops):
    def check(query):
        dataset = IncrementalDataset(tmp_path / query.__name__)
        path = str(tmp_path / f"{query.__name__}-work")
        run = partial(query, spark, dataset.path, path)
        dataset.deliver(0)
        assert not run().isEmpty()
        dataset.deliver(1)
        assert_matches_sql(
            run_with_crash_recovery(run, path, stops), STREAM_TO_SQL[query], odd_dir
        )

    run_concurrently({query: partial(check, query) for query in STREAM_TO_SQL})


def test_a_restart_answers_with_the_same_model_and_sets_bad_requests_aside(
    spark, odd_dir, tmp_path, stops
):
    dataset = IncrementalDataset(tmp_path / "data")
    path = str(tmp_path / "work")

    def run(seed):
        requests = stream_table(spark, dataset.path, "score_requests")
        settings = AlsSettings(3, 2, seed=seed)
        scoring.score_requests_with_als(
            requests, train_ratings(spark, odd_dir), path, settings
        ).awaitTermination()

    dataset.deliver(0)
    run(seed=1)
    dataset.deliver(1)
    run_with_crash_recovery(partial(run, seed=2), path, stops)

    answers = Store(spark, path).read(scoring.RESPONSES).collect()
    rejected = Store(spark, path).read(scoring.REJECTED_REQUESTS).collect()
    everything = fetch_sql_rows(
        "SELECT DISTINCT request_id FROM score_requests", odd_dir
    )
    assert sorted(row[:1] for row in answers + rejected) == sorted(everything)
    assert rejected and not any(row.user_id and row.item_id for row in rejected)
    assert len({row[1:3] for row in answers}) == len({row[1:] for row in answers})


def test_a_restart_scores_from_the_saved_neighborhood_model(spark, odd_dir, tmp_path):
    dataset = IncrementalDataset(tmp_path / "data")
    path = str(tmp_path / "work")
    train = train_ratings(spark, odd_dir)
    for number, given in enumerate(
        [train, train.filter("raise_error('read again') IS NULL")]
    ):
        dataset.deliver(number)
        requests = stream_table(spark, dataset.path, "score_requests")
        scoring.score_requests_with_item_cf(requests, given, path).awaitTermination()
    assert_matches_sql(
        Store(spark, path).read(scoring.RESPONSES),
        streams_sql.STREAM_SCORE_ITEM_CF,
        odd_dir,
    )


def test_online_factors_end_the_same_with_and_without_stops(
    spark, odd_dir, tmp_path, stops
):
    def vectors(name):
        dataset = IncrementalDataset(tmp_path / name)
        path = str(tmp_path / f"{name}-work")

        def run():
            factors = MaintainedFactors(spark, path, AlsSettings(3, 2))
            factors.initialize(train_ratings(spark, odd_dir))
            ratings.merge_update_stream(
                stream_table(spark, dataset.path, FEEDS[0]), factors
            ).awaitTermination()
            return group_vectors_by_role(factors.result().collect())

        dataset.deliver(0)
        run()
        dataset.deliver(1)
        return run_with_crash_recovery(run, path, stops) if name == "stopped" else run()

    stopped, whole = run_concurrently(
        {name: partial(vectors, name) for name in ("stopped", "whole")}
    ).values()
    assert max(max_abs_diff(stopped[role], whole[role]) for role in whole) < 1e-6


def test_a_file_added_to_the_table_of_lines_is_taken_up_once(spark, odd_dir, tmp_path):
    lines = generate_edge_case_tables()["train_lines"]
    work = tmp_path / "work"
    earlier_dir = write_dataset(
        tmp_path, {"train_lines": [row for row in lines if row[1] != lines[0][1]]}
    )
    streams.stream_ingest_rating_files(spark, earlier_dir, str(work))
    grown = streams.stream_ingest_rating_files(spark, odd_dir, str(work))
    assert_matches_sql(grown, streams_sql.STREAM_INGEST_RATING_FILES, odd_dir)

    written = sorted(work.rglob("*"))
    streams.stream_ingest_rating_files(spark, odd_dir, str(work))
    assert sorted(work.rglob("*")) == written and Store(spark, str(work)).version == 2


def test_files_may_arrive_in_any_order(spark, odd_dir, tmp_path, stops):
    folder = tmp_path / "inbox"
    path = str(tmp_path / "work")
    files = {}
    for _, name, line in sorted(generate_edge_case_tables()["train_lines"]):
        files.setdefault(name, []).append(line)
    oldest, middle, newest = sorted(files)

    def run():
        ratings.ingest_folder(spark, str(folder), path).awaitTermination()

    folder.mkdir()
    (folder / middle).write_text("\n".join(files[middle]), encoding="utf-8")
    run()
    for name in (newest, oldest):
        (folder / name).write_text("\n".join(files[name]), encoding="utf-8")
    run_with_crash_recovery(run, path, stops)

    stored = Store(spark, path)
    current = stored.read(ratings.FILE_RATINGS).drop("line_no")
    assert_matches_sql(current, streams_sql.STREAM_INGEST_RATING_FILES, odd_dir)
    malformed = (
        f"SELECT file_name, status, n_lines FROM ({files_sql.VALIDATE_RATING_FILES}) "
        "WHERE dataset = 'train' AND status IN ('short_row', 'empty_id', 'bad_stars')"
    )
    rejected = (
        stored.read(ratings.REJECTED_LINES).groupBy("file_name", "reason").count()
    )
    assert sorted(rejected.collect()) == sorted(fetch_sql_rows(malformed, odd_dir))
