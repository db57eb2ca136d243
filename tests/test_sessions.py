"""Tests for batch and streaming sessionization, including late requests that extend or merge sessions."""

import random
from datetime import datetime, timedelta

import pytest

from starcast.operators.sessions import sessionize
from starcast.plans.streams import stream_request_sessions
from starcast.sources.tables import REQUEST_SCHEMA, stream_table
from starcast.streaming.sessions import track_sessions
from tests.comparing import measuring
from tests.datasets import deliver, make_df

# Two hours before daylight saving time starts in the test time zone.
START = datetime(2024, 3, 10)


def timestamp_at(minutes):
    return START + timedelta(minutes=minutes)


def make_request(request_id, minutes, item="x", user="ann"):
    return request_id, user, item, timestamp_at(minutes), START


def reference_sessionize(requests, gap=timedelta(minutes=30)):
    sessions = []
    for row in sorted(set(requests), key=lambda row: (row[1], row[3], row[0])):
        if (
            not sessions
            or sessions[-1][-1][1] != row[1]
            or row[3] > sessions[-1][-1][3] + gap
        ):
            sessions.append([])
        sessions[-1].append(row)
    return sorted(
        (
            rows[0][1],
            rows[0][0],
            rows[0][3],
            rows[-1][3],
            len(rows),
            len({row[2] for row in rows}),
        )
        for rows in sessions
    )


@pytest.fixture
def sessions_after(spark, tmp_path):
    def process_batch(requests):
        data_dir = deliver(tmp_path, "score_requests", requests)
        return sorted(
            stream_request_sessions(spark, data_dir, str(tmp_path / "work")).collect()
        )

    return process_batch


def test_session_gap_is_inclusive_and_ties_break_by_lowest_request_id(spark):
    requests = [
        make_request(9, -10),
        make_request(4, -10, "y"),
        make_request(1, 20),
        make_request(2, 50 + 1e-6 / 60),
    ]
    requests += [
        make_request(5, 115, user="Ann"),
        make_request(6, 140, user="Ann"),
        make_request(7, 185, user="Ann"),
    ]
    assert sorted(sessionize(make_df(spark, requests, REQUEST_SCHEMA)).collect()) == [
        ("Ann", 5, timestamp_at(115), timestamp_at(140), 2, 1),
        ("Ann", 7, timestamp_at(185), timestamp_at(185), 1, 1),
        ("ann", 2, requests[3][3], requests[3][3], 1, 1),
        ("ann", 4, timestamp_at(-10), timestamp_at(20), 3, 2),
    ]


def test_heavy_user_requests_are_aggregated_before_shuffle(spark):
    columns = ("id AS request_id", "'bot' AS user_id", "string(id % 7) AS item_id")
    timestamp_expr = "TIMESTAMP_NTZ '2024-03-10 00:00:00' + make_dt_interval(0, 0, 0, id) AS requested_at"
    with measuring(spark) as metrics:
        sessions = sessionize(
            spark.range(120_001).selectExpr(*columns, timestamp_expr)
        ).collect()
    assert (
        sessions == [("bot", 0, START, timestamp_at(2_000), 120_001, 7)]
        and metrics["shuffleWriteRecords"] < 1_000
    )


def test_late_requests_extend_and_merge_sessions_without_stale_rows(
    spark, tmp_path, sessions_after
):
    first_batch = [
        make_request(1, 0),
        make_request(2, 60, "y"),
        make_request(3, 61),
        make_request(4, 500),
    ]
    assert [row[1] for row in sessions_after(first_batch)] == [1, 2, 4]
    invalid_rows = [
        (8, "ann", "", timestamp_at(470), START),
        (9, "ann", "x", None, START),
    ]
    assert sessions_after(
        [
            make_request(5, 30, "z"),
            make_request(6, -30),
            make_request(7, 510),
            first_batch[0],
            *invalid_rows,
        ]
    ) == [
        ("ann", 4, timestamp_at(500), timestamp_at(510), 2, 1),
        ("ann", 6, timestamp_at(-30), timestamp_at(61), 5, 3),
    ]
    stream_df = stream_table(spark, str(tmp_path), "score_requests")
    with pytest.raises(ValueError, match="was started with"):
        track_sessions(stream_df, f"{tmp_path}/work", timedelta(hours=1))


def test_out_of_order_stream_matches_reference_after_each_batch(
    sessions_after, few_layers
):
    rng = random.Random(4)
    requests = [
        make_request(n, 10 * rng.randrange(90), f"i{rng.randrange(6)}", f"u{n % 4}")
        for n in range(160)
    ]
    rng.shuffle(requests)
    for end in range(40, 161, 40):
        assert sessions_after(requests[max(end - 50, 0) : end]) == reference_sessionize(
            requests[:end]
        )
