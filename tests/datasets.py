"""Small test datasets. All ids and lines, including the malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.sources.tables import SCHEMAS

EDGE_CASE_IDS = [
    "a",
    "A",
    " a",
    "a ",
    "007",
    "7",
    "x,y",
    'x"y',
    "é",
    "é",
    "～",
    "🍜",
    "n" * 900,
]
EDGE_CASE_STARS = [
    0.0,
    -1.0,
    2.5,
    6.0,
    10.0,
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "u1,i1",
    "u1\ti1\t4",
    ",i1,4",
    'u1,"",4',
    "u1,i1,",
    "u1,i1,NaN",
    "u1,i1,Infinity",
    "u1,i1,1e999",
    "u1,i1,4d",
    "u1,i1,0x4",
    'u1,i1,"4,5"',
    '"u1,i1,4',
    'u1,"i1,4',
    'u2,i2,"3',
    "user,item,stars",
    "u3,i3, +4.0e0 ",
    "u3,i4,.5",
    'u3,i5,2,"a ""long"", note",' + "x" * 20_000,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(list(rows), schema), schema)


def write_dataset(data_dir, tables):
    """Write every table of a dataset as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def deliver(data_dir, name, rows):
    """Append ``rows`` as a new Parquet file to the feed ``name`` in ``data_dir``."""
    feed_dir = data_dir / f"{name}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[name]),
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def generate_ratings(
    seed, n_users, n_items, n_ratings, stars=(1.0, 2.0, 3.0, 4.0, 5.0)
):
    """Generate random ratings, at most one per user-item pair."""
    rng = random.Random(seed)
    pairs = {
        (f"u{rng.randrange(n_users)}", f"i{rng.randrange(n_items)}")
        for _ in range(n_ratings)
    }
    return [(*pair, rng.choice(stars)) for pair in sorted(pairs)]


def generate_clustered_pairs(rng, n_clusters):
    """Yield ``(user, item)`` pairs, mostly within each user's cluster, plus one ``hit`` item shared by all users."""
    for cluster in range(n_clusters):
        for user in range(40):
            yield f"{cluster}/u{user}", "hit"
            for item_cluster in rng.choices(
                [cluster, rng.randrange(n_clusters)], [19, 1], k=8
            ):
                yield f"{cluster}/u{user}", f"{item_cluster}/i{rng.randrange(15)}"


def generate_edge_case_tables(seed=7):
    """Generate all tables with edge-case ids, invalid rows, duplicates, timestamp ties and very large keys."""
    rng = random.Random(seed)

    def generate_id(prefix, cardinality):
        if rng.random() < 0.2:
            return rng.choice([*EDGE_CASE_IDS, None, ""])
        return f"{prefix}{int(cardinality * rng.random() ** 2)}"

    def generate_rating(cardinality):
        stars = (
            rng.choice(EDGE_CASE_STARS)
            if rng.random() < 0.1
            else float(rng.randint(1, 5))
        )
        return generate_id("u", 2 * cardinality), generate_id("i", cardinality), stars

    def generate_timestamp(step):
        return (
            None
            if rng.random() < 0.05
            else datetime(2024, 3, 1) + rng.randrange(40) * step
        )

    def generate_table(n_rows, make_fields, n_duplicates=0):
        rows = [
            (key, *make_fields()) for key in rng.sample(range(-(2**40), 2**40), n_rows)
        ]
        return rows + rng.choices(rows, k=n_duplicates)

    def generate_csv_lines(dataset, row_counts, cardinality):
        lines = []
        for file_index, n_rows in enumerate(row_counts):
            body = [
                ",".join(map(_format_csv_field, generate_rating(cardinality)))
                for _ in range(n_rows)
            ] + EDGE_CASE_LINES
            rng.shuffle(body)
            header = ["﻿user,item,stars", "u1,i1,5", ""][file_index]
            lines += [
                (f"{dataset} {file_index}+%.csv", line) for line in [header, *body]
            ]
        return rng.sample(
            [(2**33 * n, *line) for n, line in enumerate(lines)], len(lines)
        )

    def generate_event(n_fields):
        return (
            *generate_rating(rng.choice([3, 55]))[:n_fields],
            generate_timestamp(timedelta(hours=12)),
            datetime(2024, 4, 1),
        )

    return {
        "train_ratings": generate_table(900, lambda: generate_rating(40)),
        "test_ratings": generate_table(200, lambda: generate_rating(55)),
        "reviews": generate_table(
            700,
            lambda: (*generate_rating(50), generate_timestamp(timedelta(days=9))),
            n_duplicates=30,
        ),
        "rating_updates": generate_table(
            300, lambda: generate_event(3), n_duplicates=40
        ),
        "score_requests": generate_table(
            200, lambda: generate_event(2), n_duplicates=40
        ),
        "train_lines": generate_csv_lines("train", [200, 150, 100], 25),
        "test_lines": generate_csv_lines("test", [60, 40], 30),
    }


def _format_csv_field(value):
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text
