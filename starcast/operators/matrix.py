"""The integer-encoded rating matrix used as input to the models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.parcels import last_of_each
from starcast.operators import buckets
from starcast.operators.fallbacks import with_entity_columns
from starcast.operators.joins import broadcast_if_small, is_broadcastable, lookup_join
from starcast.operators.means import entity_means
from starcast.operators.ordering import with_global_row_number
from starcast.operators.ratings import (
    PAIR_KEY,
    unpivot_roles,
    distinct_pairs,
    deduplicate_by_pair,
    get_latest_ratings,
    select_role,
    filter_valid_ratings,
)
from starcast.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_measure,
)

BUSY_USER_RATINGS = 1_000
# Above this many ratings, ids are encoded by joining on their hashes.
DIRECT_ENCODING_THRESHOLD = 200_000
# Above this many ratings, rows are also packed before shuffling.
UNPACKED_RATINGS = 1_000_000

_ROLE_BY_COLUMN = {
    "user_id": "user",
    "rater_id": "user",
    "item_id": "item",
    "neighbor_id": "item",
}


def is_heavy_user() -> Column:
    """Return whether ``user_n`` marks a user with too many co-ratings to enumerate cheaply."""
    return F.col("user_n") > BUSY_USER_RATINGS


@dataclass(frozen=True)
class RatingMatrix:
    """Integer-encoded ratings with their counts. Build it once and reuse it across requests.

    Models scan the ratings many times or expand them into co-ratings, so within the matrix every
    id is replaced by its position in the sorted list of all ids. Codes therefore break ties as the
    ids would, the encoding is deterministic, and large shuffles contain no strings.

    ``ratings`` has the encoded ``user_id, item_id``, ``stars, user_n, item_n``, and ``centered``
    (the rating minus the item's rounded mean). ``entities`` has ``role, id, code, n, total, mean``.
    ``ordinary_cost`` and ``busy_cost`` count the rows a self-join on user would compare for regular
    and heavy users, respectively.
    """

    ratings: DataFrame
    entities: DataFrame
    n_ratings: int
    mean_stars: float
    longest_history: int
    ordinary_cost: float
    busy_cost: float

    @classmethod
    def build(cls, ratings: DataFrame, *extra_columns: str) -> "RatingMatrix":
        """Build a matrix from ratings that are unique per pair, preserving ``extra_columns``."""
        staged, metrics = materialize_and_measure(
            ratings.select(*PAIR_KEY, "stars", *extra_columns), rows=F.count("*")
        )
        entities = with_global_row_number(entity_means(staged), ["role", "id"], "code")
        if metrics["rows"] > DIRECT_ENCODING_THRESHOLD and _are_hashes_unique(entities):
            joined = _join_entities_by_hash(
                _with_hashed_ids(staged), entities, metrics["rows"]
            )
        else:
            joined = with_entity_columns(staged, entities, "code", "n", "mean")
        matrix = cls._of(joined, entities, *extra_columns)
        drop_materialized(staged)
        return matrix

    @classmethod
    def of_log(cls, log: DataFrame, compact: bool = False) -> "RatingMatrix":
        """Build a matrix from the latest ratings in a stored log, which is scanned several times.

        A large log is deduplicated on hashed ids, so no rating is shuffled or written with a string.
        Set ``compact`` to store the encoded ratings compactly if they are only scanned, as in model fitting.
        """
        if (n_rows := log.count()) <= UNPACKED_RATINGS:
            return cls.build(get_latest_ratings(log))
        rows = filter_valid_ratings(log).select(*PAIR_KEY, "stars", "seq")
        latest = _deduplicate_by_hash(rows, n_rows)
        staged, metrics = materialize_and_measure(
            latest, compact=True, rows=F.count("*")
        )
        entities = with_global_row_number(
            _compute_means_by_hash(rows, staged, n_rows), ["role", "id"], "code"
        )
        # Check for hash collisions: two colliding ids would each count the ratings of both.
        if entities.agg(F.sum("n")).first()[0] == 2 * metrics["rows"]:
            matrix = cls._of(
                _join_entities_by_hash(staged, entities, metrics["rows"]),
                entities,
                compact=compact,
            )
        else:
            matrix = cls.build(get_latest_ratings(log))
        drop_materialized(staged)
        return matrix

    @classmethod
    def _of(
        cls,
        joined: DataFrame,
        entities: DataFrame,
        *extra_columns: str,
        compact: bool = False,
    ) -> "RatingMatrix":
        encoded = joined.selectExpr(
            "user_code AS user_id",
            "item_code AS item_id",
            "stars",
            "user_n",
            "item_n",
            "stars - rint(item_mean) AS centered",
            *extra_columns,
        )
        cost = F.col("user_n").cast("double")
        encoded, metrics = materialize_and_measure(
            encoded,
            compact=compact,
            n_ratings=F.count("*"),
            mean_stars=F.avg("stars"),
            longest_history=F.max("user_n"),
            ordinary_cost=F.sum(F.when(~is_heavy_user(), cost)),
            busy_cost=F.sum(F.when(is_heavy_user(), cost)),
        )
        return cls(
            encoded, entities, **{name: value or 0 for name, value in metrics.items()}
        )

    @property
    def cost(self) -> float:
        """The number of rows a self-join on user would compare."""
        return self.ordinary_cost + self.busy_cost

    @property
    def most_item_pairs(self) -> float:
        """An upper bound on the number of item pairs that have a common rater."""
        return (self.cost + self.n_ratings) / 2

    @property
    def is_lopsided(self) -> bool:
        """Whether heavy users account for most co-ratings. If not, co-ratings grow linearly with ratings."""
        return self.busy_cost > self.ordinary_cost

    @property
    def is_dominated(self) -> bool:
        """Whether the matrix is so skewed that heavy users have too many co-ratings even when packed."""
        return (
            self.is_lopsided
            and self.busy_cost > self.n_ratings * BUSY_USER_RATINGS / 10
        )

    def side(self, role: str, *columns: str) -> DataFrame:
        """Return the encoded ``<role>_id`` of every user or item, with ``<role>_<column>`` from ``entities``."""
        renamed = (f"{name} AS {role}_{name}" for name in columns)
        return self.entities.filter(F.col("role") == role).selectExpr(
            f"code AS {role}_id", *renamed
        )

    def requests(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct ``pairs`` as encoded ``user_id, item_id``, with their counts and means.

        The ``asked`` struct holds the original ids. Unknown ids get unique negative codes.
        """
        enriched = with_entity_columns(
            distinct_pairs(pairs), self.entities, "code", "n", "mean"
        )
        return materialize(
            enriched.selectExpr(
                "coalesce(user_code, -1 - monotonically_increasing_id()) AS user_id",
                "coalesce(item_code, -1 - monotonically_increasing_id()) AS item_id",
                "struct(user_id, item_id) AS asked",
                "user_n",
                "item_n",
                "user_mean",
                "item_mean",
            )
        )

    def encode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in ``columns`` with their codes; unknown ids become null."""
        return self._translate(rows, columns, "id", "code")

    def decode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the codes in ``columns`` with their ids."""
        return self._translate(rows, columns, "code", "id")

    def decode_answers(
        self,
        rows: DataFrame,
        requests: DataFrame,
        column: str,
        are_ranked: bool = False,
    ) -> DataFrame:
        """Restore the original ids on result rows for :meth:`requests`, and :meth:`decode` ``column``.

        The output is clustered by request, so Parquet stores each request's ids once and no shuffle repeats
        them. Rows that ``are_ranked`` within their request are already co-located and are joined in place.
        """

        def restore_request_ids(encoded: DataFrame) -> DataFrame:
            request_ids = requests.select(*PAIR_KEY, "asked")
            joined = (
                encoded.join(request_ids, PAIR_KEY, "left")
                if are_ranked
                else lookup_join(encoded, request_ids, PAIR_KEY)
            )
            return joined.withColumns(
                {name: F.col("asked")[name] for name in PAIR_KEY}
            ).select(rows.columns)

        if is_broadcastable(
            self.entities.filter(F.col("role") == _ROLE_BY_COLUMN[column]), "id"
        ):
            return self._translate(
                restore_request_ids(rows), (column,), "code", "id", broadcasting=True
            )
        return restore_request_ids(self.decode(rows, column))

    def decode_many(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Decode a table with far more rows than distinct ids, avoiding shuffles of string ids.

        Rows are clustered by the first column, so that Parquet stores each of its ids once. The ids of
        the other columns are broadcast if their measured size allows.
        """
        return self._translate(
            self.decode(rows, columns[0]), columns[1:], "code", "id", broadcasting=True
        )

    def decode_gathered(self, pairs: DataFrame) -> DataFrame:
        """Decode item pairs like :meth:`decode_many`, preserving their existing clustering by ``item_id``."""
        return self._translate(
            pairs, ("neighbor_id", "item_id"), "code", "id", broadcasting=True
        )

    def _translate(
        self,
        rows: DataFrame,
        columns: tuple[str, ...],
        old: str,
        new: str,
        broadcasting: bool = False,
    ) -> DataFrame:
        for column in columns:
            lookup = self.entities.filter(F.col("role") == _ROLE_BY_COLUMN[column])
            lookup = broadcast_if_small(lookup, "id") if broadcasting else lookup
            joined = lookup_join(
                rows, lookup.select(old, new).toDF(column, "_new"), column
            )
            rows = joined.withColumn(column, F.col("_new")).select(rows.columns)
        return rows


def _deduplicate_by_hash(rows: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest of the valid ``rows`` per hashed pair, co-located by user except for hot keys."""
    rows, n_buckets = _with_hashed_ids(rows), buckets.get_bucket_count(
        rows.sparkSession, n_rows
    )
    hot_keys = buckets.find_hot_keys(rows, "user_id")
    latest_hot_rows = deduplicate_by_pair(
        rows.join(hot_keys, "user_id", "left_semi"), "seq"
    ).select(*PAIR_KEY, "stars")
    regular_rows = rows.join(hot_keys, "user_id", "left_anti")
    payloads = buckets.pack_rows(
        regular_rows.withColumn("bucket", buckets.hash_bucket(n_buckets, "user_id"))
    )
    user_buckets = buckets.group_by_bucket(payloads, n_buckets)
    return user_buckets.applyInArrow(
        lambda bucket: last_of_each(bucket, PAIR_KEY, "seq"), latest_hot_rows.schema
    ).union(latest_hot_rows)


def _compute_means_by_hash(
    rows: DataFrame, ratings: DataFrame, n_rows: int
) -> DataFrame:
    """Compute ``entity_means`` for ratings with hashed ids, recovering the original ids from ``rows``."""
    id_lookup = unpivot_roles(rows).select(
        _hash_id("id").alias("digest"), "role", F.col("id").cast("binary")
    )
    stars = unpivot_roles(ratings, "stars").selectExpr(
        "id AS digest", "role", "1L AS n", "stars AS total"
    )
    n_buckets = buckets.get_bucket_count(rows.sparkSession, 2 * n_rows)
    totals = buckets.packed_join_sums(id_lookup, stars, ["digest", "role"], n_buckets)
    return totals.selectExpr(
        "role", "string(id) AS id", "n", "total", "total / n AS mean"
    )


def _join_entities_by_hash(
    ratings: DataFrame, entities: DataFrame, n_ratings: int
) -> DataFrame:
    """Join on hashed ids to add each rating's user and item ``code`` and ``n``, and the ``item_mean``."""
    entities = entities.withColumn("id", _hash_id("id"))
    if n_ratings <= UNPACKED_RATINGS:
        return with_entity_columns(ratings, entities, "code", "n", "mean")
    n_buckets = buckets.get_bucket_count(ratings.sparkSession, n_ratings)
    users = select_role(entities, "user", "code", "n")
    items = select_role(entities, "item", "code", "n", "mean")
    ratings = buckets.packed_lookup(
        ratings, users, "user_id", "user_n", n_buckets
    ).drop("user_id")
    return buckets.packed_lookup(ratings, items, "item_id", "item_n", n_buckets)


def _are_hashes_unique(entities: DataFrame) -> bool:
    return (
        entities.groupBy("role", _hash_id("id")).count().filter("count > 1").isEmpty()
    )


def _with_hashed_ids(ratings: DataFrame) -> DataFrame:
    """Replace each id with its 64-bit hash."""
    return ratings.withColumns({name: _hash_id(name) for name in PAIR_KEY})


def _hash_id(column: str) -> Column:
    return F.when(F.isnotnull(column), F.xxhash64(column))
