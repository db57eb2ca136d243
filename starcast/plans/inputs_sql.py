"""DuckDB CTEs and subquery builders shared by the other ``*_sql`` modules.

They implement the definitions as directly as possible, without optimizing for scale, to provide an
independent check of the Spark jobs.
"""

HAS_IDS = "user_id <> '' AND item_id <> ''"
IS_VALID_RATING = f"{HAS_IDS} AND isfinite(stars)"

INPUT_CTES = f"""
train_rows AS (FROM train_ratings WHERE {IS_VALID_RATING}),
test AS (FROM test_ratings WHERE {IS_VALID_RATING}),
test_pairs AS (SELECT DISTINCT user_id, item_id FROM test),
train AS (
  FROM train_rows QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq DESC) = 1
)"""

DUMP_CTE = f"""
dump AS (
  FROM reviews WHERE {IS_VALID_RATING}
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY review_id DESC) = 1
)"""

FEED_CTES = f"""
requests AS (SELECT DISTINCT * FROM score_requests WHERE {HAS_IDS}),
updates AS (SELECT DISTINCT * FROM rating_updates WHERE {IS_VALID_RATING} AND rated_at IS NOT NULL),
winners AS (
  FROM updates
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, update_id DESC) = 1
),
merged AS (
  SELECT user_id, item_id, coalesce(w.stars, t.stars) AS stars, update_id, t.stars AS previous_stars
  FROM train t FULL JOIN winners w USING (user_id, item_id)
)"""


def unpivot_roles_sql(relation: str) -> str:
    """Build a subquery that unpivots each row into a user row and an item row, keyed by ``role, id``."""
    return f"""(
  SELECT 'user' AS role, user_id AS id, * FROM {relation}
  UNION ALL SELECT 'item', item_id, * FROM {relation}
)"""


def means_sql(ratings: str, role: str) -> str:
    """Build a subquery for the rating count, total and mean per user or item."""
    return f"""(
  SELECT {role}_id, count(*) AS n, sum(stars) AS total, sum(stars) / count(*) AS mean
  FROM {ratings} GROUP BY {role}_id
)"""


def mean_baseline_sql(relation: str) -> str:
    """Build a subquery that adds mean baseline predictions from the training set to ``relation``."""
    return f"""(
  SELECT r.*,
    coalesce((u.total + i.total) / (u.n + i.n), i.mean, u.mean, 3.0) AS prediction,
    CASE WHEN u.n + i.n > 0 THEN 'pooled_mean' WHEN i.n > 0 THEN 'item_mean'
         WHEN u.n > 0 THEN 'user_mean' ELSE 'default' END AS source
  FROM {relation} r
  LEFT JOIN {means_sql("train", "user")} u USING (user_id)
  LEFT JOIN {means_sql("train", "item")} i USING (item_id)
)"""


def error_report_sql(scored: str) -> str:
    """Build a subquery for the non-empty error buckets of ``scored`` and its overall MSE and RMSE."""
    return f"""(
  SELECT bucket,
    CASE WHEN bucket = 5 THEN '>=4:' ELSE format('>={{}} and <{{}}:', bucket - 1, bucket) END AS label,
    count(*) AS n,
    sum(sum(error * error)) OVER () / sum(count(*)) OVER () AS mse,
    sqrt(mse) AS rmse
  FROM (
    SELECT stars - prediction AS error, least(floor(round(abs(error), 9)), 4)::INT + 1 AS bucket
    FROM {scored}
  )
  GROUP BY bucket
)"""


def weights(ratings: str, mode: str = "diluted") -> str:
    """Build a subquery for similarity weights of co-rated items, including both directions and self-pairs.

    Centered ratings are multiplied by their divisor, which leaves weights unchanged and keeps zeros exact.
    """
    count_a, count_b = (
        ("count(*) OVER pair",) * 2 if mode == "pearson" else ("a.raters", "b.raters")
    )
    denominator = (
        "arg_max(abs(x * y), user_id)"
        if mode == "as_coded"
        else "sqrt(sum(x * x) * sum(y * y))"
    )
    ratings_with_counts = (
        f"(SELECT *, count(*) OVER (PARTITION BY item_id) AS raters FROM {ratings})"
    )
    return f"""(
  SELECT item_id, neighbor_id, count(*) AS n_corated,
    coalesce(round(sum(x * y) / nullif({denominator}, 0), 9), 0) + 0 AS weight
  FROM (
    SELECT user_id, a.item_id, b.item_id AS neighbor_id,
      {count_a} * a.stars - sum(a.stars) OVER pair AS x,
      {count_b} * b.stars - sum(b.stars) OVER pair AS y
    FROM {ratings_with_counts} a JOIN {ratings_with_counts} b USING (user_id)
    WINDOW pair AS (PARTITION BY a.item_id, b.item_id)
  )
  GROUP BY item_id, neighbor_id
)"""


def candidates(pairs: str, ratings: str = "train", mode: str = "diluted") -> str:
    """Build a subquery ranking all items rated by each pair's user by similarity to the target item."""
    return f"""(
  SELECT p.user_id, p.item_id, r.item_id AS neighbor_id, r.stars AS neighbor_stars,
    coalesce(w.weight, 0) AS weight,
    row_number() OVER (
      PARTITION BY p.user_id, p.item_id ORDER BY coalesce(w.weight, 0) DESC, r.item_id
    )::INT AS rank
  FROM (SELECT DISTINCT user_id, item_id FROM {pairs}) p
  JOIN {ratings} r USING (user_id)
  LEFT JOIN {weights(ratings, mode)} w ON w.item_id = p.item_id AND w.neighbor_id = r.item_id
)"""


def item_cf_sql(
    relation: str,
    ratings: str = "train",
    mode: str = "diluted",
    k: int = 25,
    default: float = 3.0,
) -> str:
    """Build a subquery that adds item-based collaborative filtering predictions to ``relation``."""
    return f"""(
  SELECT r.*, coalesce(s.score, u.mean, i.mean, {default}) AS prediction,
    CASE WHEN s.score IS NOT NULL THEN 'neighbors' WHEN u.n > 0 THEN 'user_mean'
         WHEN i.n > 0 THEN 'item_mean' ELSE 'default' END AS source
  FROM {relation} r
  LEFT JOIN (
    SELECT user_id, item_id,
      nullif(sum(neighbor_stars * round(weight * 1e9)), 0) / sum(abs(round(weight * 1e9))) AS score
    FROM {candidates(relation, ratings, mode)} WHERE rank <= {k} GROUP BY user_id, item_id
  ) s USING (user_id, item_id)
  LEFT JOIN {means_sql(ratings, "user")} u USING (user_id)
  LEFT JOIN {means_sql(ratings, "item")} i USING (item_id)
)"""


def similar_raters_sql(pairs: str, ratings: str = "train", k: int = 25) -> str:
    """Build a subquery for the top ``k`` other raters of each pair's item by correlation with its user."""
    return f"""(
  SELECT p.user_id, p.item_id,
    row_number() OVER (PARTITION BY p.user_id, p.item_id ORDER BY weight DESC, rater_id)::INT AS rank,
    rater_id, weight, r.stars - m.mean AS deviation
  FROM (SELECT DISTINCT user_id, item_id FROM {pairs}) p
  JOIN (
    SELECT a.user_id, b.user_id AS rater_id, round(corr(a.stars, b.stars), 9) AS weight
    FROM {ratings} a JOIN {ratings} b USING (item_id)
    WHERE a.user_id <> b.user_id AND a.user_id IN (SELECT user_id FROM {pairs})
    GROUP BY ALL HAVING isfinite(weight) AND weight > 0
  ) w USING (user_id)
  JOIN {ratings} r ON r.user_id = rater_id AND r.item_id = p.item_id
  JOIN {means_sql(ratings, "user")} m ON m.user_id = rater_id
  QUALIFY rank <= {k}
)"""


def user_cf_sql(
    relation: str, ratings: str = "train", k: int = 25, damping: float = 0
) -> str:
    """Build a subquery that adds user-based collaborative filtering predictions to ``relation``."""
    return f"""(
  SELECT r.*, coalesce(u.mean + s.shift, u.mean, i.mean, 3.0) AS prediction,
    CASE WHEN s.shift IS NOT NULL THEN 'neighbors' WHEN u.n > 0 THEN 'user_mean'
         WHEN i.n > 0 THEN 'item_mean' ELSE 'default' END AS source
  FROM {relation} r
  LEFT JOIN (
    SELECT user_id, item_id, sum(weight * deviation) / (sum(weight) + {damping}) AS shift
    FROM {similar_raters_sql(relation, ratings, k=k)} GROUP BY user_id, item_id
  ) s USING (user_id, item_id)
  LEFT JOIN {means_sql(ratings, "user")} u USING (user_id)
  LEFT JOIN {means_sql(ratings, "item")} i USING (item_id)
)"""


def validated_lines_sql(dataset: str) -> str:
    """Build a subquery for the number, parsed fields and status of each line in ``<dataset>_lines``."""
    field_regex = '("(?:[^"]|"")*"(?:[^",][^,]*)?|"(?:[^"]|"")*$|[^",][^,]*|)'
    quoted_regex = '^"((?:[^"]|"")*)"?(.*)'
    return rf"""(
  SELECT '{dataset}' AS dataset, file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
    fields[1] AS user_id, fields[2] AS item_id,
    CASE WHEN regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(fields[3] AS DOUBLE) END AS stars,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN trim(line, ' ') = '' THEN 'blank'
         WHEN NOT regexp_matches(line, '^{field_regex},{field_regex},') THEN 'short_row'
         WHEN user_id = '' OR item_id = '' THEN 'empty_id'
         WHEN stars IS NULL OR NOT isfinite(stars) THEN 'bad_stars'
         WHEN stars NOT BETWEEN 1 AND 5 THEN 'out_of_range'
         ELSE 'ok' END AS status
  FROM (
    SELECT *,
      [CASE WHEN starts_with(f, '"')
            THEN replace(regexp_extract(f, '{quoted_regex}', 1), '""', '"') || regexp_extract(f, '{quoted_regex}', 2)
            ELSE f END FOR f IN [a, b, c]] AS fields
    FROM (
      SELECT *, unnest(regexp_extract(line, '^{field_regex},{field_regex},{field_regex}(?:,|$)', ['a', 'b', 'c']))
      FROM {dataset}_lines
    )
  )
)"""


FILE_CTES = f"""
lines AS (FROM {validated_lines_sql("train")} UNION ALL FROM {validated_lines_sql("test")}),
accepted AS (FROM lines WHERE status IN ('ok', 'out_of_range')),
file_test AS (FROM accepted WHERE dataset = 'test'),
file_train AS (
  FROM accepted WHERE dataset = 'train'
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY file_name DESC, line_no DESC) = 1
)"""
