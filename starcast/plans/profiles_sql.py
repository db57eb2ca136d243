"""DuckDB reference SQL for the exact queries in :mod:`starcast.plans.profiles`."""

from starcast.plans.inputs_sql import INPUT_CTES, IS_VALID_RATING, unpivot_roles_sql


def _build_profile_sql(table: str, order_col: str) -> str:
    return f"""(
  WITH winners AS (
    SELECT user_id, item_id, arg_max(stars, {order_col}) AS stars,
      count(*) OVER (PARTITION BY item_id) AS raters
    FROM {table} WHERE {IS_VALID_RATING} GROUP BY user_id, item_id
  )
  SELECT '{table}' AS dataset,
    (SELECT count(*) FROM {table}) AS n_rows,
    (SELECT count(*) FROM {table} WHERE ({IS_VALID_RATING}) IS NOT TRUE) AS n_skipped,
    count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    n_ratings / nullif(n_users * n_items, 0) AS density,
    avg(stars) AS mean_stars, max(raters) / n_ratings AS top_item_share
  FROM winners
)"""


RATING_MATRIX_PROFILE = f"""
FROM {_build_profile_sql("reviews", "review_id")}
UNION ALL FROM {_build_profile_sql("train_ratings", "seq")}
UNION ALL FROM {_build_profile_sql("test_ratings", "seq")}"""

ACTIVITY_DISTRIBUTION = f"""
WITH {INPUT_CTES}
SELECT role, (2 ** floor(log2(d)))::BIGINT AS degree_from, count(*) AS n_ids,
  sum(d)::BIGINT AS n_ratings, sum(d * (d - 1) // 2)::BIGINT AS n_pairs
FROM (SELECT role, count(*) AS d FROM {unpivot_roles_sql("train")} GROUP BY role, id)
GROUP BY role, degree_from"""

HOLDOUT_AUDIT = f"""
WITH {INPUT_CTES},
classified AS (
  SELECT t.*, CASE
    WHEN ({IS_VALID_RATING}) IS NOT TRUE THEN 'unusable'
    WHEN EXISTS (FROM train r WHERE r.user_id = t.user_id AND r.item_id = t.item_id) THEN 'leaked'
    WHEN user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train) THEN 'warm'
    WHEN user_id IN (SELECT user_id FROM train) THEN 'new_item'
    WHEN item_id IN (SELECT item_id FROM train) THEN 'new_user'
    ELSE 'both_new' END AS kind
  FROM test_ratings t
)
SELECT kind, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
  CASE WHEN kind <> 'unusable' THEN count(DISTINCT (user_id, item_id)) END AS n_pairs,
  avg(stars) FILTER (kind <> 'unusable') AS mean_stars
FROM classified GROUP BY kind"""

COLD_START_CLASSES = f"""
WITH {INPUT_CTES}
SELECT user_id, item_id, user_known, item_known, NOT (user_known AND item_known) AS unscored,
  count(*) AS n_rows
FROM (
  SELECT *, user_id IN (SELECT user_id FROM train) AS user_known,
    item_id IN (SELECT item_id FROM train) AS item_known
  FROM test
)
GROUP BY ALL"""

RATING_GRAPH_COMPONENTS = f"""
WITH RECURSIVE {INPUT_CTES},
spread AS (
  SELECT user_id, item_id, item_id AS component, false AS is_final FROM train
  UNION ALL
  SELECT user_id, item_id, smallest, bool_and(smallest = component) OVER ()
  FROM (
    SELECT *, least(
      min(component) OVER (PARTITION BY user_id), min(component) OVER (PARTITION BY item_id)
    ) AS smallest
    FROM spread WHERE NOT is_final
  )
)
SELECT role, id, component,
  count(*) FILTER (role = 'user') OVER (PARTITION BY component) AS n_users,
  count(*) FILTER (role = 'item') OVER (PARTITION BY component) AS n_items
FROM (SELECT DISTINCT role, id, component FROM {unpivot_roles_sql("spread")} WHERE is_final)"""

APPROX_OVERLAPPING_ITEMS = f"""
WITH {INPUT_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS raters FROM train)
SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_corated,
  count(*) / (a.raters + b.raters - count(*)) AS overlap
FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.raters, b.raters
HAVING count(*) >= 2 AND 5 * count(*) >= a.raters + b.raters - count(*)"""
