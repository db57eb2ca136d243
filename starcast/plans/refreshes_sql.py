"""DuckDB reference SQL for the queries in :mod:`starcast.plans.refreshes`, written as full rebuilds."""

from starcast.plans.inputs_sql import (
    FEED_CTES,
    INPUT_CTES,
    unpivot_roles_sql,
    item_cf_sql,
    weights,
)

UPSERT_RATINGS = f"WITH {INPUT_CTES}, {FEED_CTES} FROM merged"

REFRESH_MEANS = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT role, id, count(*) AS n, sum(stars) AS total, total / n AS mean,
  sum(previous_stars) / count(previous_stars) AS previous_mean
FROM {unpivot_roles_sql("merged")} GROUP BY role, id"""

REFRESH_ITEM_SIMILARITY = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT fresh.*, stale.weight AS previous_weight
FROM {weights("merged")} fresh LEFT JOIN {weights("train")} stale USING (item_id, neighbor_id)
WHERE item_id < neighbor_id"""

REFRESH_PREDICTIONS = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT user_id, item_id, fresh.prediction, stale.prediction AS previous_prediction
FROM {item_cf_sql("test_pairs", "merged")} fresh
JOIN {item_cf_sql("test_pairs")} stale USING (user_id, item_id)"""

EXTEND_ID_DICTIONARY = f"""
WITH {INPUT_CTES}, {FEED_CTES},
seen AS (
  SELECT user_id, item_id, seq, NULL::BIGINT AS update_id FROM train_rows
  UNION ALL SELECT user_id, item_id, NULL, update_id FROM updates
)
SELECT role, id,
  row_number() OVER (PARTITION BY role ORDER BY min(seq) NULLS LAST, min(update_id)) - 1 AS code,
  min(seq) IS NULL AS is_new
FROM {unpivot_roles_sql("seen")} GROUP BY role, id"""

ERASE_USERS = f"""
WITH {INPUT_CTES},
suspects AS (SELECT user_id FROM train_ratings WHERE (stars BETWEEN 1 AND 5) IS NOT TRUE),
remaining AS (FROM train ANTI JOIN suspects USING (user_id))
SELECT role, id, n, mean,
  CASE WHEN role = 'item' THEN coalesce(n_neighbors, 0) END AS n_neighbors,
  CASE WHEN role = 'item' THEN coalesce(weight_total, 0) END AS weight_total
FROM (SELECT role, id, count(*) AS n, sum(stars) / n AS mean FROM {unpivot_roles_sql("remaining")} GROUP BY role, id)
LEFT JOIN (
  SELECT item_id AS id, count(*) AS n_neighbors, sum(abs(weight)) AS weight_total
  FROM {weights("remaining")} WHERE item_id <> neighbor_id GROUP BY item_id
) USING (id)"""
