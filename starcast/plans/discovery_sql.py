"""DuckDB reference SQL for the exact queries in :mod:`starcast.plans.discovery`."""

from starcast.plans.inputs_sql import INPUT_CTES, means_sql

RECOMMEND_POPULAR = f"""
WITH {INPUT_CTES}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id)::INT AS rank,
  item_id, n AS n_raters
FROM (FROM (SELECT DISTINCT user_id FROM train), {means_sql("train", "item")})
ANTI JOIN train USING (user_id, item_id)
QUALIFY rank <= 10"""

NEW_PAIRS_OF_KNOWN_USERS = f"""
WITH {INPUT_CTES}
FROM test_pairs ANTI JOIN train USING (user_id, item_id) WHERE user_id IN (SELECT user_id FROM train)"""

# The bind parameter is a glob matching the Parquet files of segment assignments.
FAVORITES_OF_SAVED_SEGMENTS = f"""
WITH {INPUT_CTES}
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY lift DESC, item_id)::INT AS rank,
  item_id, n_ratings, mean, lift
FROM (
  SELECT segment, item_id, count(*) AS n_ratings, avg(stars) AS mean,
    round(sum(stars - i.mean) / (count(*) + 5), 9) AS lift
  FROM train JOIN read_parquet(?) USING (user_id) JOIN {means_sql("train", "item")} i USING (item_id)
  GROUP BY segment, item_id
)
WHERE lift > 0 QUALIFY rank <= 10"""
