"""DuckDB reference SQL for the exact queries in :mod:`starcast.plans.item_cf`."""

from starcast.plans.inputs_sql import (
    INPUT_CTES,
    candidates,
    error_report_sql,
    item_cf_sql,
    means_sql,
    weights,
)

_NEEDED_PAIRS_CTE = """
needed AS (
  SELECT DISTINCT test.item_id, train.item_id AS neighbor_id FROM test JOIN train USING (user_id)
)"""

_NEIGHBOR_LISTS_CTE = f"""
lists AS (
  SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY weight DESC, neighbor_id)::INT AS rank,
    neighbor_id, n_corated, weight
  FROM {weights("train")} WHERE item_id <> neighbor_id AND weight > 0 AND n_corated >= 3
  QUALIFY rank <= 25
),
recommended AS (
  SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, n_support DESC, item_id)::INT AS rank,
    item_id, score, n_support
  FROM (
    SELECT user_id, neighbor_id AS item_id, count(*) AS n_support,
      round(sum(stars * round(weight * 1e9)) / sum(round(weight * 1e9)), 9) AS score
    FROM train JOIN lists USING (item_id) GROUP BY user_id, neighbor_id
  ) ANTI JOIN train USING (user_id, item_id)
  QUALIFY rank <= 10
)"""

CO_RATERS = f"""
WITH {INPUT_CTES}, {_NEEDED_PAIRS_CTE}
SELECT a.item_id, b.item_id AS neighbor_id, user_id, a.stars, b.stars AS neighbor_stars
FROM train a JOIN train b USING (user_id)
SEMI JOIN needed n
  ON a.item_id = least(n.item_id, n.neighbor_id) AND b.item_id = greatest(n.item_id, n.neighbor_id)"""

ITEM_SIMILARITY = (
    f"WITH {INPUT_CTES} FROM {weights('train')} WHERE item_id < neighbor_id"
)

ITEM_SIMILARITY_PEARSON = f"""
WITH {INPUT_CTES} FROM {weights("train", "pearson")} WHERE item_id < neighbor_id"""

NEEDED_SIMILARITY_AS_CODED = f"""
WITH {INPUT_CTES}, {_NEEDED_PAIRS_CTE}
SELECT item_id, neighbor_id, coalesce(n_corated, 0) AS n_corated, coalesce(weight, 0) AS weight
FROM needed LEFT JOIN {weights("train", "as_coded")} USING (item_id, neighbor_id)"""

SIMILAR_ITEMS = f"WITH {INPUT_CTES}, {_NEIGHBOR_LISTS_CTE} FROM lists"

NEIGHBOR_CANDIDATES = (
    f"WITH {INPUT_CTES} SELECT * EXCLUDE rank FROM {candidates('test')}"
)

REQUEST_NEIGHBORHOODS = f"""
WITH {INPUT_CTES}
SELECT user_id, item_id, rank, neighbor_id, neighbor_stars, weight
FROM {candidates("test")} WHERE rank <= 25"""

PREDICT_ITEM_CF = f"WITH {INPUT_CTES} FROM {item_cf_sql('test_pairs')}"

WEIGHTED_RATING = (
    f"SELECT * EXCLUDE source FROM ({PREDICT_ITEM_CF}) WHERE source = 'neighbors'"
)

PREDICT_ITEM_CF_PEARSON = f"""
WITH {INPUT_CTES} FROM {item_cf_sql("test_pairs", mode="pearson", k=10, default=2.5)}"""

PREDICT_ITEM_CF_AS_CODED = (
    f"WITH {INPUT_CTES} FROM {item_cf_sql('test_pairs', mode='as_coded')}"
)

ATTACH_TRUTH = f"WITH {INPUT_CTES} FROM {item_cf_sql('test')}"

ITEM_CF_ACCURACY_REPORT = f"WITH {INPUT_CTES} SELECT * EXCLUDE mse FROM {error_report_sql(item_cf_sql('test'))}"

ACCURACY_BY_HISTORY = f"""
WITH {INPUT_CTES}
SELECT source,
  CASE WHEN h.n >= 100 THEN 100 WHEN h.n >= 25 THEN 25 WHEN h.n >= 5 THEN 5
       WHEN h.n >= 1 THEN 1 ELSE 0 END AS history_from,
  count(*) AS n, sqrt(avg((stars - prediction) ** 2)) AS rmse
FROM {item_cf_sql("test")} LEFT JOIN {means_sql("train", "user")} h USING (user_id)
GROUP BY source, history_from"""

NEIGHBORHOOD_SWEEP = f"WITH {INPUT_CTES}" + "\nUNION ALL".join(
    f"""
SELECT '{mode}' AS mode, {k} AS k, count(*) AS n,
  count(*) FILTER (source <> 'neighbors') AS n_fallback,
  sqrt(avg((stars - prediction) ** 2)) AS rmse, avg(abs(stars - prediction)) AS mae
FROM {item_cf_sql("test", mode=mode, k=k)}"""
    for mode in ("diluted", "pearson", "as_coded")
    for k in (5, 10, 25, 50)
)

CROSS_VALIDATE_ITEM_CF = f"WITH {INPUT_CTES}" + "\nUNION ALL".join(f"""
FROM (
  WITH held_out AS (FROM train WHERE (seq % 10 + 10) % 10 = {fold}),
  rest AS (FROM train WHERE (seq % 10 + 10) % 10 <> {fold})
  SELECT {fold} AS fold, count(*) AS n, sqrt(avg((stars - prediction) ** 2)) AS rmse
  FROM {item_cf_sql("held_out", "rest")} HAVING count(*) > 0
)""" for fold in range(10))

RECOMMEND_ITEM_CF = f"WITH {INPUT_CTES}, {_NEIGHBOR_LISTS_CTE} FROM recommended"

RANKING_QUALITY = f"""
WITH {INPUT_CTES}, {_NEIGHBOR_LISTS_CTE},
relevant AS (
  SELECT user_id, item_id FROM test GROUP BY ALL HAVING arg_max(stars, seq) >= 4
  EXCEPT SELECT user_id, item_id FROM train
),
judged AS (
  SELECT k, count(*) AS n_relevant, count(*) FILTER (rank <= k) AS hits,
    coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain
  FROM (SELECT *, unnest([1, 5, 10]) AS k FROM relevant LEFT JOIN recommended USING (user_id, item_id))
  GROUP BY k, user_id
)
SELECT k, count(hits) AS n_users, avg(hits / k) AS precision, avg(hits / n_relevant) AS recall,
  avg(gain / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(k, n_relevant))])) AS ndcg,
  (SELECT count(DISTINCT item_id) FROM recommended WHERE rank <= k) AS n_items
FROM (SELECT unnest([1, 5, 10]) AS k) LEFT JOIN judged USING (k)
GROUP BY k"""
