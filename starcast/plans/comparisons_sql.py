"""DuckDB reference SQL for the parts of :mod:`starcast.plans.comparisons` that do not depend on ALS."""

from starcast.plans.inputs_sql import (
    INPUT_CTES,
    item_cf_sql,
    mean_baseline_sql,
    means_sql,
)

_BAND_TEMPLATE = "CASE WHEN {0} IS NULL THEN '0' WHEN {0} < 5 THEN '1-4' WHEN {0} < 25 THEN '5-24' ELSE '25+' END"

SQUARED_ERRORS_BY_USER = f"""
WITH {INPUT_CTES}
SELECT c.user_id, count(*) AS n,
  sum((c.stars - c.prediction) ** 2) AS item_cf, sum((b.stars - b.prediction) ** 2) AS mean_baseline
FROM {item_cf_sql("test")} c JOIN {mean_baseline_sql("test")} b USING (seq)
GROUP BY c.user_id"""

ITEM_CF_ERROR_CUBE = f"""
WITH {INPUT_CTES}
SELECT coalesce(by_user, 'all') AS user_band, coalesce(by_item, 'all') AS item_band,
  coalesce(by_stars, 'all') AS stars_band, count(*) AS n, count(DISTINCT user_id) AS n_users,
  avg(prediction) AS cf_mean, sqrt(avg((stars - prediction) ** 2)) AS cf_rmse
FROM (
  SELECT user_id, stars, prediction, {_BAND_TEMPLATE.format("u.n")} AS by_user, {_BAND_TEMPLATE.format("i.n")} AS by_item,
    CASE WHEN stars < 3 THEN 'low' WHEN stars < 4 THEN 'middle' ELSE 'high' END AS by_stars
  FROM {item_cf_sql("test")}
  LEFT JOIN {means_sql("train", "user")} u USING (user_id)
  LEFT JOIN {means_sql("train", "item")} i USING (item_id)
)
GROUP BY CUBE (by_user, by_item, by_stars) HAVING count(*) > 0"""
