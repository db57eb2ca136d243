"""DuckDB reference SQL for the exact queries in :mod:`starcast.plans.baselines`."""

from starcast.plans.inputs_sql import (
    FEED_CTES,
    INPUT_CTES,
    IS_VALID_RATING,
    unpivot_roles_sql,
    error_report_sql,
    mean_baseline_sql,
)

PREDICT_MEAN_BASELINE = f"WITH {INPUT_CTES} FROM {mean_baseline_sql('test_pairs')}"

POOLED_MEAN = f"""
WITH {INPUT_CTES}
SELECT user_id, item_id, prediction FROM {mean_baseline_sql("test_pairs")} WHERE source = 'pooled_mean'"""

PREDICTION_ERRORS = f"""
WITH {INPUT_CTES}
SELECT seq, user_id, item_id, stars, prediction,
  stars - prediction AS error, abs(error) AS abs_error, error * error AS sq_error
FROM {mean_baseline_sql("test")}"""

MEAN_BASELINE_REPORT = (
    f"WITH {INPUT_CTES} FROM {error_report_sql(mean_baseline_sql('test'))}"
)

ERROR_HISTOGRAM = f"SELECT bucket, label, n FROM ({MEAN_BASELINE_REPORT})"

RMSE = f"SELECT count(*) AS n, avg(sq_error) AS mse, sqrt(mse) AS rmse FROM ({PREDICTION_ERRORS})"

MONTHLY_BACKTEST = f"""
WITH firsts AS (
  SELECT *, date_trunc('month', reviewed_at)::DATE AS month
  FROM reviews WHERE {IS_VALID_RATING} AND reviewed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY reviewed_at, review_id) = 1
),
scored AS (
  SELECT month, stars, count(*) OVER u AS n_user, count(*) OVER i AS n_item,
    coalesce(sum(stars) OVER u, 0) + coalesce(sum(stars) OVER i, 0) AS total
  FROM firsts
  WINDOW u AS (PARTITION BY user_id ORDER BY month GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    i AS (PARTITION BY item_id ORDER BY month GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT month, count(*) AS n, count(*) FILTER (n_user = 0 OR n_item = 0) AS n_cold,
  sqrt(avg((stars - coalesce(total / nullif(n_user + n_item, 0), 3.0)) ** 2)) AS rmse
FROM scored GROUP BY month"""

POINT_IN_TIME_BASELINE = f"""
WITH {INPUT_CTES}, {FEED_CTES},
asked AS (FROM requests WHERE requested_at IS NOT NULL),
versions AS (
  SELECT *, lead(since, 1, TIMESTAMP 'infinity')
    OVER (PARTITION BY user_id, item_id ORDER BY since, update_id) AS until
  FROM (
    SELECT user_id, item_id, stars, rated_at AS since, update_id FROM updates
    UNION ALL SELECT user_id, item_id, stars, TIMESTAMP '-infinity', NULL FROM train
  )
)
SELECT request_id, count(*) FILTER (v.role = 'user') AS n_user,
  count(*) FILTER (v.role = 'item') AS n_item, coalesce(avg(v.stars), 3.0) AS prediction
FROM {unpivot_roles_sql("asked")} r
LEFT JOIN {unpivot_roles_sql("versions")} v
  ON v.role = r.role AND v.id = r.id AND v.since < r.requested_at AND r.requested_at <= v.until
GROUP BY request_id"""
