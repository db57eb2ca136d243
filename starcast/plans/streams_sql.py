"""DuckDB reference SQL for the final output of :mod:`starcast.plans.streams`, written as batch queries."""

from starcast.plans.inputs_sql import (
    FEED_CTES,
    FILE_CTES,
    INPUT_CTES,
    unpivot_roles_sql,
    item_cf_sql,
    mean_baseline_sql,
    means_sql,
)

STREAM_INGEST_RATING_FILES = (
    f"WITH {FILE_CTES} SELECT user_id, item_id, stars, file_name FROM file_train"
)

STREAM_LATEST_RATINGS = f"WITH {INPUT_CTES}, {FEED_CTES} SELECT user_id, item_id, stars, update_id FROM winners"

STREAM_RUNNING_MEANS = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT role, id, count(*) AS n, sum(stars) / n AS mean
FROM {unpivot_roles_sql("merged")} GROUP BY role, id HAVING count(update_id) > 0"""

STREAM_SCORE_ITEM_CF = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT request_id, user_id, item_id, prediction, source FROM {item_cf_sql("requests")}"""

STREAM_DAILY_ACCURACY = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT rated_at::DATE AS day, count(*) AS n,
  sqrt(avg((stars - prediction) ** 2)) AS rmse, avg(abs(stars - prediction)) AS mae
FROM {item_cf_sql("updates")} GROUP BY day"""

STREAM_COLD_START_RATES = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT window_start, count(*) AS n_requests,
  count(*) FILTER (new_user) AS n_new_user, count(*) FILTER (new_item) AS n_new_item,
  count(*) FILTER (new_user OR new_item) / count(*) AS cold_share
FROM (
  SELECT requested_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start,
    user_id NOT IN (SELECT user_id FROM train) AS new_user,
    item_id NOT IN (SELECT item_id FROM train) AS new_item
  FROM requests WHERE requested_at IS NOT NULL
)
GROUP BY window_start"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT request_id, update_id, stars, prediction, stars - prediction AS error
FROM {mean_baseline_sql("requests")} JOIN updates USING (user_id, item_id)
WHERE rated_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOUR"""

_SESSIONS = """
SELECT user_id, first(request_id ORDER BY requested_at, request_id) AS first_request_id,
  min(requested_at) AS started_at, max(requested_at) AS ended_at,
  count(*) AS n_requests, count(DISTINCT item_id) AS n_items
FROM (
  SELECT *, count(*) FILTER (requested_at > previous + INTERVAL 30 MINUTE) OVER in_order AS pauses
  FROM (
    SELECT *, lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at, request_id) AS previous
    FROM requests WHERE {counted}
  )
  WINDOW in_order AS (PARTITION BY user_id ORDER BY requested_at, request_id)
)
GROUP BY user_id, pauses"""

STREAM_REQUEST_SESSIONS = f"WITH {INPUT_CTES}, {FEED_CTES} {_SESSIONS.format(counted='requested_at IS NOT NULL')}"

# Event-time filter and final watermark, assuming the whole stream arrives in one micro-batch.
_VALID_EVENT_TIME = "{0} > TIMESTAMP '1970-01-01' AND {0} <= received_at"
_WATERMARK = f"(SELECT date_trunc('millisecond', max({{0}})) - INTERVAL 1 DAY FROM {{1}} WHERE {_VALID_EVENT_TIME})"

STREAM_SESSION_WINDOWS = f"""
WITH {INPUT_CTES}, {FEED_CTES}
SELECT * EXCLUDE (n_items),
  ended_at + INTERVAL 30 MINUTE <= {_WATERMARK.format("requested_at", "requests")} AS is_closed
FROM ({_SESSIONS.format(counted=_VALID_EVENT_TIME.format("requested_at"))})"""


def _build_drift_alarms_sql(predicate: str) -> str:
    return f"""
WITH RECURSIVE {INPUT_CTES}, {FEED_CTES},
days AS (
  SELECT item_id, day, d.n, d.mean, d.mean - t.mean AS shift,
    row_number() OVER (PARTITION BY item_id ORDER BY day) AS place
  FROM (
    SELECT item_id, rated_at::DATE AS day, count(*) AS n, sum(stars) / count(*) AS mean
    FROM updates WHERE {predicate} GROUP BY item_id, day
  ) d
  JOIN {means_sql("train", "item")} t USING (item_id)
),
replay(item_id, place, rise, fall) AS (
  SELECT item_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM days WHERE place = 1
  UNION ALL
  SELECT d.item_id, d.place,
    greatest(0, if(round(greatest(rise, fall), 9) >= 4, 0, rise) + n * (shift - 0.5)),
    greatest(0, if(round(greatest(rise, fall), 9) >= 4, 0, fall) - n * (shift + 0.5))
  FROM replay r JOIN days d ON d.item_id = r.item_id AND d.place = r.place + 1
)
SELECT item_id, day, n, mean, round(r.rise, 9) AS rise, round(r.fall, 9) AS fall,
  CASE WHEN round(r.rise, 9) >= 4 THEN 'up' WHEN round(r.fall, 9) >= 4 THEN 'down' ELSE 'none' END AS alarm
FROM days JOIN replay r USING (item_id, place)"""


STREAM_ITEM_DRIFT_ALARMS = _build_drift_alarms_sql("true")

STREAM_FINAL_DRIFT_ALARMS = _build_drift_alarms_sql(
    f"{_VALID_EVENT_TIME.format('rated_at')} AND rated_at::DATE < {_WATERMARK.format('rated_at', 'updates')}::DATE"
)
