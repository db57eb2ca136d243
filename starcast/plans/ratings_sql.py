"""DuckDB reference SQL for the queries in :mod:`starcast.plans.ratings`."""

from starcast.plans.inputs_sql import DUMP_CTE, INPUT_CTES, unpivot_roles_sql, means_sql

_ID_DICTIONARY_CTES = f"""
all_rows AS (
  SELECT 'train' AS dataset, * FROM train_rows UNION ALL SELECT 'test', * FROM test
),
appearances AS (
  SELECT *, row_number() OVER (ORDER BY dataset = 'test', seq, role = 'item') AS place
  FROM {unpivot_roles_sql("all_rows")}
),
by_role AS (
  SELECT role, id, row_number() OVER (PARTITION BY role ORDER BY min(place)) - 1 AS code,
    bool_or(dataset = 'train') AS in_train
  FROM appearances GROUP BY role, id
),
shared AS (
  SELECT id, row_number() OVER (ORDER BY min(place)) - 1 AS code FROM appearances GROUP BY id
)"""

_ACTIVITY_RANKS_CTE = f"""
standings AS (
  SELECT role, id, row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, id) AS place,
    count(*) OVER (PARTITION BY role) AS n_ids
  FROM {unpivot_roles_sql("dump")} GROUP BY role, id
)"""

LATEST_RATINGS = f"""
WITH {INPUT_CTES}
SELECT user_id, item_id, arg_max(stars, seq) AS stars, max(seq) AS seq, count(*) AS n_rows
FROM train_rows GROUP BY user_id, item_id"""

USER_MEANS = f"WITH {INPUT_CTES} FROM {means_sql('train', 'user')}"

ITEM_MEANS = f"WITH {INPUT_CTES} FROM {means_sql('train', 'item')}"

KNOWN_ENTITIES = (
    f"WITH {INPUT_CTES} SELECT DISTINCT role, id FROM {unpivot_roles_sql('train')}"
)

USER_HISTORIES = f"""
WITH {INPUT_CTES}
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids,
  list(stars ORDER BY item_id) AS item_stars, count(*) AS n_items
FROM train GROUP BY user_id"""

USER_HISTORY_PAGES = f"""
WITH {INPUT_CTES}
SELECT user_id, page, list(item_id ORDER BY item_id) AS item_ids,
  list(stars ORDER BY item_id) AS item_stars, n_items
FROM (
  SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY item_id) + 999) // 1000 AS page,
    count(*) OVER (PARTITION BY user_id) AS n_items
  FROM train
)
GROUP BY user_id, page, n_items"""

ITEM_RATERS = f"""
WITH {INPUT_CTES}
SELECT item_id, page, list(user_id ORDER BY user_id) AS user_ids, n_raters
FROM (
  SELECT *, (row_number() OVER (PARTITION BY item_id ORDER BY user_id) + 999) // 1000 AS page,
    count(*) OVER (PARTITION BY item_id) AS n_raters
  FROM train
)
GROUP BY item_id, page, n_raters"""

ID_DICTIONARY_BY_ROLE = f"WITH {INPUT_CTES}, {_ID_DICTIONARY_CTES} FROM by_role"

ID_DICTIONARY_SHARED = f"WITH {INPUT_CTES}, {_ID_DICTIONARY_CTES} FROM shared"

ENCODE_IDS = f"""
WITH {INPUT_CTES}, {_ID_DICTIONARY_CTES}
SELECT test.*, u.code AS user_code, i.code AS item_code
FROM test
LEFT JOIN (FROM by_role WHERE in_train AND role = 'user') u ON u.id = user_id
LEFT JOIN (FROM by_role WHERE in_train AND role = 'item') i ON i.id = item_id"""

DECODE_IDS = f"""
WITH {INPUT_CTES}, {_ID_DICTIONARY_CTES}
SELECT seq, stars, u.code AS user_code, i.code AS item_code, user_id, item_id
FROM test JOIN shared u ON u.id = user_id JOIN shared i ON i.id = item_id"""

ENCODE_RATINGS = f"""
WITH {INPUT_CTES}, {_ID_DICTIONARY_CTES}
SELECT dataset, seq, u.code AS user_code, i.code AS item_code, stars
FROM all_rows
JOIN by_role u ON u.role = 'user' AND u.id = user_id
JOIN by_role i ON i.role = 'item' AND i.id = item_id"""

RATINGS_SUBSET = f"""
WITH {DUMP_CTE}, {_ACTIVITY_RANKS_CTE}
SELECT user_id, item_id, stars FROM dump
WHERE user_id IN (SELECT id FROM standings WHERE role = 'user' AND place <= 30000)
  AND item_id IN (SELECT id FROM standings WHERE role = 'item' AND place <= 30000)"""

MOST_ACTIVE_SUBSET = f"""
WITH {DUMP_CTE}, {_ACTIVITY_RANKS_CTE}
SELECT user_id, item_id, review_id, stars FROM dump
WHERE user_id IN (SELECT id FROM standings WHERE role = 'user' AND place <= ceil(n_ids / 5))
  AND item_id IN (SELECT id FROM standings WHERE role = 'item' AND place <= ceil(n_ids / 5))"""

DENSE_CORE_SUBSET = f"""
WITH RECURSIVE {DUMP_CTE},
peeled AS (
  SELECT user_id, item_id, stars, false AS is_core FROM dump
  UNION ALL
  SELECT user_id, item_id, stars, bool_and(stays) OVER ()
  FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
      AND count(*) OVER (PARTITION BY item_id) >= 5 AS stays
    FROM peeled WHERE NOT is_core
  )
  QUALIFY stays
)
SELECT user_id, item_id, stars FROM peeled WHERE is_core"""

TEST_SPLIT_PREDICATE = (
    "('0x' || md5(user_id || '|' || item_id)[1:8])::BIGINT < 0.1 * 2 ** 32"
)

SPLIT_RATINGS = f"WITH {DUMP_CTE} SELECT user_id, item_id, stars, {TEST_SPLIT_PREDICATE} AS is_test FROM dump"

SPLIT_NEWEST_PER_USER = f"""
WITH {DUMP_CTE}
SELECT user_id, item_id, stars,
  row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC)
    <= count(*) OVER (PARTITION BY user_id) // 10 AS is_test
FROM dump"""
