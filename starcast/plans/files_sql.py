"""DuckDB reference SQL for the exact queries in :mod:`starcast.plans.files`."""

from starcast.plans.inputs_sql import (
    FILE_CTES,
    INPUT_CTES,
    item_cf_sql,
    mean_baseline_sql,
    user_cf_sql,
)
from starcast.plans.ratings_sql import TEST_SPLIT_PREDICATE, RATINGS_SUBSET

ITEM_CF_RATING_JOB = f"""
WITH {FILE_CTES}
SELECT user_id, item_id, stars, prediction, source FROM {item_cf_sql("file_test", "file_train")}"""

USER_CF_RATING_JOB = f"""
WITH {FILE_CTES}
SELECT user_id, item_id, stars, prediction, source FROM {user_cf_sql("file_test", "file_train")}"""

READ_RATINGS = f"""
WITH {FILE_CTES}
SELECT user_id, item_id, stars, file_name, line_no FROM accepted WHERE dataset = 'train'"""

VALIDATE_RATING_FILES = f"""
WITH {FILE_CTES}
SELECT dataset, file_name, status, count(*) AS n_lines, min(line_no) AS first_line_no
FROM lines GROUP BY dataset, file_name, status"""

INGEST_RATING_FILES = f"""
WITH {FILE_CTES} SELECT dataset, file_name, line_no, user_id, item_id, stars FROM accepted"""

PREPARE_TRAIN_TEST_FILES = f"""
SELECT *, CASE WHEN {TEST_SPLIT_PREDICATE} THEN 'test' ELSE 'train' END AS split FROM ({RATINGS_SUBSET})"""

SORT_PREDICTIONS = f"WITH {INPUT_CTES} FROM {mean_baseline_sql('test_pairs')} ORDER BY user_id, item_id"

EXPORT_SORTED_PREDICTIONS = f"""
WITH {INPUT_CTES}
SELECT row_number() OVER (ORDER BY user_id, item_id) AS position, user_id, item_id, prediction
FROM {mean_baseline_sql("test")}"""
