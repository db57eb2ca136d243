"""DuckDB reference SQL for the queries in :mod:`starcast.plans.user_cf`, comparing all pairs of raters."""

from starcast.plans.inputs_sql import INPUT_CTES, similar_raters_sql, user_cf_sql

PREDICT_USER_CF = f"WITH {INPUT_CTES} FROM {user_cf_sql('test_pairs')}"

USER_NEIGHBORHOODS = f"WITH {INPUT_CTES} FROM {similar_raters_sql('test_pairs')}"

USER_NEIGHBORHOOD_SWEEP = f"WITH {INPUT_CTES}" + "\nUNION ALL".join(
    f"""
SELECT {k} AS k, {damping}::DOUBLE AS damping, count(*) AS n,
  count(*) FILTER (source <> 'neighbors') AS n_fallback,
  sqrt(avg((stars - prediction) ** 2)) AS rmse, avg(abs(stars - prediction)) AS mae
FROM {user_cf_sql("test", k=k, damping=damping)}"""
    for k in (5, 10, 25, 50)
    for damping in (0, 1, 4)
)
