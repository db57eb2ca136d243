"""DuckDB reference SQL for the part of :mod:`starcast.plans.factor_model` that needs no trained factors."""

from starcast.plans.inputs_sql import INPUT_CTES

UNSCORED_PAIRS = f"""
WITH {INPUT_CTES}
FROM test
WHERE user_id NOT IN (SELECT user_id FROM train) OR item_id NOT IN (SELECT item_id FROM train)"""
