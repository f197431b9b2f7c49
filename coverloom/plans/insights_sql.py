"""DuckDB SQL equivalents of the pattern mining and model queries that have exact results."""

from coverloom.plans.common_sql import LINK_COUNT, LINKS_CTE, TOTAL_COST

SERVICE_PAIRS = f"""
WITH {LINKS_CTE},
covered AS (SELECT DISTINCT doc_id, service_id FROM links WHERE service_id <> ''),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY service_id) AS plans,
           count(DISTINCT doc_id) OVER () AS population
    FROM covered)
SELECT a.service_id AS service_a, b.service_id AS service_b, count(*) AS plans_together,
       a.plans AS plans_a, b.plans AS plans_b,
       count(*) * a.population / (a.plans * b.plans) AS lift
FROM counted a JOIN counted b ON a.doc_id = b.doc_id AND a.service_id < b.service_id
GROUP BY service_a, service_b, plans_a, plans_b, a.population
HAVING count(*) >= 2 AND count(*) * 1000 >= a.population"""

EXPECTED_COST_MODEL = f"""
WITH training AS (
    SELECT plan_type, year(creation_date) - 2017 AS x, {LINK_COUNT} AS z, {TOTAL_COST} AS y
    FROM plan_docs WHERE plan_type IS NOT NULL AND x IS NOT NULL AND y BETWEEN 0 AND 50000),
slopes AS (
    SELECT plan_type, count(*) AS training_rows, avg(x) AS x0, avg(z) AS z0, avg(y) AS y0,
           var_pop(x) * var_pop(z) - pow(covar_pop(x, z), 2) AS determinant,
           CASE WHEN determinant > 1e-9 THEN
               (var_pop(z) * covar_pop(x, y) - covar_pop(x, z) * covar_pop(z, y)) / determinant
           END AS per_year,
           CASE WHEN determinant > 1e-9 THEN
               (var_pop(x) * covar_pop(z, y) - covar_pop(x, z) * covar_pop(x, y)) / determinant
           END AS per_service
    FROM training GROUP BY plan_type HAVING count(*) >= 30),
fits AS (SELECT *, y0 - per_year * x0 - per_service * z0 AS intercept FROM slopes)
SELECT plan_type, training_rows, intercept, per_year, per_service,
       sqrt(avg(pow(y - intercept - per_year * x - per_service * z, 2))) AS rmse
FROM training JOIN fits USING (plan_type) GROUP BY ALL"""
