-- Newest version of each model and a description of its tensors.
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, version, tensor) AS rn FROM model_tensors) WHERE rn = 1),
lv AS (SELECT model, max(version) AS version FROM t GROUP BY model)
SELECT t.model, t.version, min(t.created_at) AS created_at, count(DISTINCT t.tensor) AS tensors,
       CAST(sum(coalesce(len(t.vals), 0)) AS BIGINT) AS "values",
       bool_and(t.vals IS NULL OR len(t.vals) = list_aggregate(t.shape, 'product')) AS shapes_ok
FROM t JOIN lv USING (model, version) GROUP BY t.model, t.version
