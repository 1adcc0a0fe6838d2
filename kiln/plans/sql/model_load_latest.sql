-- Every tensor of each model's newest version, as stored.
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, version, tensor) AS rn FROM model_tensors) WHERE rn = 1),
lv AS (SELECT model, max(version) AS version FROM t GROUP BY model)
SELECT t.model, t.version, t.tensor, t.shape, t.vals, t.names FROM t JOIN lv USING (model, version)
