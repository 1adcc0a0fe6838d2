-- Nodes of valid graphs: local id, graph size, features (attributes + one-hot label) and 0-based class.
WITH status AS (
    SELECT graph_id, count(*) AS graph_size,
           max(CASE WHEN len(attrs) <> 18 OR len(list_filter(attrs, lambda v: v IS NULL OR NOT isfinite(v))) > 0
                    THEN 1 ELSE 0 END) AS bad_attrs,
           max(CASE WHEN node_label IS NULL OR node_label NOT BETWEEN 1 AND 3 THEN 1 ELSE 0 END) AS bad_label
    FROM graph_nodes GROUP BY graph_id),
valid AS (
    SELECT s.graph_id, s.graph_size, l.label FROM status s JOIN graph_labels l USING (graph_id)
    WHERE s.bad_attrs = 0 AND s.bad_label = 0),
feat AS (
    SELECT n.graph_id, n.node_id,
           list_concat(n.attrs, [CASE WHEN n.node_label = 1 THEN 1.0 ELSE 0.0 END,
                                 CASE WHEN n.node_label = 2 THEN 1.0 ELSE 0.0 END,
                                 CASE WHEN n.node_label = 3 THEN 1.0 ELSE 0.0 END]) AS x
    FROM graph_nodes n JOIN valid v USING (graph_id))
SELECT f.graph_id, f.node_id,
       CAST(row_number() OVER (PARTITION BY f.graph_id ORDER BY f.node_id) - 1 AS INTEGER) AS local_id,
       CAST(v.graph_size AS INTEGER) AS graph_size, f.x AS features, CAST(v.label - 1 AS INTEGER) AS label
FROM feat f JOIN valid v USING (graph_id)
