-- Valid graphs split 80/10/10 by rank of u(42, graph_id).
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
    FROM graph_nodes n JOIN valid v USING (graph_id)),
ranked AS (
    SELECT graph_id,
           row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || CAST(graph_id AS VARCHAR)), 1, 8))::BIGINT, graph_id) AS rk,
           count(*) OVER () AS n
    FROM valid)
SELECT graph_id,
       CASE WHEN rk <= floor(0.8 * n) THEN 'train' WHEN rk <= floor(0.8 * n) + floor(0.1 * n) THEN 'val' ELSE 'test' END AS split
FROM ranked
