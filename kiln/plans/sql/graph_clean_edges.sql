-- Symmetric, de-duplicated edges between nodes of the same valid graph.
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
kept AS (
    SELECT a.graph_id, e.src, e.dst FROM graph_edges e
    JOIN feat a ON e.src = a.node_id JOIN feat b ON e.dst = b.node_id
    WHERE a.graph_id = b.graph_id),
sym AS (SELECT graph_id, src, dst FROM kept UNION SELECT graph_id, dst AS src, src AS dst FROM kept),
adj AS (
    SELECT graph_id, src, dst, CAST(count(*) AS DOUBLE) AS w
    FROM (SELECT graph_id, src, dst FROM sym UNION ALL SELECT graph_id, node_id, node_id FROM feat)
    GROUP BY graph_id, src, dst),
deg AS (SELECT src AS node_id, sum(w) AS degree FROM adj GROUP BY src),
norm AS (
    SELECT a.graph_id, a.src, a.dst, a.w / sqrt(ds.degree * dd.degree) AS weight
    FROM adj a JOIN deg ds ON ds.node_id = a.src JOIN deg dd ON dd.node_id = a.dst)
SELECT graph_id, src, dst FROM sym
