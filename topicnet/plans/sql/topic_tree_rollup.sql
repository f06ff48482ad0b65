tn AS (SELECT descriptor_name AS topic, unnest(tree_numbers) AS tree FROM descriptors),
parts AS (SELECT topic, string_split(tree, '.') AS segs FROM tn WHERE tree IS NOT NULL AND tree <> ''),
steps AS (SELECT topic, segs, unnest(range(1, len(segs) + 1)) AS i FROM parts),
nodes AS (SELECT DISTINCT topic, array_to_string(segs[1:i], '.') AS node FROM steps)
SELECT node, len(string_split(node, '.'))::INT AS depth, count(*)::BIGINT AS topics,
  sum(f.cnt)::BIGINT AS occurrences
FROM nodes n JOIN freq f ON f.topic = n.topic
GROUP BY node
