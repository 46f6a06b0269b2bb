-- The prefix trie of a table of paths: each conv_id with the list of its turns' role and text.
WITH prefixes AS (
    SELECT conv_id, depth, turns[:depth] AS prefix, depth = len(turns) AS ends_here
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM paths)
), nodes AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           bool_and(ends_here) AS is_leaf,
           (n_convs - 1) * coalesce(length(prefix[-1].text), 0) AS saved,
           string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends_here) AS ends
    FROM prefixes
    GROUP BY prefix, depth
), subtrees AS (
    SELECT prefix[:above] AS top, count(*) FILTER (depth = above + 1) AS n_children,
           count(*) FILTER (is_leaf) AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM nodes)
    GROUP BY top
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children,
       n_leaves, saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
FROM nodes AS node JOIN subtrees ON top = node.prefix
LEFT JOIN nodes AS parent ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[:-2]
