WITH levels AS (
    SELECT acl_staffln, string_split(shortpath, '|') AS pieces, unnest(generate_series(1, len(pieces)))::INT AS depth
    FROM org_structure
    WHERE trim(acl_staffln, ' ') <> '' AND trim(shortpath, ' ') <> ''
)
SELECT date_trunc('month', created)::DATE AS report_month, array_to_string(pieces[:depth], '|') AS path_prefix, depth,
       count(DISTINCT id) AS visas, count(DISTINCT mostparentdocunid) AS projects,
       count(DISTINCT acl_staffln) AS signers
FROM visa JOIN levels ON acl_staffln = author_ln_edit
WHERE currentlevel = 1 AND created IS NOT NULL
GROUP BY ALL
