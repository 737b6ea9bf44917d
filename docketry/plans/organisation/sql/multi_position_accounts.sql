WITH accounts AS (
    SELECT acl_staffln, count(*) AS structure_rows, count(*) FILTER (active = '1') AS active_rows,
           list_sort(list_distinct(list(shortpath))) AS paths,
           (SELECT count(*) FROM visa WHERE currentlevel = 1 AND author_ln_edit = acl_staffln) AS visa_rows
    FROM org_structure
    WHERE trim(acl_staffln, ' ') <> ''
    GROUP BY acl_staffln
)
SELECT *, visa_rows * (structure_rows - 1) AS surplus_rows FROM accounts WHERE structure_rows > 1
