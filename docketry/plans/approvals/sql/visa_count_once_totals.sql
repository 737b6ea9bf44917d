WITH flagged AS (
    SELECT id, mostparentdocunid, author_fio,
           (row_number() OVER (PARTITION BY mostparentdocunid ORDER BY created NULLS LAST, id) = 1)::INT
               AS project_flag,
           (row_number() OVER (PARTITION BY author_fio ORDER BY created NULLS LAST, id) = 1)::INT AS person_flag
    FROM (SELECT DISTINCT * FROM visa)
)
SELECT *, (sum(project_flag) OVER (PARTITION BY author_fio))::BIGINT AS person_projects,
       (sum(project_flag) OVER ())::BIGINT AS total_projects
FROM flagged
