WITH signed AS (
    SELECT DISTINCT date_trunc('month', created)::DATE AS report_month, author_ln_edit, mostparentdocunid
    FROM visa
    WHERE currentlevel = 1 AND created IS NOT NULL AND author_ln_edit IS NOT NULL AND mostparentdocunid IS NOT NULL
), credited AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY report_month, mostparentdocunid) AS credit FROM signed
)
SELECT report_month, author_ln_edit, (rank() OVER (PARTITION BY report_month ORDER BY count(*) DESC))::INT AS place,
       count(*) AS projects, sum(credit) AS shared_credit
FROM credited
GROUP BY report_month, author_ln_edit
QUALIFY place <= 10
