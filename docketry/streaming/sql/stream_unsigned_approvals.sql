SELECT id AS approval_id, type_project, created + INTERVAL 72 HOUR AS due_at
FROM approval
WHERE due_at <= TIMESTAMP '2024-02-15'
  AND NOT EXISTS (
      FROM visa
      WHERE currentlevel = 1 AND mostparentdocunid = unid
        AND visa.created BETWEEN approval.created AND approval.created + INTERVAL 72 HOUR
  )
