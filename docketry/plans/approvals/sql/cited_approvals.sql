WITH numbers AS (
    SELECT registration_number, count(*) AS approvals FROM approval
    WHERE trim(registration_number, ' ') <> '' GROUP BY registration_number
)
SELECT DISTINCT id AS visa_id, registration_number, instr(comment_text, registration_number)::INT AS first_position,
       approvals
FROM visa JOIN numbers ON contains(comment_text, registration_number)
