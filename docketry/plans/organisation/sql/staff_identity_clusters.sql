WITH RECURSIVE posts AS (
    SELECT DISTINCT acl_staffln, if(trim(stfuid, ' ') <> '', stfuid, NULL) AS staff_number
    FROM org_structure WHERE typeunit = '2' AND trim(acl_staffln, ' ') <> ''
), people (acl_staffln, person_key) USING KEY (acl_staffln) AS (
    SELECT DISTINCT acl_staffln, acl_staffln FROM posts
    UNION ALL
    SELECT other.acl_staffln, min(people.person_key)
    FROM people
    JOIN posts AS own ON own.acl_staffln = people.acl_staffln
    JOIN posts AS other ON other.staff_number = own.staff_number
    JOIN recurring.people AS known ON known.acl_staffln = other.acl_staffln AND people.person_key < known.person_key
    GROUP BY other.acl_staffln
)
SELECT DISTINCT acl_staffln, person_key,
       count(DISTINCT acl_staffln) OVER person AS accounts, count(DISTINCT staff_number) OVER person AS staff_numbers
FROM people JOIN posts USING (acl_staffln)
WINDOW person AS (PARTITION BY person_key)
