-- DuckDB measures edits in bytes, so each character is first swapped for a one-byte stand-in.
WITH entities AS (
    SELECT DISTINCT forma || ' ' || name_jur AS name FROM legal_entity WHERE name IS NOT NULL
), unmatched AS (
    SELECT jur_person_name AS name FROM filing_party WHERE name IS NOT NULL EXCEPT FROM entities
), spellings AS (
    SELECT *, trim(translate(lower(name), 'ё«»"', 'е'), ' ') AS spelling
    FROM (SELECT name, true AS is_entity FROM entities UNION ALL SELECT name, false FROM unmatched)
), letters AS (
    SELECT letter, chr((row_number() OVER (ORDER BY letter))::INT) AS stand_in
    FROM (SELECT DISTINCT unnest(regexp_extract_all(spelling, '(?s).')) AS letter FROM spellings)
), coded AS (
    SELECT name, is_entity,
           translate(spelling, (SELECT string_agg(letter, '' ORDER BY letter) FROM letters),
                     (SELECT string_agg(stand_in, '' ORDER BY letter) FROM letters)) AS code
    FROM spellings
)
SELECT party.name AS jur_person_name, entity.name AS full_name, levenshtein(party.code, entity.code)::INT AS distance
FROM coded AS party
JOIN coded AS entity ON length(entity.code) BETWEEN length(party.code) - 2 AND length(party.code) + 2
WHERE entity.is_entity AND NOT party.is_entity AND distance <= 2
