WITH children (relation, value, parents) AS (
    SELECT 'event_card', parentdocunids, (SELECT count(*) FROM resource_card WHERE unid = parentdocunids)
    FROM status_event
    UNION ALL
    SELECT 'visa_approval', mostparentdocunid, (SELECT count(*) FROM approval WHERE unid = mostparentdocunid) FROM visa
    UNION ALL
    SELECT 'visa_position', author_ln_edit, (SELECT count(*) FROM org_structure WHERE acl_staffln = author_ln_edit)
    FROM visa
    UNION ALL
    SELECT 'party_filing', parentdocunid, (SELECT count(*) FROM filing WHERE unid = parentdocunid) FROM filing_party
    UNION ALL
    SELECT 'party_entity', jur_person_name,
           (SELECT count(*) FROM legal_entity WHERE forma || ' ' || name_jur = jur_person_name)
    FROM filing_party
    UNION ALL
    SELECT 'approval_index', id::VARCHAR, (SELECT count(*) FROM approval_index WHERE approval_index.id = approval.id)
    FROM approval
)
SELECT relation, count(parents) AS child_rows, count(parents) FILTER (value IS NULL) AS null_refs,
       count(value) FILTER (parents = 0) AS orphans, count(*) FILTER (parents = 1) AS single_matches,
       count(*) FILTER (parents > 1) AS multiple_matches, coalesce(sum(parents), 0)::BIGINT AS joined_rows
FROM unnest(['event_card', 'visa_approval', 'visa_position', 'party_filing', 'party_entity', 'approval_index'])
    AS relations (relation)
LEFT JOIN children USING (relation)
GROUP BY relation
