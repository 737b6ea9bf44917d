-- uses: counted_document_types
-- The indexed approvals of the counted types, with the month that they were confirmed in.
SELECT date_trunc('month', statconfirmdate)::DATE AS report_month, id, unid,
       '<A HRef="Notes://' || server_name || '/' || dbreplicaid || '/0/' || universalid || '">'
           || type_project || '</A>' AS link1,
       registration_number, statconfirmdate
FROM approval JOIN approval_index USING (id)
WHERE statconfirmdate <= last_day(statconfirmdate) + TIME '23:59:59.997'
  AND type_project IN (FROM counted_document_types)
