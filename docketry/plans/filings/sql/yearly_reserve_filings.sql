-- The reserve statements of all years, once for each party.
SELECT DISTINCT year(period_date)::INT AS report_year, unid,
       'Notes://' || server_name || '/' || dbreplicaid || '/0/' || universalid AS link_ln,
       account_number, registration_number, nullif(statconfirmdate, TIMESTAMP '1900-01-01') AS statconfirmdate,
       initiator_ln_edit, initiator_fio || ' (' || initiator_path || ')' AS initiator_fio, jur_person_name
FROM filing JOIN filing_party ON parentdocunid = unid
WHERE month(period_date) = 12 AND day(period_date) = 31 AND trim(unid, ' ') <> '' AND length(unid) <= 32
  AND type_project = 'Справка-расчет резерва по оплате отпусков для целей бухгалтерского учета'
