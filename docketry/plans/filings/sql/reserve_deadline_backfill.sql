-- uses: yearly_deadline_lines
SELECT report_year,
       count(*) FILTER (violation_type = 1) AS not_filed,
       count(*) FILTER (violation_type = 2) AS unconfirmed,
       count(*) FILTER (violation_type = 3) AS late,
       count(*) FILTER (violation_type = 0) AS on_time,
       count(*) FILTER (violation_type > 0 AND responsible IS NULL) AS unassigned
FROM (VALUES (2020), (2021), (2022), (2023)) AS years (report_year) LEFT JOIN yearly_deadline_lines USING (report_year)
GROUP BY report_year
