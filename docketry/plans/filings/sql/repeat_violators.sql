-- uses: yearly_deadline_lines
WITH missed AS (
    SELECT unid, full_name, report_year,
           report_year - row_number() OVER (PARTITION BY unid, full_name ORDER BY report_year) AS run
    FROM yearly_deadline_lines
    GROUP BY unid, full_name, report_year
    HAVING min(violation_type) > 0
), measured AS (
    SELECT *, (count(*) OVER (PARTITION BY unid, full_name, run))::INT AS run_length FROM missed
)
SELECT unid, full_name, list(report_year ORDER BY report_year) AS missed_years, max(run_length) AS longest_run,
       coalesce(max(run_length) FILTER (report_year = 2023), 0) AS current_run
FROM measured
GROUP BY unid, full_name
HAVING longest_run >= 2
