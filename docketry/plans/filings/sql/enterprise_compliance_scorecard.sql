-- uses: yearly_deadline_lines
WITH scores AS (
    SELECT predpr, count(*) FILTER (violation_type > 0) AS qty_vio, count(*) FILTER (violation_type = 0) AS qty_nrm,
           sum(CASE violation_type WHEN 0 THEN 0 WHEN 1 THEN 3 ELSE 1 END)::BIGINT AS severity_points
    FROM yearly_deadline_lines WHERE report_year = 2023 GROUP BY predpr
)
SELECT *, qty_nrm / (qty_vio + qty_nrm) AS on_time_share, qty_vio / nullif(sum(qty_vio) OVER (), 0) AS violation_share,
       rank() OVER (ORDER BY severity_points DESC) AS place
FROM scores
