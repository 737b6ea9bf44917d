-- uses: monthly_access_update_lines
SELECT event_month AS report_month, resource_type, count(*) AS updates, count(DISTINCT unid) AS resources,
       list_max(map_values(histogram(unid))) / updates AS busiest_share
FROM monthly_access_update_lines
GROUP BY event_month, resource_type
