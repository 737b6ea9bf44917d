-- uses: access_update_report, equipment_inventory_report, reserve_deadline_report, specialist_productivity_report
WITH published (report, row_count, headline) AS (
    SELECT 'access_update_report', count(*), sum(cnt) FROM access_update_report
    UNION ALL SELECT 'equipment_inventory_report', count(*), sum(cnt) FROM equipment_inventory_report
    UNION ALL SELECT 'reserve_deadline_report', count(*), max(qty_vio) FROM reserve_deadline_report
    UNION ALL SELECT 'specialist_productivity_report', count(*), sum(cnt) FROM specialist_productivity_report
)
SELECT report, DATE '2024-02-15' AS run_date, row_count, headline::BIGINT AS headline FROM published
