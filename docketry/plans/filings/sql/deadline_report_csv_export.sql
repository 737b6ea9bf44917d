-- uses: reserve_deadline_report
SELECT * FROM reserve_deadline_report
