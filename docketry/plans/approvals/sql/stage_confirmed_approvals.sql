-- uses: monthly_confirmed_approvals
SELECT * EXCLUDE (report_month) FROM monthly_confirmed_approvals WHERE report_month = DATE '2024-01-01'
