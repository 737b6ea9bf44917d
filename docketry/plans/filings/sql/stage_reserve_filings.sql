-- uses: yearly_reserve_filings
SELECT * EXCLUDE (report_year) FROM yearly_reserve_filings WHERE report_year = 2023
