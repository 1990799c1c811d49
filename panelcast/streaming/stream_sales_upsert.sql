-- uses: winning_reports
SELECT * FROM winning_reports
