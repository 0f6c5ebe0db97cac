-- uses: deal_values
SELECT
    * EXCLUDE (row_id, report_date),
    min(report_date) OVER campaign AS first_report,
    report_date AS last_report,
    count(DISTINCT report_date) OVER campaign AS n_reports,
    report_date = (SELECT max(report_date) FROM deal_rows) AS in_latest
FROM deal_values WHERE campaign_id IS NOT NULL
WINDOW campaign AS (PARTITION BY campaign_id)
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY report_date DESC, row_id) = 1
