WITH steps AS (
    SELECT report_date, lag(report_date) OVER (ORDER BY report_date) AS previous_date
    FROM (SELECT DISTINCT report_date FROM deal_rows)
    QUALIFY previous_date IS NOT NULL
), stated AS (
    SELECT
        report_date AS day, campaign_id,
        [*COLUMNS(* EXCLUDE (row_id, report_date, campaign_id))] AS cells,
        json_keys(to_json(deal_rows))[4:] AS names
    FROM deal_rows WHERE campaign_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY report_date, campaign_id)
)
SELECT
    report_date, campaign_id, previous_date,
    CASE WHEN a.day IS NULL THEN 'added' WHEN b.day IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    if(change = 'changed', array_to_string(
        list_filter(a.names, lambda name, i: a.cells[i] IS DISTINCT FROM b.cells[i]), ','
    ), NULL) AS changed_columns
FROM (FROM steps JOIN stated ON day = previous_date) a
FULL JOIN (FROM steps JOIN stated ON day = report_date) b
    USING (report_date, previous_date, campaign_id)
WHERE a.cells IS DISTINCT FROM b.cells
