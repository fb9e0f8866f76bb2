WITH mark AS (
    SELECT max(current_scn) AS high FROM scn_marks
), images AS (
    SELECT DISTINCT * FROM alerts WHERE scn BETWEEN 0 AND (SELECT high FROM mark)
)
SELECT *, min(scn) OVER alert AS first_scn, count(*) OVER alert AS image_count
FROM images
WINDOW alert AS (PARTITION BY alert_id)
QUALIFY scn = max(scn) OVER alert
