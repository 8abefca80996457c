WITH weekly AS (
    SELECT date_trunc('week', invoice_date)::DATE AS week_start, track_id, name AS track_name,
           sum(quantity)::BIGINT AS total_units_sold
    FROM invoice_line
    JOIN (SELECT DISTINCT * FROM track) USING (track_id)
    JOIN invoice USING (invoice_id)
    WHERE billing_country = 'USA' AND invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY total_units_sold DESC NULLS LAST, track_id
       ) AS chart_position,
       track_id, track_name, total_units_sold
FROM weekly
QUALIFY chart_position <= 5
