WITH spans AS (
    SELECT subscription_id, customer_id, product_id, start_date,
           coalesce(stop_date, DATE 'infinity') AS stops
    FROM {latest_subscription_plans} WHERE start_date < stops
)
SELECT a.subscription_id, customer_id, product_id, count(*) AS overlap_count,
       min(greatest(a.start_date, b.start_date)) AS first_overlap_date
FROM spans a JOIN spans b USING (customer_id, product_id)
WHERE a.subscription_id != b.subscription_id AND a.start_date < b.stops AND b.start_date < a.stops
GROUP BY ALL
