WITH RECURSIVE contacts AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, contact) AS first_holder
    FROM (
        SELECT customer_id, unnest(['email', 'address']) AS kind,
               lower(trim(unnest([customer_email, customer_address]), ' ')) AS contact
        FROM {latest_customers}
    )
    WHERE contact != ''
), links AS (
    SELECT DISTINCT unnest([customer_id, first_holder]) AS a,
                    unnest([first_holder, customer_id]) AS b
    FROM contacts WHERE customer_id != first_holder
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
