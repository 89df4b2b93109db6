SELECT * EXCLUDE (delivery)
FROM (
    SELECT * FROM typed_support_tickets
    UNION ALL BY NAME SELECT * FROM delivered_support_tickets WHERE ticket_id IS NOT NULL
)
QUALIFY rank() OVER (PARTITION BY ticket_id ORDER BY delivery DESC NULLS LAST) = 1
