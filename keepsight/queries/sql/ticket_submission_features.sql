SELECT account_id,
    count(ticket_id) AS ticket_count,
    count(*) FILTER (priority = 'urgent') / count(*) AS urgent_ticket_rate,
    count(*) FILTER (priority = 'high') / count(*) AS high_priority_ticket_rate,
    count(*) FILTER (priority = 'medium') / count(*) AS medium_priority_ticket_rate,
    count(*) FILTER (priority = 'low') / count(*) AS low_priority_ticket_rate
FROM marked_tickets
WHERE submitted_before
GROUP BY account_id
