SELECT account_id,
    avg(resolution_time_hours) AS avg_resolution_hours,
    max(resolution_time_hours) AS max_resolution_hours,
    avg(first_response_time_minutes) AS avg_first_response_minutes,
    avg(satisfaction_score) AS avg_satisfaction_score,
    min(satisfaction_score) AS min_satisfaction_score,
    count(*) FILTER (escalation_flag) / count(*) AS escalation_rate,
    bool_or(escalation_flag) AS has_escalation
FROM marked_tickets
WHERE closed_before
GROUP BY account_id
