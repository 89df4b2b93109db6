SELECT * REPLACE (
    $time(submitted_at) AS submitted_at,
    $time(closed_at) AS closed_at,
    $number(resolution_time_hours) AS resolution_time_hours,
    $number(first_response_time_minutes) AS first_response_time_minutes,
    $number(satisfaction_score) AS satisfaction_score,
    $flag(escalation_flag) AS escalation_flag
)
FROM support_tickets
