SELECT
    $field(ticket_id) AS ticket_id,
    $field(account_id) AS account_id,
    $time($field(submitted_at)) AS submitted_at,
    $time($field(closed_at)) AS closed_at,
    $real($field(resolution_time_hours)) AS resolution_time_hours,
    $field(priority) AS priority,
    $real($field(first_response_time_minutes)) AS first_response_time_minutes,
    $real($field(satisfaction_score)) AS satisfaction_score,
    $flag($field(escalation_flag)) AS escalation_flag,
    delivery
FROM csv_records WHERE table_name = 'support_tickets'
