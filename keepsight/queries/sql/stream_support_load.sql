SELECT account_id, date_trunc('month', moment)::DATE AS month_start, count(ticket_id) AS ticket_count,
    coalesce(sum(usage_count), 0)::BIGINT AS total_usage_count,
    ticket_count / greatest(total_usage_count, 1) AS tickets_per_usage
FROM (
    SELECT account_id, submitted_at AS moment, ticket_id FROM typed_support_tickets
    UNION ALL BY NAME
    SELECT account_id, usage_date AS moment, usage_count
    FROM typed_feature_usage JOIN subscriptions USING (subscription_id)
) SEMI JOIN accounts USING (account_id)
WHERE moment IS NOT NULL
GROUP BY account_id, month_start
