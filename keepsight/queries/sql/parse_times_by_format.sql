WITH cells(table_name, column_name, row_id, time_text) AS (
    SELECT 'accounts', 'signup_date', account_id, signup_date FROM accounts
    UNION ALL SELECT 'subscriptions', 'start_date', subscription_id, start_date FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'end_date', subscription_id, end_date FROM subscriptions
    UNION ALL SELECT 'feature_usage', 'usage_date', usage_id, usage_date FROM feature_usage
    UNION ALL SELECT 'support_tickets', 'submitted_at', ticket_id, submitted_at FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'closed_at', ticket_id, closed_at FROM support_tickets
    UNION ALL SELECT 'churn_events', 'churn_date', account_id, churn_date FROM churn_events
),
shaped AS (
    SELECT *, $strip(time_text) AS bare, CASE
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN 1
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?') THEN 2
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?') THEN 3
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d') THEN 4
        WHEN regexp_full_match(bare, '\d\d/\d\d/\d{4}') THEN 5
        WHEN regexp_full_match(bare, '\d\d\.\d\d\.\d{4}') THEN 6
    END AS shape
    FROM cells
    WHERE time_text IS NOT NULL
),
parsed AS (
    SELECT *, CASE
        WHEN shape <= 3 THEN try_cast(bare AS TIMESTAMP)
        WHEN shape <= 6 THEN try_strptime(bare, ['%Y-%m-%d %H:%M', '%m/%d/%Y', '%d.%m.%Y'])
    END AS moment
    FROM shaped
)
SELECT table_name, column_name, row_id, time_text,
    CASE WHEN year(moment) > 0 THEN shape END AS format_no,
    CASE WHEN year(moment) > 0 THEN moment END AS parsed_time
FROM parsed
