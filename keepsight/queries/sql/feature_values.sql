-- Every number and flag of the feature table as a row, with the place of its column.
WITH measures AS (
    SELECT account_id, churn_flag, COLUMNS(* EXCLUDE (
        account_id, churn_flag, account_name, industry, country, referral_source, plan_tier
    ))::DOUBLE
    FROM account_features
),
names AS (SELECT json_keys(to_json(any_value(measures))) AS in_order FROM measures)
SELECT *, regexp_matches(feature, '^(is|has)_') AS is_flag, list_position((SELECT in_order FROM names), feature) AS place
FROM measures UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (account_id, churn_flag))))
