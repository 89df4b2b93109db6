SELECT * EXCLUDE (delivery)
FROM (SELECT * FROM typed_accounts UNION ALL BY NAME SELECT * FROM delivered_accounts WHERE account_id IS NOT NULL)
QUALIFY rank() OVER (PARTITION BY account_id ORDER BY delivery DESC NULLS LAST) = 1
