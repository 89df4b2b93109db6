SELECT * FROM typed_accounts WHERE signup_date < TIMESTAMP '2024-07-01'
