SELECT feature, any_value(place) AS place, any_value(fill_number) AS fill_number,
    if(min(imputed) = max(imputed), min(imputed), avg(imputed)) AS mean,
    if(min(imputed) = max(imputed), 1, stddev_pop(imputed)) AS scale
FROM (
    SELECT feature, place, median(amount) OVER (PARTITION BY feature) AS fill_number,
        coalesce(amount, fill_number) AS imputed
    FROM feature_values SEMI JOIN fitting_accounts USING (account_id)
    WHERE NOT is_flag
)
WHERE fill_number IS NOT NULL
GROUP BY feature
