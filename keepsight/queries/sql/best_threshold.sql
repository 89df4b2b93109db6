SELECT model_name, threshold, f1
FROM threshold_sweep
WHERE split_name = 'validation'
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1
