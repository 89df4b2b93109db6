SELECT * FROM swept_records SEMI JOIN best_threshold USING (model_name, threshold)
WHERE split_name IN ('validation', 'test')
