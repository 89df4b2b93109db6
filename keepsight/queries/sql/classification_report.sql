SELECT * EXCLUDE (threshold) FROM swept_class_reports WHERE threshold = 0.5
