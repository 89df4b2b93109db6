SELECT * FROM swept_records WHERE threshold = 0.5
