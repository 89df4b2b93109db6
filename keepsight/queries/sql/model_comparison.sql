SELECT * EXCLUDE (tn, fp, fn, tp) FROM tuned_records
