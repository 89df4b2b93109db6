SELECT model_name, split_name, unnest([0, 0, 1, 1]) AS actual_label, unnest([0, 1, 0, 1]) AS predicted_label,
    unnest([tn, fp, fn, tp]) AS case_count
FROM evaluate_classifier
