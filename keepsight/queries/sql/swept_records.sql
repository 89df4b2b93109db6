SELECT model_name, split_name, threshold, tn, fp, fn, tp,
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    f1, roc_auc, average_precision
FROM threshold_sweep JOIN roc_auc USING (model_name, split_name) JOIN average_precision USING (model_name, split_name)
