SELECT * EXCLUDE (roc_auc, average_precision) FROM evaluate_classifier
