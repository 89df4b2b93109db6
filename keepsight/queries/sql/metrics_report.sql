WITH figures AS (
    SELECT model_name, split_name,
        unnest([
            'threshold', 'accuracy', 'precision', 'recall', 'f1', 'roc_auc', 'average_precision',
            'confusion_matrix/0/0', 'confusion_matrix/0/1', 'confusion_matrix/1/0', 'confusion_matrix/1/1',
            'classification_report/accuracy'
        ]) AS inner_path,
        unnest([threshold, accuracy, "precision", recall, f1, roc_auc, average_precision, tn, fp, fn, tp, accuracy])
            AS figure
    FROM tuned_records
    UNION ALL
    SELECT model_name, split_name,
        'classification_report/' || report_row || '/' || unnest(['precision', 'recall', 'f1-score', 'support']),
        unnest(["precision", recall, f1, support])
    FROM swept_class_reports SEMI JOIN tuned_records USING (model_name, split_name, threshold)
)
SELECT format('models/{}/{}_metrics/{}', model_name, split_name, inner_path) AS json_path,
    figure AS number_value, NULL::VARCHAR AS text_value
FROM figures WHERE figure IS NOT NULL
UNION ALL SELECT format('models/{}/threshold', model_name), threshold, NULL FROM best_threshold
UNION ALL VALUES
    ('random_state', 42, NULL), ('validation_size', 0.2, NULL), ('test_size', 0.2, NULL),
    ('threshold_selection_metric', NULL, 'f1')
