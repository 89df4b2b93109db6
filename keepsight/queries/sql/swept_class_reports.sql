WITH classes AS (
    SELECT *, hits / greatest(predicted, 1) AS class_precision, hits / greatest(support, 1) AS class_recall,
        if(hits = 0, 0, 2 * class_precision * class_recall / (class_precision + class_recall)) AS class_f1
    FROM (
        SELECT model_name, split_name, threshold, accuracy, unnest(['0', '1']) AS class, unnest([tn, tp]) AS hits,
            unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
        FROM swept_records
    )
)
SELECT model_name, split_name, threshold, report_row,
    sum(class_precision * weight) / sum(weight) AS precision,
    sum(class_recall * weight) / sum(weight) AS recall,
    sum(class_f1 * weight) / sum(weight) AS f1,
    sum(support)::BIGINT AS support,
    accuracy
FROM (SELECT *, unnest([class, 'macro avg', 'weighted avg']) AS report_row, unnest([1, 1, support]) AS weight FROM classes)
GROUP BY model_name, split_name, threshold, report_row, accuracy
