WITH forward_measures AS (
    SELECT label = 1 AS positive,
        COLUMNS(* EXCLUDE (account_id, label, industry, country, referral_source, plan_tier))::DOUBLE
    FROM features_at_fixed_cutoff
),
cells AS (
    SELECT 'snapshot' AS kind, feature, churn_flag AS positive, amount FROM feature_values
    UNION ALL
    SELECT 'forward', feature, positive, amount
    FROM forward_measures UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (positive))))
),
ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM cells
    WINDOW upwards AS (PARTITION BY kind, feature ORDER BY round_even(amount, 6) NULLS LAST)
),
areas AS (
    SELECT kind, feature, count(amount) AS known, count(amount) FILTER (positive) AS positives,
        (sum(mean_rank) FILTER (positive AND amount IS NOT NULL) - positives * (positives + 1) / 2)
            / nullif(positives * (known - positives), 0) AS auc
    FROM ranked
    GROUP BY kind, feature
)
SELECT feature, s.known AS snapshot_count, s.auc AS snapshot_auc, f.known AS forward_count, f.auc AS forward_auc,
    greatest(s.auc, 1 - s.auc) / greatest(f.auc, 1 - f.auc) AS strength_ratio
FROM areas s JOIN areas f USING (feature)
WHERE s.kind = 'snapshot' AND f.kind = 'forward'
