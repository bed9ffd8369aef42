"""Plain SQL statements of the metrics over fixed-score snapshot rows, used as checks."""

from roundlens.operators.kills_sql import KILL_CTES

SCORED_CTES = KILL_CTES + """,
scored AS (
    SELECT label, score, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
    FROM (
        SELECT CAST(t_won_round AS INTEGER) AS label,
            (1.0 + (((round_time_left % 7.0) + 7.0) % 7.0) / 7.0
             + CASE WHEN attacker_team_name = 'T' THEN 1.0 ELSE 0.0 END) / 4.0 AS score
        FROM dataset WHERE round_time_left IS NOT NULL
    )
),
per_score AS (
    SELECT score, count_if(coalesce(label = 1, false)) AS pos, count_if(coalesce(label = 0, false)) AS neg FROM scored GROUP BY score
),
auc_row AS (
    SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
        CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
    FROM (
        SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
        FROM per_score
    )
),
classes AS (
    SELECT cls,
        count_if(coalesce(label_s = cls AND pred_s = cls, false)) AS correct,
        count_if(coalesce(pred_s = cls, false)) AS predicted,
        count_if(coalesce(label_s = cls, false)) AS support
    FROM (SELECT CAST(label AS VARCHAR) AS label_s, CAST(prediction AS VARCHAR) AS pred_s FROM scored)
    CROSS JOIN (SELECT DISTINCT CAST(label AS VARCHAR) AS cls FROM scored
                UNION SELECT DISTINCT CAST(prediction AS VARCHAR) FROM scored)
    GROUP BY cls
),
class_rows AS (
    SELECT cls AS label, p AS precision, r AS recall,
        CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1_score,
        CAST(support AS BIGINT) AS support, correct
    FROM (
        SELECT cls, support, correct,
            CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS p,
            CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS r
        FROM classes
    )
),
report AS (
    SELECT label, precision, recall, f1_score, support FROM class_rows
    UNION ALL
    SELECT 'accuracy', sum(correct) / sum(support), sum(correct) / sum(support), sum(correct) / sum(support),
        CAST(sum(support) AS BIGINT) FROM class_rows
    UNION ALL
    SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), CAST(sum(support) AS BIGINT) FROM class_rows
    UNION ALL
    SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
        sum(f1_score * support) / sum(support), CAST(sum(support) AS BIGINT) FROM class_rows
)
"""

ROC_AUC_SQL = SCORED_CTES + "SELECT * FROM auc_row"

F1_SCORE_SQL = SCORED_CTES + """
SELECT CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1, tp, fp, fn
FROM (
    SELECT count_if(coalesce(prediction = 1 AND label = 1, false)) AS tp, count_if(coalesce(prediction = 1 AND label = 0, false)) AS fp,
        count_if(coalesce(prediction = 0 AND label = 1, false)) AS fn
    FROM scored
)
"""

SELECTION_METRICS_SQL = SCORED_CTES + """
SELECT
    (SELECT avg(recall) FROM (SELECT label, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS recall
                              FROM scored GROUP BY label)) AS balanced_accuracy,
    avg(-(label * ln(greatest(least(score, 1 - 1e-15), 1e-15))
          + (1 - label) * ln(1 - greatest(least(score, 1 - 1e-15), 1e-15)))) AS log_loss
FROM scored
"""

CLASSIFICATION_REPORT_SQL = SCORED_CTES + "SELECT * FROM report"

METRICS_TABLE_SQL = SCORED_CTES + """,
acc AS (SELECT precision AS v FROM report WHERE label = 'accuracy'),
long AS (
    SELECT label, 'precision' AS metric, precision AS value FROM report
    UNION ALL SELECT label, 'recall', recall FROM report
    UNION ALL SELECT label, 'f1-score', f1_score FROM report
    UNION ALL SELECT label, 'support', CAST(support AS DOUBLE) FROM report
)
SELECT metric,
    max(CASE WHEN label = '0' THEN value END) AS class_0,
    max(CASE WHEN label = '1' THEN value END) AS class_1,
    (SELECT v FROM acc) AS accuracy,
    max(CASE WHEN label = 'macro avg' THEN value END) AS macro_avg,
    max(CASE WHEN label = 'weighted avg' THEN value END) AS weighted_avg,
    (SELECT auc FROM auc_row) AS auc
FROM long GROUP BY metric
"""

PROBABILITY_CALIBRATION_SQL = SCORED_CTES + """
SELECT CAST(least(floor(10 * score), 9) AS INTEGER) AS bin, count(*) AS rows, avg(score) AS mean_score,
    avg(CAST(label AS DOUBLE)) AS observed_rate
FROM scored GROUP BY 1
"""

BEST_TRIAL_SQL = SCORED_CTES + """,
trials AS (SELECT CAST(i AS INTEGER) AS trial, CAST(round(0.30 + 0.05 * i, 10) AS DOUBLE) AS threshold FROM range(10) t(i)),
per_label AS (
    SELECT t.trial, t.threshold, s.label,
        avg(CASE WHEN (CASE WHEN s.score > t.threshold THEN 1 ELSE 0 END) = s.label THEN 1.0 ELSE 0.0 END) AS recall
    FROM trials t, scored s GROUP BY t.trial, t.threshold, s.label
)
SELECT trial, threshold, avg(recall) AS score FROM per_label
GROUP BY trial, threshold ORDER BY score DESC, trial ASC LIMIT 1
"""
