-- The epoch of each run whose weights should be kept.
WITH entries AS (
    SELECT model_run_id, m.metric, m.epoch_no, IF(isfinite(m.score), m.score, NULL) AS score
    FROM (SELECT model_run_id, unnest(metrics) AS m, generate_subscripts(metrics, 1) AS place FROM model_runs)
    WHERE m.metric IN ('train_loss', 'test_loss') AND m.epoch_no IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY model_run_id, m.metric, m.epoch_no)
), epochs AS (
    SELECT model_run_id, epoch_no, max(score) FILTER (metric = 'train_loss') AS train_loss,
           max(score) FILTER (metric = 'test_loss') AS test_loss
    FROM entries GROUP BY model_run_id, epoch_no
)
SELECT model_run_id, (count(epoch_no) OVER w)::INT AS n_epochs, epoch_no + 1 AS kept_epoch, train_loss, test_loss
FROM model_runs LEFT JOIN epochs USING (model_run_id)
WINDOW w AS (PARTITION BY model_run_id)
QUALIFY row_number() OVER (w ORDER BY test_loss NULLS LAST, IF(test_loss IS NULL, -epoch_no, epoch_no)) = 1
