-- Each logged prediction once, with whether its score and outcome are usable.
SELECT DISTINCT ON (prediction_id)
    *,
    make_timestamp(epoch_us(scored_at))::DATE AS day,
    (score BETWEEN 0 AND 1 AND label IN (-1, 0, 1)) IS TRUE AS is_usable,
    (label = 1)::INT AS actual,
    (score > 0.5)::INT AS predicted
FROM prediction_log
