-- Each scored prediction's direction against the last earlier close.
SELECT target_date, s.ticker, c.bar_date AS previous_date, c.close_price AS previous_close,
       (sign(predicted_price - previous_close) = sign(actual_price - previous_close))::DOUBLE AS direction_accuracy
FROM prediction_scoring s ASOF LEFT JOIN numbered_closes c ON c.ticker = s.ticker AND target_date > c.bar_date
