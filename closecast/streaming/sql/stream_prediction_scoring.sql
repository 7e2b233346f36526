-- Every scored prediction, flagged if its error is above 10%.
SELECT * EXCLUDE (rmse, direction_accuracy), coalesce(mape > 0.10, false) AS alert FROM prediction_scoring
