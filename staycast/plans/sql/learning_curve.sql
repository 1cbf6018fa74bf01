SELECT run_key, iter, min(rmse) FILTER (WHERE split = 'learn') AS learn_rmse,
       min(rmse) FILTER (WHERE split = 'test') AS test_rmse
FROM fit_log WHERE split IN ('learn', 'test') GROUP BY ALL
