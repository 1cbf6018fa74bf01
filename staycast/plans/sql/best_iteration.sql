SELECT run_key, arg_min(iter, (rmse, iter)) FILTER (WHERE rmse IS NOT NULL) AS best_iter,
       min(rmse) AS best_rmse, count(DISTINCT iter) AS iterations
FROM fit_log WHERE split = 'test' GROUP BY 1 HAVING min(rmse) IS NOT NULL
