WITH c AS (SELECT run_key, iter, min(rmse) FILTER (WHERE split = 'learn') AS learn_rmse,
                  min(rmse) FILTER (WHERE split = 'test') AS test_rmse
           FROM fit_log WHERE split IN ('learn', 'test') GROUP BY ALL)
SELECT c.run_key, c.iter AS final_iter, c.learn_rmse AS final_learn_rmse, c.test_rmse AS final_test_rmse,
       b.best_test_rmse, c.test_rmse - c.learn_rmse AS overfit_gap
FROM c JOIN (SELECT run_key, max(iter) AS final_iter, min(test_rmse) AS best_test_rmse FROM c GROUP BY 1) b
  ON b.run_key = c.run_key AND b.final_iter = c.iter
