SELECT model_name, label, posterior
FROM bayes_posterior
WHERE fold = 'test' AND posterior IS NOT NULL
