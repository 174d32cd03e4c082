SELECT i::INTEGER AS step, if(i = 199, 0.99::DOUBLE, 0.01::DOUBLE + 0.98::DOUBLE * i / 199) AS threshold
FROM range(200) numbers(i)
