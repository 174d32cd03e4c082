WITH counts AS (
    SELECT g.model_name, a.state AS from_state, b.state AS to_state,
        a.position AS from_position, b.position AS to_position, count(m.to_state) AS n
    FROM state_thresholds g
    JOIN risk_states a ON true
    JOIN risk_states b ON true
    LEFT JOIN state_moves m
        ON m.model_name = g.model_name AND m.from_state = a.state AND m.to_state = b.state
    GROUP BY ALL
),
chances AS (
    SELECT *, coalesce(n / nullif(sum(n) OVER (PARTITION BY model_name, from_state), 0), 1 / 3) AS p
    FROM counts
),
-- (P + I) / 2, row by row, squared fifty times. Each squaring rescales the rows so that no error builds up.
limits AS (
    SELECT model_name, sum(n)::BIGINT AS n_pairs,
        list((p + (from_state = to_state)::INTEGER) / 2 ORDER BY from_position, to_position) AS lazy
    FROM chances
    GROUP BY model_name
),
powers AS (
    SELECT model_name, n_pairs,
        list_reduce(list_transform(range(51), lambda turn: lazy), lambda m, unused: list_transform(
            range(9),
            lambda c: (m[c // 3 * 3 + 1] * m[c % 3 + 1] + m[c // 3 * 3 + 2] * m[c % 3 + 4]
                + m[c // 3 * 3 + 3] * m[c % 3 + 7]) / (m[c // 3 * 3 + 1] + m[c // 3 * 3 + 2] + m[c // 3 * 3 + 3])
        )) AS settled
    FROM limits
),
long_run AS (
    SELECT model_name, n_pairs,
        list_transform(
            list_transform([1, 2, 3], lambda c: (settled[c] + settled[c + 3] + settled[c + 6]) / 3),
            lambda share: if(share < 1e-9, 0, share)
        ) AS shares
    FROM powers
)
SELECT model_name, from_state, to_state, chances.n, p, lower, upper, shares[from_position] AS long_run_share
FROM chances
JOIN state_thresholds USING (model_name)
JOIN long_run USING (model_name)
