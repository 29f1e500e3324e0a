-- uses: rated_months
WITH RECURSIVE passes AS (
    SELECT tp_fundo, 0 AS pass, list(alpha_selic::DOUBLE) AS alphas FROM rated_months GROUP BY 1
    UNION ALL
    SELECT tp_fundo, pass + 1, remaining
    FROM (
        SELECT *, list_filter(alphas, lambda alpha: abs(alpha - centre) <= reach) AS remaining
        FROM (
            SELECT *, list_avg(alphas) AS centre, 5.000000001 * list_stddev_pop(alphas) AS reach
            FROM passes
        )
    )
    WHERE reach > 0 AND len(remaining) < len(alphas)
)
SELECT tp_fundo, min(len(alphas)) AS kept, max(len(alphas)) - kept AS removed,
       max(pass) AS rounds, arg_max(list_avg(alphas), pass) AS mean_alpha
FROM passes
GROUP BY tp_fundo
