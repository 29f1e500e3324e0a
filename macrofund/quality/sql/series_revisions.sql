-- uses: usable_answers
SELECT series_code, date, arg_min(rounded, obs_id) AS valor,
       arg_max(rounded, obs_id) AS revised_valor
FROM usable_answers
GROUP BY ALL HAVING valor <> revised_valor
