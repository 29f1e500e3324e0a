-- uses: usable_answers
SELECT series_code, date, arg_min(rounded, obs_id) AS valor FROM usable_answers GROUP BY ALL
