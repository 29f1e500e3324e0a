-- uses: eligible_months
SELECT * FROM eligible_months WHERE alpha_selic IS NOT NULL
