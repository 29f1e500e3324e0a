-- uses: months_with_data
SELECT count(*) AS fundos_com_dados FROM months_with_data WHERE meses_com_dados >= 6
