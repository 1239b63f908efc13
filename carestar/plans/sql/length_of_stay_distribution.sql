SELECT length_of_stay_days, encounters, encounters / sum(encounters) OVER () AS share,
       sum(encounters) OVER (ORDER BY length_of_stay_days) / sum(encounters) OVER () AS cumulative_share
FROM (SELECT length_of_stay_days, count(*) AS encounters FROM fact_encounter
      GROUP BY length_of_stay_days) AS c
