SELECT t.day_of_week, count(*) AS admissions, avg(f.length_of_stay_days) AS avg_stay_days
FROM fact_encounter f JOIN dim_time t ON f.admit_date_key = t.date_key
GROUP BY t.day_of_week
