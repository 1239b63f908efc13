SELECT d AS date, CAST(i AS BIGINT) AS date_key, CAST(day(d) AS INTEGER) AS day,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       dayname(d) AS day_of_week, isodow(d) IN (6, 7) AS is_weekend
FROM (SELECT i, CAST(DATE '2010-01-01' + CAST(i AS INTEGER) AS DATE) AS d
      FROM range(0, 9496) AS r(i)) AS days
