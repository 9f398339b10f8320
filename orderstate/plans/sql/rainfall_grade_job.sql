WITH v AS (
  SELECT *, regexp_full_match(reading_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND try_strptime(reading_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS time_ok,
         try_strptime(reading_time, '%Y-%m-%d %H:%M:%S') AS parsed_at
  FROM (SELECT DISTINCT * FROM rainfall_readings)),
ok AS (SELECT *, CASE WHEN mm < 10 THEN '小雨' WHEN mm < 25 THEN '中雨' WHEN mm < 50 THEN '大雨'
                      WHEN mm < 100 THEN '暴雨' WHEN mm < 250 THEN '大暴雨' ELSE '特大暴雨' END AS grade
       FROM v WHERE coalesce(time_ok, false) AND mm BETWEEN 0 AND 269)
SELECT CAST(year(parsed_at) AS INT) AS year, grade, count(*) AS readings FROM ok GROUP BY ALL
