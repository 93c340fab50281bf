WITH e AS (
  SELECT date_id, year, quarter, month, month_name, iso_week, day_name, is_weekend,
         (year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date))::BIGINT AS e_date_id,
         year(calendar_date) AS e_year, quarter(calendar_date) AS e_quarter, month(calendar_date) AS e_month,
         ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre',
          'Noviembre','Diciembre'][month(calendar_date)] AS e_month_name,
         week(calendar_date) AS e_iso_week,
         ['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][isodow(calendar_date)] AS e_day_name,
         isodow(calendar_date) >= 6 AS e_is_weekend
  FROM dim_date),
m AS (
  SELECT date_id, 'date_id' AS column_name, date_id::VARCHAR AS stored, e_date_id::VARCHAR AS expected FROM e WHERE date_id IS DISTINCT FROM e_date_id
  UNION ALL SELECT date_id, 'year', year::VARCHAR, e_year::VARCHAR FROM e WHERE year IS DISTINCT FROM e_year
  UNION ALL SELECT date_id, 'quarter', quarter::VARCHAR, e_quarter::VARCHAR FROM e WHERE quarter IS DISTINCT FROM e_quarter
  UNION ALL SELECT date_id, 'month', month::VARCHAR, e_month::VARCHAR FROM e WHERE month IS DISTINCT FROM e_month
  UNION ALL SELECT date_id, 'month_name', month_name, e_month_name FROM e WHERE month_name IS DISTINCT FROM e_month_name
  UNION ALL SELECT date_id, 'iso_week', iso_week::VARCHAR, e_iso_week::VARCHAR FROM e WHERE iso_week IS DISTINCT FROM e_iso_week
  UNION ALL SELECT date_id, 'day_name', day_name, e_day_name FROM e WHERE day_name IS DISTINCT FROM e_day_name
  UNION ALL SELECT date_id, 'is_weekend', is_weekend::VARCHAR, e_is_weekend::VARCHAR FROM e WHERE is_weekend IS DISTINCT FROM e_is_weekend),
days AS (SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE AS d FROM dim_date),
missing AS (
  SELECT (year(d) * 10000 + month(d) * 100 + day(d))::BIGINT AS date_id, 'calendar_date' AS column_name,
         NULL::VARCHAR AS stored, strftime(d, '%Y-%m-%d') AS expected
  FROM days WHERE d NOT IN (SELECT calendar_date FROM dim_date))
SELECT * FROM m UNION ALL SELECT * FROM missing ORDER BY date_id, column_name
