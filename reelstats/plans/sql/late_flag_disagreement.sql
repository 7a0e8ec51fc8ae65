-- Detail rows where lateness by money and by days disagree.
SELECT * FROM (
  SELECT *, amount_paid > rental_rate AS late_by_money, days_rented > rental_duration AS late_by_days
  FROM ({detailed_report}) d) x
WHERE late_by_money IS NOT NULL AND late_by_days IS NOT NULL AND late_by_money <> late_by_days
