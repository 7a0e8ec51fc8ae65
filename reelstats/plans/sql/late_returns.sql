-- Detail rows counted late, with days over the allowed duration.
SELECT *, (days_rented::INTEGER - rental_duration::INTEGER)::INTEGER AS days_late
FROM ({detailed_report}) d WHERE amount_paid > rental_rate
