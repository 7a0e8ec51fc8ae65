-- Demand by rating and rental rate.
SELECT rating, rental_rate, count(DISTINCT rental_id)::BIGINT AS rentals,
       count(DISTINCT film_id)::BIGINT AS films, count(film_id)::BIGINT AS times_rented,
       (count(*) FILTER (WHERE amount_paid > rental_rate))::BIGINT AS times_returned_late
FROM ({detailed_report}) d GROUP BY rating, rental_rate
