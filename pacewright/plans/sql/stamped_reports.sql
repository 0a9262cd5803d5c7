-- Delivery reports with their slot as a stamp and as a time.
SELECT *, printf('%s%02d%02d00', ds, hh, mm) AS ts, strptime(ts, '%Y%m%d%H%M%S') AS slot
FROM consumption
