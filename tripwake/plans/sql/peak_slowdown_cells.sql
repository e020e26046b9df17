-- uses: located
SELECT cell_y, cell_x, count(*) FILTER (peak) AS n_peak, count(*) FILTER (NOT peak) AS n_offpeak,
       median(speed) FILTER (peak) AS peak_speed, median(speed) FILTER (NOT peak) AS offpeak_speed,
       peak_speed / nullif(offpeak_speed, 0) AS speed_ratio
FROM (SELECT *, isodow(tstamp) <= 5 AND hour(tstamp) IN (7, 8, 16, 17) AS peak FROM speeds)
GROUP BY cell_y, cell_x
HAVING n_peak >= 3 AND n_offpeak >= 3
