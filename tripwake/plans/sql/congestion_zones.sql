-- uses: located
WITH RECURSIVE cells AS (
    SELECT cell_y, cell_x, count(*) AS n_readings FROM speeds
    GROUP BY ALL HAVING count(*) >= 3 AND 2 * count(*) FILTER (speed < 5) >= count(*)
), reach AS (
    SELECT cell_y, cell_x, cell_y AS zone_y, cell_x AS zone_x FROM cells
    UNION
    SELECT c.cell_y, c.cell_x, zone_y, zone_x
    FROM reach AS r JOIN cells AS c
      ON c.cell_y BETWEEN r.cell_y - 1 AND r.cell_y + 1 AND abs(c.cell_x - r.cell_x) <= 1
), zoned AS (
    SELECT * FROM cells JOIN reach USING (cell_y, cell_x)
    QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY zone_y, zone_x) = 1
)
SELECT *, count(*) OVER one_zone AS zone_cells,
       (sum(n_readings) OVER one_zone)::BIGINT AS zone_readings
FROM zoned WINDOW one_zone AS (PARTITION BY zone_y, zone_x)
