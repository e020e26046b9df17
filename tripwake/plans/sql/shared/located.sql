located AS (
    SELECT *, floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x
    FROM breadcrumb
    WHERE latitude BETWEEN 45.2 AND 45.7 AND longitude BETWEEN -124 AND -122
),
speeds AS (SELECT * FROM located WHERE isfinite(speed) AND speed >= 0)
