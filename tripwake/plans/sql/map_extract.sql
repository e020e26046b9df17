-- uses: located, rush_points
SELECT * FROM rush_points
