-- uses: staged
WITH neighbours AS (
    SELECT *, last_value(fix IGNORE NULLS) OVER (PARTITION BY trip_id ORDER BY tstamp, seq) AS a,
           last_value(fix IGNORE NULLS)
               OVER (PARTITION BY trip_id ORDER BY tstamp DESC, seq DESC) AS b
    FROM (SELECT *, if(is_fix, {t: epoch(tstamp), y: latitude, x: longitude}, NULL) AS fix
          FROM staged)
    WHERE trip_id IS NOT NULL
)
SELECT seq, trip_id, tstamp, a.y + (b.y - a.y) * share AS latitude,
       a.x + (b.x - a.x) * share AS longitude,
       CASE WHEN is_fix THEN 'measured' WHEN share IS NULL THEN 'unknown'
            ELSE 'interpolated' END AS origin
FROM (SELECT *, if(a.t = b.t, 0, (epoch(tstamp) - a.t) / (b.t - a.t)) AS share FROM neighbours)
