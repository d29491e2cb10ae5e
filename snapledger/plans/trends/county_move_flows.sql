-- The moves into and out of each county per year.
-- uses: county_moves
WITH routes AS (
    SELECT year(snapshot_dt AT TIME ZONE 'UTC')::INTEGER AS move_year, origin, destination, count(*) AS moves
    FROM county_moves
    GROUP BY ALL
), arrivals AS (
    SELECT move_year, destination AS county_id, sum(moves) AS came,
           first(origin ORDER BY moves DESC, origin) AS top_origin
    FROM routes
    GROUP BY ALL
), departures AS (
    SELECT move_year, origin AS county_id, sum(moves) AS went FROM routes GROUP BY ALL
)
SELECT move_year, county_id, label AS county_label,
       coalesce(came, 0)::BIGINT AS moves_in, coalesce(went, 0)::BIGINT AS moves_out,
       moves_in - moves_out AS net_moves, top_origin
FROM arrivals
FULL JOIN departures USING (move_year, county_id)
LEFT JOIN code_labels ON facet = 'county_id' AND code = county_id::VARCHAR
