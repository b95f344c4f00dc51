WITH RECURSIVE bearers AS (
    SELECT id, name FROM stations UNION SELECT station_id, station FROM feed
),
links AS (
    SELECT DISTINCT a.id, b.id AS other FROM bearers a JOIN bearers b USING (name) WHERE name != ''
),
reachable AS (
    SELECT id, id AS other FROM bearers
    UNION
    SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
)
SELECT id AS station_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY id
