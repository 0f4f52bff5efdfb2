-- Connected components of customers linked through shared id cards.
WITH RECURSIVE links AS (SELECT DISTINCT cid, bz_sfzhm AS card FROM bookings WHERE bz_sfzhm IS NOT NULL AND bz_sfzhm <> ''),
edges AS (SELECT DISTINCT a.cid AS a, b.cid AS b FROM links a JOIN links b ON a.card = b.card),
reach(cid, other) AS (SELECT DISTINCT cid, cid FROM bookings UNION SELECT r.cid, e.b FROM reach r JOIN edges e ON e.a = r.other),
comp AS (SELECT cid, min(other) AS person_id FROM reach GROUP BY cid)
SELECT cid, person_id, count(*) OVER (PARTITION BY person_id) AS component_size FROM comp
