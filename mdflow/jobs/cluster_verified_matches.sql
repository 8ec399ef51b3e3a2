WITH RECURSIVE e AS (
  SELECT ent_id AS a, match_ent_id AS b FROM match_reviews
  WHERE verified = 1 AND ent_id IS NOT NULL AND match_ent_id IS NOT NULL
  UNION SELECT match_ent_id, ent_id FROM match_reviews
  WHERE verified = 1 AND ent_id IS NOT NULL AND match_ent_id IS NOT NULL
), reach(v, r) AS (
  SELECT a, a FROM e
  UNION SELECT reach.v, e.b FROM reach JOIN e ON e.a = reach.r
)
SELECT v AS ent_id, min(r) AS cluster_id FROM reach GROUP BY v
