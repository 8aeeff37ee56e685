WITH components AS (
  SELECT vec_id, unnest(range(len(embedding))) AS place, CAST(unnest(embedding) AS DOUBLE) AS x
  FROM embeddings),
quantised AS (
  SELECT vec_id, place, TRY_CAST(floor(256 * x) AS BIGINT) AS level
  FROM components
  WHERE vec_id NOT IN (SELECT vec_id FROM components WHERE x IS NULL OR NOT isfinite(x))),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(sum(q.level * c.level) AS BIGINT) AS score
  FROM quantised q JOIN quantised c ON q.place = c.place AND q.vec_id <> c.vec_id
  WHERE q.vec_id % 50 = 0
  GROUP BY q.vec_id, c.vec_id)
SELECT query_id,
  CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
  vec_id, score
FROM scores
QUALIFY rank <= 5
