SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
  doc_id = max(doc_id) OVER equal AS kept, sha256(folded) AS text_sha256
FROM (
  SELECT doc_id,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM documents)
WINDOW equal AS (PARTITION BY folded)
