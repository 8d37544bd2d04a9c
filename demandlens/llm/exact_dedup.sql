-- Which document stays of all with the same text, A-Z lower-cased (DuckDB).
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
), sized AS (
    SELECT *, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size
    FROM texts WINDOW same AS (PARTITION BY text_sha256)
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM sized
