WITH RECURSIVE links AS MATERIALIZED ${similar_documents}, reached(doc_id, class_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other_id, class_id FROM reached JOIN links USING (doc_id) WHERE class_id < other_id
)
SELECT doc_id, class_id, count(other_id) AS n_links
FROM (SELECT doc_id, min(class_id) AS class_id FROM reached GROUP BY doc_id) LEFT JOIN links USING (doc_id)
GROUP BY doc_id, class_id
