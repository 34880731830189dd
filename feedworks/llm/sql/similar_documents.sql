-- Every ordered pair of documents whose five-word shingles are at least 0.8 alike. Two such sets
-- share a shingle among the rarest fifth of each.
WITH words AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents
), shingled AS (
    SELECT doc_id, list_sort(list_distinct([
        hash(array_to_string(w[i:i + 4], ' ')) FOR i IN range(1, greatest(len(w) - 3, 2))
    ])) AS shingles
    FROM words WHERE len(w) > 0
), sets AS MATERIALIZED (
    SELECT min(doc_id) AS id, list(doc_id) AS ids, shingles FROM shingled GROUP BY shingles
), held AS (
    SELECT *, count(*) OVER (PARTITION BY shingle) AS holders
    FROM (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets)
), prefixes AS MATERIALIZED (
    FROM held QUALIFY row_number() OVER (PARTITION BY id ORDER BY holders, shingle) <= size // 5 + 1
), alike AS (
    SELECT a, b
    FROM (SELECT DISTINCT x.id AS a, y.id AS b FROM prefixes x JOIN prefixes y USING (shingle))
    JOIN sets x ON x.id = a JOIN sets y ON y.id = b
    WHERE 9 * len(list_intersect(x.shingles, y.shingles)) >= 4 * (len(x.shingles) + len(y.shingles))
), members AS (
    SELECT id, unnest(ids) AS doc_id FROM sets
)
SELECT x.doc_id, y.doc_id AS other_id
FROM alike JOIN members x ON x.id = a JOIN members y ON y.id = b
WHERE x.doc_id <> y.doc_id
