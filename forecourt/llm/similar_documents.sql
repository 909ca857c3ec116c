WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') AS words FROM documents
), shingled AS (
    SELECT doc_id, list_distinct(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda i: coalesce(array_to_string(words[i:i + 4], ' '), ''))) AS shingles
    FROM split
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON other = links.doc_id
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
