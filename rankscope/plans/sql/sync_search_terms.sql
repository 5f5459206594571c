-- Every normalised term of the wanted (file) and stored lists, with its request key and add, delete or keep.
WITH terms AS (
    SELECT DISTINCT origin, lower(trim(term, ' ' || chr(9) || chr(10) || chr(13))) AS term
    FROM search_terms
    WHERE term IS NOT NULL AND trim(term, ' ' || chr(9) || chr(10) || chr(13)) <> ''
),
sides AS (
    SELECT term, bool_or(origin = 'file') AS wanted, bool_or(origin = 'stored') AS stored
    FROM terms GROUP BY term
)
SELECT term, replace(term, ' ', '+') AS query_key,
       CASE WHEN wanted AND stored THEN 'keep' WHEN wanted THEN 'add' ELSE 'delete' END AS action
FROM sides
