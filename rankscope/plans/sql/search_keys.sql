-- Wanted terms (origin file), normalised, with spaces replaced one for one by '+'.
WITH wanted AS (
    SELECT DISTINCT lower(trim(term, ' ' || chr(9) || chr(10) || chr(13))) AS term
    FROM search_terms
    WHERE origin = 'file' AND term IS NOT NULL
      AND trim(term, ' ' || chr(9) || chr(10) || chr(13)) <> ''
)
SELECT term, replace(term, ' ', '+') AS query_key FROM wanted
