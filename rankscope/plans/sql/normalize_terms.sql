-- Distinct trimmed, lower-cased search terms of both origins; blanks dropped.
SELECT DISTINCT lower(trim(term, ' ' || chr(9) || chr(10) || chr(13))) AS term
FROM search_terms
WHERE term IS NOT NULL AND trim(term, ' ' || chr(9) || chr(10) || chr(13)) <> ''
