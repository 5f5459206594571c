-- Column profile of the review lines: rows, nulls and Spark type per column, and the range of the parsed published day.
WITH days AS (
    SELECT CAST(try_cast(regexp_replace(trim(publishedDate), '(\.[0-9]{6})[0-9]+', '\1')
                AS TIMESTAMPTZ) AS DATE) AS d
    FROM review_records
)
SELECT 'line_id' AS "column", 'bigint' AS type, count(*) AS rows, count(*) - count(line_id) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'run_id' AS "column", 'bigint' AS type, count(*) AS rows, count(*) - count(run_id) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'query' AS "column", 'string' AS type, count(*) AS rows, count(*) - count(query) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'position' AS "column", 'bigint' AS type, count(*) AS rows, count(*) - count(position) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'productId' AS "column", 'string' AS type, count(*) AS rows, count(*) - count(productId) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'review_seq' AS "column", 'bigint' AS type, count(*) AS rows, count(*) - count(review_seq) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'rating' AS "column", 'double' AS type, count(*) AS rows, count(*) - count(rating) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'helpfulPositive' AS "column", 'bigint' AS type, count(*) AS rows, count(*) - count(helpfulPositive) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'helpfulNegative' AS "column", 'bigint' AS type, count(*) AS rows, count(*) - count(helpfulNegative) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'title' AS "column", 'string' AS type, count(*) AS rows, count(*) - count(title) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'reviewText' AS "column", 'string' AS type, count(*) AS rows, count(*) - count(reviewText) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'publishedDate' AS "column", 'string' AS type, count(*) AS rows, count(*) - count(publishedDate) AS nulls,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value
FROM review_records
UNION ALL
SELECT 'published_day' AS "column", 'date' AS type, count(*) AS rows, count(*) - count(d) AS nulls,
       strftime(min(d), '%Y-%m-%d') AS min_value, strftime(max(d), '%Y-%m-%d') AS max_value
FROM days
