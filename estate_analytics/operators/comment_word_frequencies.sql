WITH rows AS (
    SELECT row_number() OVER () AS rid,
           CASE WHEN score <= 2 THEN 'low' WHEN score = 3 THEN 'mid' ELSE 'high' END AS band,
           regexp_extract_all(comment, '[\p{L}\p{Nd}'']+') AS words
    FROM (SELECT DISTINCT * FROM csat) s
    WHERE score BETWEEN 1 AND 5 AND comment IS NOT NULL
), exploded AS (
    SELECT rid, band, lower(word) AS word
    FROM (SELECT rid, band, unnest(words) AS word FROM rows) w
)
SELECT band, word, CAST(count(*) AS BIGINT) AS num_occurrences,
       CAST(count(DISTINCT rid) AS BIGINT) AS num_comments
FROM exploded
GROUP BY band, word
