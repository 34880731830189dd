SELECT label AS status, count(*) AS row_count, count(DISTINCT [status]) AS spellings,
    label IN ('pending', 'shipped', 'completed', 'cancelled', 'unknown') AS allowed
FROM ${parsed_copies}
WHERE place = 1 AND line_total IS NOT NULL
GROUP BY label
