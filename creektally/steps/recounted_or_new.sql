SELECT
    globalid, intNumCarcasses, intCountedLast AS recounted,
    if(is_new, intNumCarcasses, NULL) AS first_seen
FROM classified
