WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT
        doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
        [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS gone
    FROM later
)
SELECT
    doc_id,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '')
    END AS text,
    count(line)::INT AS n_lines,
    count(gone)::INT AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, number)
GROUP BY doc_id
