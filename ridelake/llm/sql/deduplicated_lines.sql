-- A line that is 80% like another shares one of any fifth of its words, plus one, with it. The rarest are tried.
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
        list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split (line, line_no)
), holders AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS frequency
    FROM (SELECT place, len(words) AS size, unnest(words) AS word FROM lines)
), probes AS (
    SELECT * FROM holders QUALIFY row_number() OVER (PARTITION BY place ORDER BY frequency) <= size // 5 + 1
), pairs AS (
    SELECT DISTINCT probes.place, holders.place AS earlier
    FROM probes
    JOIN holders ON holders.word = probes.word AND holders.place < probes.place
    WHERE 5 * least(probes.size, holders.size) >= 4 * greatest(probes.size, holders.size)
), removed AS (
    SELECT DISTINCT pairs.place AS removed_place
    FROM pairs
    JOIN lines AS a ON a.place = pairs.place
    JOIN lines AS b ON b.place = earlier
    WHERE 9 * len(list_intersect(a.words, b.words)) >= 4 * (len(a.words) + len(b.words))
), rebuilt AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE removed_place IS NULL), '') AS text,
        count(removed_place) AS n_lines_removed
    FROM lines
    LEFT JOIN removed ON removed_place = place
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents
LEFT JOIN rebuilt USING (doc_id)
