WITH cut AS (
    SELECT
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]') AS symbols,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
windows AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - 6)) AS start,
        unnest(list_transform(
            range(1, len(words) - 6), lambda no: array_to_string(words[no:no + 7], ' ')
        )) AS eight_words
    FROM cut
),
repeated AS (
    FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight_words) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(symbols) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM cut LEFT JOIN covered USING (doc_id)
