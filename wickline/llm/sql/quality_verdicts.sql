WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, place,
               string_agg(word, ' ') OVER five AS passage, count(*) OVER five AS size
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    )
    WHERE size = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated_windows, range(5) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
           length(regexp_replace(body, '\P{Lu}', '', 'g')) AS n_capitals
    FROM parts LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *,
           if(n_words < 10, 1, 0)
           + if(100 * n_repeat_words > 20 * n_words, 2, 0)
           + if(100 * n_symbols > 20 * n_words, 4, 0)
           + if(100 * n_dup_lines > 50 * n_lines, 8, 0)
           + if(100 * n_capitals > 50 * n_letters, 16, 0)
           + if(100 * n_letters < 40 * word_chars, 32, 0)
           + if(word_chars < 2 * n_words, 64, 0)
           + if(word_chars > 20 * n_words, 128, 0) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       (failed_rules & 3) != 0 AS base_failed, failed_rules = 0 AS kept,
       failed_rules::BIGINT AS failed_rules, 2 AS policy_version
FROM ledger
