-- uses: quality_verdicts
SELECT rule, mask::BIGINT AS "bit",
       count(*) FILTER ((failed_rules & mask) != 0) AS failing_documents,
       count(*) FILTER (failed_rules = mask) AS regained_documents,
       sum(if(failed_rules = mask, n_words, 0))::BIGINT AS regained_words,
       count(*) FILTER (failed_rules IN (0, mask)) AS kept_without,
       bit_and(failed_rules) FILTER ((failed_rules & mask) != 0) AS always_with,
       bit_or(failed_rules) FILTER ((failed_rules & mask) != 0) AS ever_with
FROM quality_verdicts, (VALUES
    ('few_words', 1), ('repeated_passages', 2), ('many_symbols', 4), ('repeated_lines', 8),
    ('shouting', 16), ('few_letters', 32), ('short_words', 64), ('long_words', 128)
) AS rules(rule, mask)
GROUP BY rule, mask
