WITH worded AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, place,
            list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS five
        FROM placed
    )
    WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS word_count FROM repeated, range(5) AS steps(step) GROUP BY doc_id
),
measured AS (
    SELECT doc_id, lang, source,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(word_count, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[^\p{L}\x20\x09-\x0D\p{M}]')) AS n_non_letters,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM worded LEFT JOIN covered USING (doc_id)
),
signals AS (
    SELECT doc_id, lang, source, n_words,
        unnest(['n_words', 'word_length', 'symbols', 'capitals', 'non_letters', 'duplicate_lines']) AS signal,
        unnest([
            n_words, word_chars / n_words, n_symbols / n_words, n_capitals / word_chars, n_non_letters / word_chars,
            n_dup_lines / n_lines
        ]) AS amount,
        unnest([NULL, 0.5, 0.03, 0.04, 0.05, 0.1])::DOUBLE AS least_spread
    FROM measured
    WHERE NOT base_failed
),
rounded AS (
    SELECT *, 1.005 / 0.995 AS growth,
        2 * pow(growth, ceil(ln(greatest(amount, 1e-6)) / ln(growth))) / (growth + 1) AS middle
    FROM signals
),
normed AS (
    SELECT *,
        CASE
            WHEN count(*) OVER peers >= 30 THEN quantile_disc(middle, [0.25, 0.5, 0.75]) OVER peers
            WHEN count(*) OVER speakers >= 30 THEN quantile_disc(middle, [0.25, 0.5, 0.75]) OVER speakers
            ELSE quantile_disc(middle, [0.25, 0.5, 0.75]) OVER (PARTITION BY signal)
        END AS quartiles
    FROM rounded
    WINDOW peers AS (PARTITION BY signal, lang, source), speakers AS (PARTITION BY signal, lang)
),
widened AS (
    SELECT *,
        sqrt(greatest(max(quartiles[2]) FILTER (signal = 'n_words') OVER (PARTITION BY doc_id) / n_words, 1))
            AS widening
    FROM normed
),
outliers AS (
    SELECT doc_id, 3 * greatest((quartiles[3] - quartiles[1]) * widening, least_spread) AS margin
    FROM widened
    WHERE signal <> 'n_words'
        AND (amount > quartiles[3] + margin OR signal = 'word_length' AND amount < quartiles[1] - margin)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND doc_id NOT IN (SELECT doc_id FROM outliers) AS kept
FROM measured
