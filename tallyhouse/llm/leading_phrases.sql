WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), places AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS place
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), totals AS (
    SELECT lang, count(*) AS n FROM places GROUP BY lang
), frequent AS (
    SELECT lang, array_to_string(words[place : place + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM places CROSS JOIN range(1, 6) AS sizes (size)
    WHERE place + size - 1 <= len(words)
    GROUP BY lang, phrase, size
    HAVING count(*) >= 100
), cuts AS (
    SELECT lang, phrase, f AS a, k,
           array_to_string(string_split(phrase, ' ')[1 : k], ' ') AS head,
           array_to_string(string_split(phrase, ' ')[k + 1 : size], ' ') AS rest
    FROM frequent CROSS JOIN range(1, 5) AS ks (k)
    WHERE k < size
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r, n,
           (1000::HUGEINT * a * n // (heads.f::HUGEINT * rests.f))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN frequent AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN frequent AS rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), parts AS (
    -- A phrase that is as frequent as one around it is also as frequent as one that it begins or ends.
    SELECT lang, unnest([head, rest]) AS phrase, a FROM cuts
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest ANTI JOIN parts USING (lang, phrase, a)
QUALIFY rank <= 2000
