WITH words AS (
    SELECT product_id, description, regexp_extract_all(lower(title), '[^ \t\n\v\f\r]+') AS title_words FROM products
), titles AS (
    SELECT *, CASE WHEN title_words = [] THEN '' ELSE array_to_string(title_words, ' ') END AS clean_title FROM words
)
SELECT product_id, clean_title,
       title_words[1] AS first_word,
       length(clean_title)::INTEGER AS title_chars,
       len(regexp_extract_all(description, '[^ \t\n\v\f\r]+'))::INTEGER AS description_words
FROM titles
