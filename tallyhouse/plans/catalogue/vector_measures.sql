WITH elements AS (
    SELECT vec_id, unnest(embedding)::DOUBLE AS element, generate_subscripts(embedding, 1) AS place FROM embeddings
), usable AS (
    SELECT vec_id, count(*) AS n, sqrt(sum(element * element)) AS norm,
           first(place ORDER BY abs(element) DESC, place) AS peak
    FROM elements
    WHERE isfinite(element)
    GROUP BY vec_id
)
SELECT vec_id,
       len(embedding)::INTEGER AS n_elements,
       CASE WHEN embedding IS NOT NULL THEN coalesce(n, 0)::INTEGER END AS n_usable,
       CASE WHEN embedding IS NOT NULL THEN coalesce(norm, 0) END AS l2_norm,
       peak::INTEGER AS peak_position
FROM embeddings
LEFT JOIN usable USING (vec_id)
