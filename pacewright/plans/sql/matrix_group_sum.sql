-- Entry-wise sums of each model's usable terms.
WITH texts AS (
    SELECT template_id, dim, unnest(['dot', 'b_x']) AS term, unnest([dim * dim, dim]) AS size,
           trim(unnest([dot, b_x]), ' ') AS body
    FROM model_terms WHERE template_id IS NOT NULL
), vectors AS (
    SELECT *, string_split(if(body LIKE '[%]', body[2:-2], body), ',') AS pieces,
           [try_cast(piece AS DOUBLE) FOR piece IN pieces
            IF regexp_full_match(piece, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(try_cast(piece AS DOUBLE))] AS numbers
    FROM texts
), entries AS (
    SELECT template_id, dim, term, unnest(range(size))::INT AS pos,
           unnest(if(len(pieces) = size AND len(numbers) = size, numbers, [])) AS entry
    FROM vectors
)
SELECT template_id, dim, term, pos, count(entry) AS n_terms, sum(entry) AS total
FROM entries
GROUP BY ALL
