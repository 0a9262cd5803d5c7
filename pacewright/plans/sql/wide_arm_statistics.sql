-- The sums of the messages with twelve features, entry by entry, per batch and model.
WITH vectors AS (
    SELECT *, if(trim(feature, ' ') LIKE '[%]', trim(feature, ' ')[2:-2], feature) AS body, [1] || [
        if(regexp_full_match(piece, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
           try_cast(piece AS DOUBLE), NULL)
        FOR piece IN string_split(body, ',')
    ] AS x
    FROM wide_feedback
), messages AS (
    SELECT ts, unnest(list_distinct([template_id, 'ALL'])) AS model, x, is_clicked
    FROM vectors
    WHERE len(x) = 13 AND len([n FOR n IN x IF isfinite(n)]) = 13
), terms AS (
    SELECT ts, model, unnest(['a', 'b']) AS term,
           unnest([flatten([[x[i] * x[j] FOR j IN range(i, 14)] FOR i IN range(1, 14)]),
                   [if(is_clicked = 1, n, 0) FOR n IN x]]) AS entries
    FROM messages
)
SELECT ts, model AS template_id, term, pos::INT AS pos, sum(entry) AS total
FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries))) AS pos FROM terms)
GROUP BY ALL
