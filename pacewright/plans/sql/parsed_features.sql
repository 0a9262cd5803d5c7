-- Every feature text in use, with its status and its two numbers.
WITH texts AS (
    SELECT feature, if(trim(feature, ' ') LIKE '[%]', trim(feature, ' ')[2:-2], feature) AS body
    FROM (SELECT feature FROM feedback UNION SELECT feature FROM send_candidates
          UNION SELECT feature FROM live_candidates)
), vectors AS (
    SELECT feature, [
        if(regexp_full_match(piece, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
           try_cast(piece AS DOUBLE), NULL)
        FOR piece IN string_split(body, ',')
    ] AS numbers
    FROM texts
)
SELECT feature,
       CASE WHEN feature IS NULL OR trim(feature, ' ') = '' THEN 'missing'
            WHEN len([n FOR n IN numbers IF isfinite(n)]) < len(numbers) THEN 'malformed'
            WHEN len(numbers) <> 2 THEN 'wrong_length'
            ELSE 'ok'
       END AS status,
       if(status = 'ok', numbers[1], NULL) AS f1, if(status = 'ok', numbers[2], NULL) AS f2
FROM vectors
