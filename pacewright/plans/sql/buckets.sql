-- The configured traffic buckets.
SELECT fields[1]::BIGINT AS iscons, fields[2]::DOUBLE AS pid_p, fields[3]::DOUBLE AS pid_d,
       fields[4]::DOUBLE AS dual_tmp, fields[5]::DOUBLE AS share
FROM (SELECT string_split(unnest(string_split(config, ',')), ':') AS fields FROM bucket_config)
