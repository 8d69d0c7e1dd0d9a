-- uses: configured_logs
-- Each parameter of each log, with its value as text or the rank of its fault.
WITH declared AS (
    SELECT event_name, unnest(pieces) AS piece, generate_subscripts(pieces, 1) - 1 AS param_no
    FROM (SELECT event_name, string_split(regexp_extract(signature, '\((.*)\)', 1), ',') AS pieces
          FROM event_configs)
), parameters AS (
    SELECT event_name, param_no::INT AS param_no,
           regexp_matches(piece, '^\s*indexed ') AS is_indexed,
           regexp_extract(piece, '(\S+)\s+(\S+)\s*$', 1) AS param_type,
           lower(regexp_extract(piece, '(\S+)\s+(\S+)\s*$', 2)) AS param_name,
           row_number() OVER (PARTITION BY event_name, is_indexed ORDER BY param_no) AS slot,
           CASE WHEN try_cast(regexp_extract(param_type, '\d+') AS INT) <= 32 THEN 32 ELSE 64 END
               AS bits
    FROM declared
    WHERE trim(piece) <> ''
), words AS (
    SELECT chain, block_number, log_index, p.*,
           CASE WHEN regexp_full_match(data, '0x([0-9a-fA-F]{2})*') THEN lower(data[3:]) END AS body,
           [topic1, topic2, topic3][slot] AS topic,
           CASE WHEN is_indexed AND regexp_full_match(topic, '0x[0-9a-fA-F]{64}')
                THEN lower(topic[3:])
                WHEN NOT is_indexed AND length(body) >= 64 * slot
                THEN substr(body, 64 * slot - 63, 64) END AS word
    FROM configured_logs JOIN parameters p USING (event_name)
), offsets AS (
    SELECT *, CASE WHEN param_type IN ('string', 'bytes') AND word[:57] = repeat('0', 57)
                   THEN 2 * ('0x' || word[58:])::BIGINT END AS start,
           CASE WHEN start + 64 <= length(body) THEN substr(body, start + 1, 64) END AS size_word
    FROM words
), contents AS (
    SELECT *, CASE WHEN size_word[:57] = repeat('0', 57)
                   THEN 2 * ('0x' || size_word[58:])::BIGINT END AS size,
           CASE WHEN param_type NOT IN ('string', 'bytes') THEN word
                WHEN start + 64 + size <= length(body) THEN substr(body, start + 65, size)
           END AS content,
           CASE word[:48] WHEN repeat('0', 48) THEN ('0x' || word[49:])::UBIGINT::HUGEINT
                          WHEN repeat('f', 48)
                          THEN ('0x' || word[49:])::UBIGINT::HUGEINT - (1::HUGEINT << 64)
           END AS number
    FROM offsets
)
SELECT chain, block_number, log_index, param_no, event_name, param_name, param_type,
       CASE WHEN param_type LIKE 'uint%'
            THEN CASE WHEN number >= 0 AND number < (1::HUGEINT << bits) THEN number::VARCHAR END
            WHEN param_type LIKE 'int%'
            THEN CASE WHEN number >= -(1::HUGEINT << (bits - 1))
                       AND number < (1::HUGEINT << (bits - 1)) THEN number::VARCHAR END
            WHEN param_type = 'bool' THEN (content <> repeat('0', 64))::VARCHAR
            WHEN param_type = 'address' THEN '0x' || content[25:]
            WHEN param_type = 'string' THEN try(decode(unhex(content)))
            ELSE '0x' || content END AS param_value,
       CASE WHEN content IS NULL THEN CASE WHEN is_indexed THEN 1 ELSE 3 END
            WHEN param_value IS NULL THEN CASE WHEN param_type = 'string' THEN 5 ELSE 4 END
       END AS fault_rank
FROM contents
