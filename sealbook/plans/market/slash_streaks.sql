-- uses: first_sealings
WITH outcomes AS (
    SELECT committer, block_number, hash, isslash,
           count(*) OVER (PARTITION BY committer) AS settlements,
           row_number() OVER (PARTITION BY committer ORDER BY block_number, hash) AS place,
           row_number() OVER (PARTITION BY committer, isslash ORDER BY block_number, hash) AS alike
    FROM commitmentprocessed JOIN first_sealings USING (commitmentindex)
    WHERE committer IS NOT NULL AND isslash IS NOT NULL
)
SELECT min(block_number) AS first_block, arg_min(hash, place) AS first_hash, committer,
       max(block_number) AS last_block, count(*) AS slashes, max(place) = settlements AS ongoing
FROM outcomes
WHERE isslash
GROUP BY committer, settlements, place - alike
HAVING count(*) >= 2
