-- The first time that each commitment was sealed.
SELECT commitmentindex, committer, block_number AS sealed_block
FROM unopenedcommitmentstored
WHERE commitmentindex IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY commitmentindex ORDER BY block_number, hash) = 1
