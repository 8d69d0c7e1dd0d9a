-- The key of every row of the seven stored tables.
SELECT 'unopenedcommitmentstored' AS table_name, block_number, hash AS row_key
FROM unopenedcommitmentstored
UNION ALL SELECT 'openedcommitmentstored', block_number, hash FROM openedcommitmentstored
UNION ALL SELECT 'openedcommitmentstoredv2', block_number, hash FROM openedcommitmentstoredv2
UNION ALL SELECT 'commitmentprocessed', block_number, hash FROM commitmentprocessed
UNION ALL SELECT 'l1transactions', block_number, hash FROM l1transactions
UNION ALL SELECT 'staked', block_number, valblspubkey FROM staked
UNION ALL SELECT 'staked_old', block_number, valblspubkey FROM staked_old
