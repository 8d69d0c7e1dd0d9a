-- Every row of both versions of the opening event, in one shape.
SELECT 1 AS version, * FROM openedcommitmentstored
UNION ALL BY NAME
SELECT 2 AS version, * RENAME (bidamt AS bid) FROM openedcommitmentstoredv2
