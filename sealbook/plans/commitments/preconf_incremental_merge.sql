-- uses: all_openings
WITH states AS (
    SELECT false AS is_new,
           coalesce((min(block_number)::HUGEINT + max(block_number)) >> 1, 0) AS cut
    FROM unopenedcommitmentstored
    UNION ALL
    SELECT true, 9223372036854775807
), opened AS (
    SELECT * FROM states JOIN all_openings ON block_number <= cut
    QUALIFY row_number() OVER (
        PARTITION BY is_new, commitmentindex, txnhash
        ORDER BY blocknumber DESC NULLS FIRST, version DESC, block_number DESC, hash DESC) = 1
), keyed AS (
    SELECT is_new, o.commitmentindex, l.hash, count(*) AS size, max(bid) AS bid,
           list_sort(list(json_array(
               committer, commitmentdigest, isslash, blocknumber::VARCHAR, timestamp::VARCHAR,
               extra_data, bidder, bid::VARCHAR, decaystarttimestamp::VARCHAR,
               decayendtimestamp::VARCHAR, dispatchtimestamp::VARCHAR)::VARCHAR)) AS content
    FROM opened o
    JOIN unopenedcommitmentstored s ON s.commitmentindex = o.commitmentindex AND s.block_number <= cut
    JOIN commitmentprocessed p ON p.commitmentindex = o.commitmentindex AND p.block_number <= cut
    JOIN l1transactions l ON l.hash = '0x' || o.txnhash
    GROUP BY ALL
)
SELECT commitmentindex, hash,
       CASE WHEN earlier.size IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       coalesce(earlier.size, 0) AS old_rows, later.size AS new_rows,
       earlier.bid AS old_bid, later.bid AS new_bid
FROM (FROM keyed WHERE is_new) later
LEFT JOIN (FROM keyed WHERE NOT is_new) earlier USING (commitmentindex, hash)
WHERE earlier.content IS DISTINCT FROM later.content
