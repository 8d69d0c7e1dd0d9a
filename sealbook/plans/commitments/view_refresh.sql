-- uses: all_openings
WITH cycles AS (
    SELECT k::INT AS cycle_no,
           CASE WHEN k < 4 THEN lo + k * (hi - lo) // 4 ELSE 9223372036854775807 END AS cut
    FROM range(1, 5) steps(k),
         (SELECT coalesce(min(block_number), 0)::HUGEINT AS lo,
                 coalesce(max(block_number), 0)::HUGEINT AS hi
          FROM unopenedcommitmentstored)
), opened AS (
    SELECT cycle_no, commitmentindex, txnhash, blocknumber
    FROM cycles JOIN all_openings ON block_number <= cut
    QUALIFY row_number() OVER (
        PARTITION BY cycle_no, commitmentindex, txnhash
        ORDER BY blocknumber DESC NULLS FIRST, version DESC, block_number DESC, hash DESC) = 1
), opened_tries AS (
    SELECT cycle_no, cut,
           (SELECT count(DISTINCT version) = 2 FROM all_openings WHERE block_number <= cut) AS ready,
           (SELECT count(*) FROM opened o WHERE o.cycle_no = c.cycle_no) AS size,
           (SELECT count(*) FROM (
                SELECT 1 FROM opened o
                WHERE o.cycle_no = c.cycle_no
                  AND commitmentindex IS NOT NULL AND blocknumber IS NOT NULL
                GROUP BY commitmentindex, blocknumber HAVING count(*) > 1)) AS clashes
    FROM cycles c
), shown AS (
    SELECT cycle_no, cut,
           max(cycle_no) FILTER (ready AND clashes = 0) OVER (ORDER BY cycle_no) AS opened_cycle
    FROM opened_tries
), preconfs AS (
    SELECT c.cycle_no, o.commitmentindex, l.hash, count(*) AS size
    FROM shown c
    JOIN opened o ON o.cycle_no = c.opened_cycle
    JOIN unopenedcommitmentstored s ON s.commitmentindex = o.commitmentindex AND s.block_number <= cut
    JOIN commitmentprocessed p ON p.commitmentindex = o.commitmentindex AND p.block_number <= cut
    JOIN l1transactions l ON l.hash = '0x' || o.txnhash
    GROUP BY ALL
), tries AS (
    SELECT 'opened_commitments_all' AS view_name, cycle_no, ready, size, clashes FROM opened_tries
    UNION ALL
    SELECT 'preconf_txs', cycle_no,
           opened_cycle IS NOT NULL
               AND EXISTS (FROM unopenedcommitmentstored WHERE block_number <= cut)
               AND EXISTS (FROM commitmentprocessed WHERE block_number <= cut)
               AND EXISTS (FROM l1transactions),
           (SELECT coalesce(sum(size), 0) FROM preconfs p WHERE p.cycle_no = c.cycle_no),
           (SELECT count(*) FROM preconfs p WHERE p.cycle_no = c.cycle_no AND size > 1)
    FROM shown c
)
SELECT cycle_no, view_name,
       CASE WHEN NOT ready THEN 'skipped' WHEN clashes > 0 THEN 'rejected' ELSE 'published' END
           AS status,
       CASE WHEN ready THEN clashes ELSE 0 END AS clashing_keys,
       (arg_max(size, cycle_no) FILTER (ready AND clashes = 0)
            OVER (PARTITION BY view_name ORDER BY cycle_no))::BIGINT AS visible_rows
FROM tries
