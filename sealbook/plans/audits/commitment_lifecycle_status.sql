-- uses: opened_commitments_all
WITH counted AS (
    SELECT commitmentindex,
           (SELECT count(*) FROM unopenedcommitmentstored t WHERE t.commitmentindex = c.commitmentindex)
               AS sealed_rows,
           (SELECT count(*) FROM opened_commitments_all t WHERE t.commitmentindex = c.commitmentindex)
               AS opened_rows,
           (SELECT count(*) FROM commitmentprocessed t WHERE t.commitmentindex = c.commitmentindex)
               AS processed_rows,
           (SELECT count(*) FROM opened_commitments_all t JOIN l1transactions ON hash = '0x' || txnhash
            WHERE t.commitmentindex = c.commitmentindex) AS l1_matches
    FROM (SELECT commitmentindex FROM unopenedcommitmentstored
          UNION SELECT commitmentindex FROM opened_commitments_all
          UNION SELECT commitmentindex FROM commitmentprocessed) c
    WHERE commitmentindex IS NOT NULL
)
SELECT *, CASE WHEN sealed_rows = 0 THEN 'not_sealed'
               WHEN opened_rows = 0 THEN 'not_opened'
               WHEN processed_rows = 0 THEN 'not_processed'
               WHEN l1_matches = 0 THEN 'no_l1_tx'
               ELSE 'complete' END AS status
FROM counted
