-- uses: first_sealings, all_openings
WITH durations AS (
    SELECT committer, unnest(['seal_to_open', 'open_to_settle']) AS stage,
           unnest([opened_block - sealed_block, settled_block - opened_block]) AS blocks
    FROM first_sealings
    JOIN (SELECT commitmentindex, min(block_number) AS opened_block
          FROM all_openings GROUP BY ALL) USING (commitmentindex)
    LEFT JOIN (SELECT commitmentindex, min(block_number) AS settled_block
               FROM commitmentprocessed GROUP BY ALL) USING (commitmentindex)
)
SELECT committer, stage, commitments, sorted[(50 * commitments + 99) // 100] AS p50,
       sorted[(90 * commitments + 99) // 100] AS p90, sorted[(99 * commitments + 99) // 100] AS p99,
       mean_blocks
FROM (SELECT committer, stage, count(*) AS commitments, list_sort(list(blocks)) AS sorted,
             avg(blocks) AS mean_blocks
      FROM durations
      WHERE blocks IS NOT NULL
      GROUP BY ALL)
