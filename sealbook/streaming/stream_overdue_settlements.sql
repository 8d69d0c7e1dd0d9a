-- uses: first_sealings
SELECT commitmentindex, committer, sealed_block, min(block_number) AS settled_block,
       if(settled_block IS NULL, 'unsettled', 'settled_late') AS status
FROM first_sealings LEFT JOIN commitmentprocessed USING (commitmentindex)
GROUP BY commitmentindex, committer, sealed_block
HAVING coalesce(settled_block, greatest((SELECT max(block_number) FROM unopenedcommitmentstored),
                                        (SELECT max(block_number) FROM commitmentprocessed)))
       > sealed_block + 1800
