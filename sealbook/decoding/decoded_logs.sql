-- uses: configured_logs, decoded_parameters
-- Each distinct configured log with its fault, its values by name and the key of its row.
SELECT l.*,
       ['bad_topic', 'bad_hex', 'short_data', 'overflow', 'bad_text'][least(
           p.fault_rank,
           CASE WHEN regexp_full_match(data, '0x([0-9a-fA-F]{2})*') THEN NULL ELSE 2 END)] AS fault,
       p.param, coalesce(p.params, '') AS params,
       CASE WHEN table_name IN ('staked', 'staked_old') THEN p.param['valblspubkey'] ELSE hash END
           AS row_key
FROM configured_logs l
LEFT JOIN (SELECT chain, block_number, log_index, event_name, min(fault_rank) AS fault_rank,
                  map_from_entries(list((param_name, param_value))) AS param,
                  string_agg(param_value, '|' ORDER BY param_no) AS params
           FROM decoded_parameters
           GROUP BY ALL) p USING (chain, block_number, log_index, event_name)
