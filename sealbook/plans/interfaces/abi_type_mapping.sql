-- uses: event_parameters
SELECT declared_type, mapped_type, count(*) AS params,
       count(*) FILTER (is_indexed) AS indexed_params, count(DISTINCT abi_id) AS documents
FROM event_parameters
GROUP BY ALL
