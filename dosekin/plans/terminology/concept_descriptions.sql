SELECT mapped.rxcui,
       coalesce(trade.str, branded.str, generic.str) AS description,
       CASE
           WHEN trade.str IS NOT NULL THEN 'trade'
           WHEN branded.str IS NOT NULL THEN 'branded'
           WHEN generic.str IS NOT NULL THEN 'generic'
       END AS origin
FROM (SELECT DISTINCT rxcui FROM ndc_map WHERE rxcui IS NOT NULL) AS mapped
LEFT JOIN first_edges ON rxcui1 = mapped.rxcui AND rela = 'tradename_of'
LEFT JOIN first_names AS trade ON trade.rxcui = rxcui2 AND trade.tty = 'SBD'
LEFT JOIN first_names AS branded ON branded.rxcui = mapped.rxcui AND branded.tty = 'SBD'
LEFT JOIN first_names AS generic ON generic.rxcui = mapped.rxcui AND generic.tty = 'SCD'
