-- Every record beside the names in its file's header, with the fault in its feed or shape, if any.
-- Uses: split_csv_lines
SELECT record.*, head.fields AS names,
       CASE WHEN record.feed NOT IN ('raw_transactions', 'product_metadata', 'consumer_insights',
                                     'geography_occasion', 'competitor_pricing') THEN 'feed'
            WHEN (len(record.fields) = len(head.fields)) IS NOT TRUE THEN 'shape' END AS fault
FROM split_csv_lines AS record
LEFT JOIN split_csv_lines AS head ON head.file_name = record.file_name AND head.line_no = 1
WHERE record.line_no > 1 AND record.raw_line <> ''
